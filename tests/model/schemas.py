"""Reference model for schema inference, evolution and validation. Fields are (type, mode) pairs keyed by path."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.model import values

PROCESSING_TIME_FIELD = {"ProcessingTime": ("DATETIME", "NULLABLE")}

SPARK_TYPES = {
    "STRING": "string",
    "BYTES": "binary",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIMESTAMP": "timestamp",
}


def infer_schema(event):
    """Return ``(fields_by_path, None)``, or ``(None, (reason, path))`` if the event cannot be stored."""
    variants_by_path, errors = defaultdict(set), []

    def infer_type(value, path):
        if isinstance(value, list):
            errors.append((1, "nested_array", path))
            for item in value:
                infer_type(item, path)
            return "ARRAY"
        if isinstance(value, dict):
            visit(value, path + ".")
            return "RECORD"
        if values.get_json_type(value) == "number":
            if Decimal(repr(value)).copy_abs() >= Decimal("1e29"):
                errors.append((2, "number_range", path))
            return (
                "INTEGER"
                if values.is_long(value) and path.endswith("Id")
                else "NUMERIC"
            )
        return "BOOLEAN" if isinstance(value, bool) else values.string_type(value)

    def visit(record, prefix):
        for name, value in record.items():
            is_repeated = isinstance(value, list)
            types = {
                infer_type(item, prefix + name)
                for item in (value if is_repeated else [value])
            }
            if len(types) > 1 and types <= {"STRING", "DATE", "DATETIME"}:
                types = {"STRING"}
            variants_by_path[prefix + name] |= {
                (field_type, "REPEATED" if is_repeated else "NULLABLE")
                for field_type in types
            }

    visit(event, "")
    errors += [
        (3, "mixed_types", path)
        for path, variants in variants_by_path.items()
        if len(variants) > 1
    ]
    return (
        (None, min(errors)[1:])
        if errors
        else (
            {path: variants.pop() for path, variants in variants_by_path.items()},
            None,
        )
    )


def fits(field, column):
    can_widen = (field[0], column[0]) == ("INTEGER", "NUMERIC") or (
        column[0] == "STRING" and field[0] != "RECORD"
    )
    return field[1] == column[1] and (field[0] == column[0] or can_widen)


class Catalog:
    def __init__(self, rows=()):
        self.tables, self.added_by = {}, {}
        for row in rows:
            self.tables.setdefault(row.table_name, {})[row.field_path] = (
                row.field_type,
                row.field_mode,
            )

    def check(self, table, event):
        """Validate an event against the table schema. Return the status and counts of new and incompatible fields."""
        fields, _ = infer_schema(event)
        if fields is None:
            return "unstorable", None, None
        columns = self.tables.get(table, {})
        n_new = sum(path not in columns for path in fields)
        n_incompatible = sum(
            path in columns and not fits(field, columns[path])
            for path, field in fields.items()
        )
        status = (
            "no_table"
            if not columns
            else "misfit" if n_incompatible else "new_fields" if n_new else "accepted"
        )
        return status, n_new, n_incompatible

    def apply(self, table, fields, seq, rule=fits):
        """Merge fields into the table schema. Return the added paths, or None on a schema conflict."""
        columns = self.tables.get(table, {})
        new_paths = [path for path in fields if path not in columns]
        if any(
            path in columns and not rule(field, columns[path])
            for path, field in fields.items()
        ):
            return None
        if any(
            other != path and other.lower() == path.lower()
            for path in new_paths
            for other in (*columns, *fields)
        ):
            return None
        for path in new_paths:
            self.tables.setdefault(table, {})[path] = fields[path]
            self.added_by[table, path] = seq
        return new_paths

    def grow(self, table, event, seq):
        fields, _ = infer_schema(event)
        return (
            None
            if fields is None
            else self.apply(table, fields | PROCESSING_TIME_FIELD, seq)
        )

    def rows(self):
        """Return (table, path, type, mode, seq of the message that added it) for each column."""
        return [
            (table, path, *column, self.added_by.get((table, path)))
            for table, columns in self.tables.items()
            for path, column in columns.items()
        ]


def coerce_to_schema(value, columns, path=""):
    """Recursively cast a value to the types defined in ``columns``."""
    if isinstance(value, dict):
        return {
            name: coerce_to_schema(child, columns, f"{path}.{name}".lstrip("."))
            for name, child in value.items()
        }
    if isinstance(value, list):
        return [coerce_to_schema(item, columns, path) for item in value]
    column_type = columns[path][0]
    if column_type == "NUMERIC":
        return Decimal(repr(value)).quantize(
            Decimal("1e-9"), ROUND_HALF_UP, Context(prec=40)
        )
    converters = {
        "DATETIME": values.to_local,
        "DATE": values.to_date,
        "STRING": values.text_of,
    }
    return converters[column_type](value) if column_type in converters else value


def is_valid_field_list(fields):
    if (
        not isinstance(fields, list)
        or not fields
        or not all(isinstance(field, dict) for field in fields)
    ):
        return False
    for field in fields:
        name = field.get("name")
        children = field.get("fields")
        checks = (
            isinstance(name, str) and re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name),
            field.get("type") in (*SPARK_TYPES, "RECORD"),
            field.get("mode") in (None, "NULLABLE", "REQUIRED", "REPEATED"),
            isinstance(field.get("description"), str | None),
            (
                is_valid_field_list(children)
                if field.get("type") == "RECORD"
                else children is None
            ),
        )
        if not all(checks):
            return False
    return len({field["name"].lower() for field in fields}) == len(fields)


def parse_schema_fields(schema_json):
    """Return fields keyed by path, parents first, with their position and mode, or None if the schema is invalid."""

    def flatten_fields(fields, prefix):
        for position, field in enumerate(fields, 1):
            yield prefix + field["name"], field | {
                "no": position,
                "mode": field.get("mode") or "NULLABLE",
            }
            yield from flatten_fields(
                field.get("fields") or [], f"{prefix}{field['name']}."
            )

    fields = (values.parse_payload(schema_json) or {}).get("fields")
    return dict(flatten_fields(fields, "")) if is_valid_field_list(fields) else None


def get_spark_type(field):
    struct_fields = ",".join(
        f"{child['name']}:{get_spark_type(child)}"
        for child in field.get("fields") or []
    )
    element_type = (
        f"struct<{struct_fields}>"
        if field["type"] == "RECORD"
        else SPARK_TYPES[field["type"]]
    )
    return f"array<{element_type}>" if field.get("mode") == "REPEATED" else element_type

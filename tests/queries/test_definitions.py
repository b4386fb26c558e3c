import json
import operator
from collections import Counter

from eventweir.queries import definitions
from tests.model import schemas
from tests.rows import assert_rows_equal, run_duckdb_query


def get_valid_proposals(tables):
    """Return (proposal, fields by path) for each valid schema proposal, in the order they are applied."""
    rows = sorted(
        tables.rows("schema_proposals"), key=lambda p: (p.proposed_at, p.proposal_id)
    )
    return [
        (p, fields)
        for p in rows
        if (fields := schemas.parse_schema_fields(p.schema_json))
    ]


def get_table_columns(tables, table_name):
    return {
        row.field_path: row
        for row in tables.rows("dest_fields")
        if row.table_name == table_name
    }


def has_type_or_mode_changed(field, column):
    return (field["type"], field["mode"]) != (column.field_type, column.field_mode)


def test_validate_schema_documents(spark, tables):
    expected = []
    for p in tables.rows("schema_proposals"):
        fields = schemas.parse_schema_fields(p.schema_json)
        schema_stats = (
            (len(fields), max(path.count(".") + 1 for path in fields))
            if fields
            else (None, None)
        )
        expected.append((p.proposal_id, p.table_name, bool(fields), *schema_stats))
    assert_rows_equal(
        definitions.validate_schema_documents(spark, tables.path), expected
    )


def test_convert_schemas(spark, tables):
    expected = [
        (
            p.proposal_id,
            path,
            f["no"],
            schemas.get_spark_type(f),
            f["mode"] != "REQUIRED",
            f.get("description"),
        )
        for p, fields in get_valid_proposals(tables)
        for path, f in fields.items()
    ]
    assert_rows_equal(definitions.convert_schemas(spark, tables.path), expected)


def test_compare_schemas(spark, tables):
    expected = []
    for p, fields in get_valid_proposals(tables):
        columns = get_table_columns(tables, p.table_name)
        matched = [(fields[path], columns[path]) for path in fields if path in columns]
        diff_counts = (
            len(columns) - len(matched),
            len(fields) - len(matched),
            sum(has_type_or_mode_changed(*pair) for pair in matched),
            sum(
                field.get("description") != column.description
                for field, column in matched
            ),
        )
        expected.append(
            (p.proposal_id, p.table_name, *diff_counts, not any(diff_counts))
        )
    assert_rows_equal(definitions.compare_schemas(spark, tables.path), expected)


def test_merge_schemas(spark, tables):
    expected = []
    for p, fields in get_valid_proposals(tables):
        columns, max_field_no = get_table_columns(tables, p.table_name), Counter()
        valid_parents = {
            "",
            *(
                path
                for path, column in columns.items()
                if column.field_type == "RECORD"
            ),
        }
        for path, column in columns.items():
            parent = path.rpartition(".")[0]
            max_field_no[parent] = max(max_field_no[parent], column.field_no)
            status = (
                "conflict"
                if path in fields and has_type_or_mode_changed(fields[path], column)
                else "kept"
            )
            expected.append(
                (
                    p.proposal_id,
                    path,
                    column.field_type,
                    column.field_mode,
                    column.field_no,
                    status,
                )
            )
        for path, field in fields.items():
            parent = path.rpartition(".")[0]
            if path not in columns and parent in valid_parents:
                valid_parents.add(path)
                max_field_no[parent] += 1
                expected.append(
                    (
                        p.proposal_id,
                        path,
                        field["type"],
                        field["mode"],
                        max_field_no[parent],
                        "added",
                    )
                )
    assert_rows_equal(definitions.merge_schemas(spark, tables.path), expected)


def test_fold_schema_proposals(spark, tables):
    catalog = tables.catalog()
    proposal_counts = Counter()
    for p, fields in get_valid_proposals(tables):
        types = {path: (field["type"], field["mode"]) for path, field in fields.items()}
        if (
            catalog.apply(p.table_name, types, p.proposal_id, rule=operator.eq)
            is not None
        ):
            proposal_counts.update((p.table_name, path) for path in fields)
    expected = [(*row, proposal_counts[row[:2]]) for row in catalog.rows()]
    assert_rows_equal(definitions.fold_schema_proposals(spark, tables.path), expected)


def test_export_table_schemas(spark, tables):
    def flatten_fields(fields, prefix=""):
        for field in fields:
            yield prefix + field["name"], (field["type"], field["mode"])
            yield from flatten_fields(
                field.get("fields", []), f"{prefix}{field['name']}."
            )

    _, catalog = tables.ingested()
    rows = definitions.export_table_schemas(spark, tables.path).collect()
    assert {
        row.table_name: dict(flatten_fields(json.loads(row.schema_json)["fields"]))
        for row in rows
    } == catalog.tables
    assert all(row.n_fields == len(catalog.tables[row.table_name]) for row in rows)


def test_schemas_from_pairs(spark, tables):
    expected = run_duckdb_query(definitions.REQUEST_SCHEMAS_SQL, tables.path)
    assert_rows_equal(definitions.schemas_from_pairs(spark, tables.path), expected)


def test_migrate_tables(spark, tables):
    expected = run_duckdb_query(definitions.MIGRATED_TABLES_SQL, tables.path)
    assert_rows_equal(definitions.migrate_tables(spark, tables.path), expected)

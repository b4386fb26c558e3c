"""Infer event field types and check their compatibility with table columns.

Fields and columns are both represented as structs of ``field_path`` (dot-separated names), ``field_type`` and
``field_mode``. An event's shape is its inferred schema: the set of its fields.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    split_part,
    struct,
    transform,
    when,
)

from eventweir.functions.columns import ColumnOrName
from eventweir.functions.trees import ENTRY_BREAK, IN_ARRAY, PART_BREAK

# Top-level column that records when the job processed a row.
PROCESSING_TIME_FIELD = "ProcessingTime"
FIELD_ATTRIBUTES = ("field_path", "field_type", "field_mode")
# Composite key of a catalog row.
COLUMN_KEYS = ["table_name", "field_path"]

CompatibilityRule = Callable[[Column, Column], Column]


def make_field(path: Column, field_type: Column, mode: Column) -> Column:
    """Build a field struct from its path, type and mode."""
    return struct(
        *(
            part.alias(name)
            for part, name in zip(
                (path, field_type, mode), FIELD_ATTRIBUTES, strict=True
            )
        )
    )


def processing_time_field() -> Column:
    """Return the processing time field that the job adds to every event."""
    return make_field(lit(PROCESSING_TIME_FIELD), lit("DATETIME"), lit("NULLABLE"))


def infer_fields(outline: ColumnOrName) -> Column:
    """Infer distinct fields from a schema outline, sorted by path. Integers are NUMERIC unless named ``...Id``."""

    def parse_entry(entry: Column) -> Column:
        path, field_type = (
            split_part(entry, lit(PART_BREAK), lit(index)) for index in (1, 2)
        )
        return make_field(
            path,
            field_type,
            when(entry.endswith(IN_ARRAY), "REPEATED").otherwise("NULLABLE"),
        )

    widened = regexp_replace(
        outline,
        f"{PART_BREAK}INTEGER(?<!Id{PART_BREAK}INTEGER)",
        f"{PART_BREAK}NUMERIC",
    )
    # Drop duplicates introduced by type widening, and the empty entry produced by splitting an empty outline.
    entries = array_except(split(widened, ENTRY_BREAK), array(lit("")))
    return transform(entries, parse_entry)


def first_schema_error(fields: ColumnOrName) -> Column:
    """Return the first schema error in ``infer_fields`` output as ``reason`` and ``field_path``, or null if valid.

    Errors are checked in order: ``nested_array``, ``number_range`` (magnitude of 1e29 or more), then ``mixed_types``
    (conflicting types or modes at one path). The first affected path in sort order is reported.
    """

    def find_error(reason: str, predicate: Callable[..., Column]) -> Column:
        invalid_fields = F.filter(fields, predicate)
        return get(
            transform(invalid_fields, lambda f: struct(lit(reason), f["field_path"])), 0
        )

    return coalesce(
        find_error("nested_array", lambda f: f["field_type"] == "ARRAY"),
        find_error("number_range", lambda f: f["field_type"] == "HUGE"),
        find_error(
            "mixed_types",
            lambda f, index: f["field_path"] == get(fields, index + 1)["field_path"],
        ),
    ).cast("struct<reason: string, field_path: string>")


def value_fits(field: Column, column: Column) -> Column:
    """Check whether a field can be stored in a column, either directly or by widening to NUMERIC or STRING."""
    source_type = field["field_type"]
    target_type = column["field_type"]
    can_widen = ((source_type == "INTEGER") & (target_type == "NUMERIC")) | (
        (source_type != "RECORD") & (target_type == "STRING")
    )
    return (field["field_mode"] == column["field_mode"]) & (
        (source_type == target_type) | can_widen
    )


def same_type(field: Column, column: Column) -> Column:
    """Check that a field's type and mode exactly match the column's. This stricter rule applies to declared schemas."""
    return (field["field_mode"] == column["field_mode"]) & (
        field["field_type"] == column["field_type"]
    )


def parent_path(path: ColumnOrName) -> Column:
    """Return the path of a field's parent record, or an empty string for a top-level field."""
    return regexp_extract(path, r"(?s)\A(.*)\.", 1)


def has_case_collision(names: ColumnOrName) -> Column:
    """Check whether an array of strings contains case-insensitive duplicates."""
    return size(array_distinct(transform(names, lambda name: lower(name)))) < size(
        names
    )

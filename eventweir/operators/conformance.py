"""Validate events against the catalog, once per distinct shape (table and outline) rather than once per event.

The catalog is a DataFrame of ``table_name``, ``field_path``, ``field_type`` and ``field_mode``. The joins here
have no broadcast hints: Spark broadcasts the catalog or the shapes when they are small enough, and otherwise
shuffles and splits the skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    element_at,
    explode_outer,
    greatest,
    isnull,
    length,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from eventweir.functions.columns import digest, evaluate_once
from eventweir.functions.shapes import (
    FIELD_ATTRIBUTES,
    PROCESSING_TIME_FIELD,
    CompatibilityRule,
    first_schema_error,
    has_case_collision,
    processing_time_field,
    infer_fields,
    value_fits,
)
from eventweir.warehouse.scratch import ScratchSpace


def with_fields(outlines: DataFrame) -> DataFrame:
    """Replace ``outline`` with the inferred ``fields``, or with a schema error in ``flaw`` if no table can store it."""
    return (
        outlines.withColumn("fields", evaluate_once(infer_fields("outline")))
        .withColumn("flaw", evaluate_once(first_schema_error("fields")))
        .withColumn("fields", when(isnull("flaw"), col("fields")))
        .drop("outline")
    )


def with_shape_id(df: DataFrame) -> DataFrame:
    """Add ``shape_id``, a compact join key hashed from ``table_name`` and ``outline``."""
    return df.withColumn(
        "shape_id",
        digest(concat_ws(":", length("table_name"), "table_name", "outline")),
    )


def distinct_shapes(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by table and outline, returning ``shape_id``, ``fields``, ``flaw``, ``n_events`` and the aggregates."""
    outlines = events.groupBy("table_name", "outline").agg(
        count("*").alias("n_events"), *aggregates
    )
    return with_fields(with_shape_id(outlines))


def with_processing_time_field(shapes: DataFrame) -> DataFrame:
    """Append the processing time field, which the job sets on every row, to ``fields``."""
    return shapes.withColumn("fields", array_append("fields", processing_time_field()))


def match_columns(
    fields: DataFrame, catalog: DataFrame, is_compatible: CompatibilityRule = value_fits
) -> DataFrame:
    """Look up each row's ``field`` in its table's schema, adding the matching ``column`` and a ``status``.

    The status is ``fits`` (compatible) or ``misfit`` (incompatible) for an exact path match, ``twin`` if there are
    only case-insensitive matches (``column`` is then the first in sort order), and ``new`` otherwise.
    """
    case_variants = catalog.groupBy(
        "table_name", lower("field_path").alias("path_key")
    ).agg(sort_array(collect_list(struct(*FIELD_ATTRIBUTES))).alias("spellings"))
    field, column = col("field"), col("column")
    exact_match_pos = array_position("spellings.field_path", field["field_path"]).cast(
        "int"
    )
    status = (
        when(isnull(column), "new")
        .when(column["field_path"] != field["field_path"], "twin")
        .when(is_compatible(field, column), "fits")
        .otherwise("misfit")
    )
    return (
        fields.withColumn("path_key", lower("field.field_path"))
        .join(case_variants, ["table_name", "path_key"], "left")
        .withColumn(
            "column", element_at("spellings", greatest(exact_match_pos, lit(1)))
        )
        .withColumn("status", status)
        .drop("spellings", "path_key")
    )


def check_shapes(
    shapes: DataFrame, catalog: DataFrame, is_compatible: CompatibilityRule = value_fits
) -> DataFrame:
    """Validate each shape against its table's current schema, replacing ``fields`` with the results.

    ``verdict``      the first that applies of ``unstorable``, ``no_table``, ``misfit``, ``new_fields``, ``accepted``
    ``n_new``        number of paths missing from the table; like ``n_misfit``, null for an unstorable shape
    ``is_blocked``   true if adding columns cannot make the table compatible with the shape
    ``new_fields``   the columns that would have to be added; empty if the shape is blocked

    The processing time field does not affect the verdict, but is included in ``new_fields`` like any other field.
    """
    group_columns = [name for name in shapes.columns if name != "fields"]
    matched = match_columns(
        shapes.withColumn("field", explode_outer("fields")).drop("fields"),
        catalog,
        is_compatible,
    )
    status = col("status")
    is_source_field = col("field.field_path") != PROCESSING_TIME_FIELD
    shape_stats = matched.groupBy(*group_columns).agg(
        count_if(is_source_field & status.isin("new", "twin")).alias("n_new"),
        count_if(is_source_field & (status == "misfit")).alias("n_misfit"),
        bool_or(status.isin("twin", "misfit")).alias("has_conflict"),
        collect_list(when(status == "new", col("field"))).alias("new_fields"),
    )
    tables = catalog.selectExpr("table_name", "true AS table_exists").distinct()

    is_storable = isnull("flaw")
    is_blocked = (
        ~is_storable | col("has_conflict") | has_case_collision("new_fields.field_path")
    )
    verdict = (
        when(~is_storable, "unstorable")
        .when(isnull("table_exists"), "no_table")
        .when(col("n_misfit") > 0, "misfit")
        .when(col("n_new") > 0, "new_fields")
        .otherwise("accepted")
    )
    results = {
        "verdict": verdict,
        "n_new": when(is_storable, col("n_new")),
        "n_misfit": when(is_storable, col("n_misfit")),
        "is_blocked": is_blocked,
        "new_fields": when(~is_blocked, col("new_fields")).otherwise(array()),
    }
    return (
        shape_stats.join(tables, "table_name", "left")
        .withColumns(results)
        .drop("has_conflict", "table_exists")
    )


def join_shape_columns(
    events: DataFrame, shapes: DataFrame, *columns: str
) -> DataFrame:
    """Left-join the given shape columns onto events by ``shape_id``. Unmatched events get nulls."""
    return (
        events.drop("outline")
        .join(shapes.select("shape_id", *columns), "shape_id", "left")
        .drop("shape_id")
    )


def with_verdicts(
    events: DataFrame, catalog: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``verdict``, ``n_new`` and ``n_misfit`` to materialized events that have a ``shape_id``."""
    columns = ("verdict", "n_new", "n_misfit")
    checked_shapes = check_shapes(
        distinct_shapes(events.filter("outline IS NOT NULL")), catalog
    )
    return join_shape_columns(
        events, scratch.keep(checked_shapes.select("shape_id", *columns)), *columns
    )

"""Reports that profile inferred message schemas and compare them with a catalog.

Untyped events are excluded. Events are first aggregated by distinct shape, so fields are processed once per shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from eventweir.functions.shapes import COLUMN_KEYS, PROCESSING_TIME_FIELD, parent_path
from eventweir.operators.conformance import distinct_shapes, match_columns, with_fields
from eventweir.operators.events import typed_events
from eventweir.operators.evolution import evolve_catalog_from_shapes, first_seen_shapes
from eventweir.operators.running import with_rank
from eventweir.warehouse.scratch import ScratchSpace


def aggregate_field_variants(shapes: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``n_events`` and the given aggregates per table and ``field`` (path, type and mode) of storable shapes."""
    fields = shapes.withColumn("field", explode("fields")).filter(
        col("field.field_path") != PROCESSING_TIME_FIELD
    )
    return fields.groupBy("table_name", "field").agg(
        F.sum("n_events").alias("n_events"), *aggregates
    )


def detect_schema_drift(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each observed or declared field path with its ``status``: ``new``, ``unused``, ``misfit`` or ``known``."""
    time_range_aggs = F.min("event_time").alias("first_seen"), F.max(
        "event_time"
    ).alias("last_seen")
    rollup_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    variants = aggregate_field_variants(
        distinct_shapes(typed_events(messages, "outline"), *time_range_aggs),
        *rollup_aggs,
    )
    variants_by_path = match_columns(variants, catalog).groupBy(
        "table_name", "field.field_path"
    )
    observed_fields = variants_by_path.agg(
        F.sum("n_events").alias("n_events"),
        F.sum(when(col("status") == "misfit", col("n_events"))).alias("n_misfit"),
        sort_array(collect_set("field.field_type")).alias("sent_types"),
        *rollup_aggs,
    )
    declared_fields = catalog.filter(
        col("field_path") != PROCESSING_TIME_FIELD
    ).selectExpr(*COLUMN_KEYS, "true AS is_declared")
    status = (
        when(isnull("is_declared"), "new")
        .when(col("n_events") == 0, "unused")
        .when(col("n_misfit") > 0, "misfit")
        .otherwise("known")
    )
    return (
        observed_fields.join(declared_fields, COLUMN_KEYS, "full")
        .fillna(0, ["n_events", "n_misfit"])
        .withColumns({"status": status, "sent_types": coalesce("sent_types", array())})
        .select(
            *COLUMN_KEYS,
            "status",
            "n_events",
            "n_misfit",
            "sent_types",
            "first_seen",
            "last_seen",
        )
    )


def find_schema_conflicts(
    messages: DataFrame, catalog: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``field`` that is incompatible after schema evolution, and the ``column`` it conflicts with."""
    return (
        _join_evolved_catalog(messages, catalog, scratch)
        .filter("status IN ('misfit', 'twin')")
        .drop("status")
    )


def find_majority_type_mismatches(
    messages: DataFrame, catalog: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find each ``column`` where events with one rejected ``field`` (``n_sent``) outnumber accepted events (``n_fitting``)."""
    is_compatible = col("status") == "fits"
    matched_fields = _join_evolved_catalog(messages, catalog, scratch).filter(
        "status != 'new'"
    )
    column_stats = matched_fields.groupBy("table_name", "column").agg(
        zeroifnull(F.sum(when(is_compatible, col("n_events")))).alias("n_fitting"),
        F.max(
            when(~is_compatible, struct(col("n_events").alias("n_sent"), "field"))
        ).alias("commonest"),
    )
    return column_stats.select(
        "table_name", "column", "n_fitting", "commonest.*"
    ).filter("n_sent > n_fitting")


def _join_evolved_catalog(
    messages: DataFrame, catalog: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join the field variants, with their ``first_seq``, to the catalog that would result from loading the messages."""
    shapes = scratch.keep(first_seen_shapes(typed_events(messages, "outline")))
    evolved_catalog = evolve_catalog_from_shapes(shapes, catalog, scratch).catalog_from(
        catalog
    )
    return match_columns(
        aggregate_field_variants(shapes, F.min("seq").alias("first_seq")),
        evolved_catalog,
    )


def profile_record_widths(messages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``n_events``, the distinct key count ``n_keys`` and the mean ``keys_per_event`` for each RECORD path."""
    variants = scratch.keep(
        aggregate_field_variants(distinct_shapes(typed_events(messages, "outline")))
    )
    child_counts = variants.groupBy(
        "table_name", parent_path("field.field_path").alias("field_path")
    ).agg(
        count_distinct("field.field_path").alias("n_keys"),
        F.sum("n_events").alias("n_members"),
    )
    return (
        variants.filter("field.field_type = 'RECORD'")
        .groupBy("table_name", "field.field_path")
        .agg(F.sum("n_events").alias("n_events"))
        .join(child_counts, COLUMN_KEYS)
        .selectExpr(
            *COLUMN_KEYS, "n_events", "n_keys", "n_members / n_events AS keys_per_event"
        )
    )


def rank_shapes(messages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign ``shape_rank`` to each table's storable shapes by descending ``n_events``, then by the integer ``first_seq``."""
    outlines = distinct_shapes(
        typed_events(messages, "outline"), F.min("seq").alias("first_seq")
    ).filter("flaw IS NULL")
    shapes = outlines.groupBy("table_name", "fields").agg(
        F.min("first_seq").alias("first_seq"), F.sum("n_events").alias("n_events")
    )
    shape_stats = shapes.selectExpr(
        "*", "bigint(size(fields)) AS n_fields", "-n_events AS rarity"
    ).drop("fields")
    # With dynamic keys, a table has nearly as many shapes as events, too many to rank in a single task.
    return with_rank(
        scratch.keep(shape_stats), "shape_rank", ["table_name"], ["rarity"], "first_seq"
    ).drop("rarity")


def profile_arrays(messages: DataFrame) -> DataFrame:
    """Return event, array and element counts and child field names per repeated field path and element type."""
    candidates = messages.filter(col("payload").contains("["))
    arrays = typed_events(candidates, "outline", "arrays").select(
        "table_name", "outline", inline("arrays")
    )
    stats_by_shape = arrays.groupBy(*COLUMN_KEYS, "outline").agg(
        count("*").alias("n_events"),
        F.sum(size("lengths")).alias("n_arrays"),
        F.sum(aggregate("lengths", lit(0), lambda total, length: total + length)).alias(
            "n_elements"
        ),
        F.max(array_max("lengths")).cast("bigint").alias("max_length"),
    )
    array_path = col("field_path")
    array_field = get(
        F.filter("fields", lambda field: field["field_path"] == array_path), 0
    )
    child_paths = F.filter(
        "fields.field_path", lambda path: parent_path(path) == array_path
    )
    variants = (
        with_fields(stats_by_shape)
        .filter("flaw IS NULL")
        .withColumn("field_type", array_field["field_type"])
        .select("*", posexplode_outer(child_paths).alias("place", "child"))
    )
    is_first = zeroifnull("place") == 0
    return variants.groupBy(*COLUMN_KEYS, "field_type").agg(
        *(
            F.sum(when(is_first, col(name))).alias(name)
            for name in ("n_events", "n_arrays", "n_elements")
        ),
        F.max("max_length").alias("max_length"),
        sort_array(collect_set(substring_index("child", ".", -1))).alias("child_names"),
    )

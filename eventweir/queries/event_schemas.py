"""Event schema inference, validation against the catalog, and schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from eventweir.functions.shapes import COLUMN_KEYS, PROCESSING_TIME_FIELD
from eventweir.operators.conformance import (
    distinct_shapes,
    with_shape_id,
    with_verdicts,
)
from eventweir.operators.events import ROUTING_FIELDS, parse_events, route, typed_events
from eventweir.operators.evolution import first_seen_shapes
from eventweir.plans.schema_changes import evolve_catalog
from eventweir.queries.inputs import (
    create_declared_dataset,
    read_declared_fields,
    read_kafka_messages,
    kafka_records,
    open_dataset,
    pubsub_messages,
)
from eventweir.reports import schemas, values
from eventweir.warehouse.catalog import Catalog
from eventweir.warehouse.scratch import ScratchSpace

_FIELD_AND_COLUMN = (
    "field.field_path",
    "field.field_type AS sent_type",
    "field.field_mode AS sent_mode",
    "column.field_path AS column_path",
    "column.field_type AS column_type",
    "column.field_mode AS column_mode",
)


def read_catalog_columns(catalog: Catalog) -> DataFrame:
    """Read the columns of a catalog evolved from messages with numeric ids."""
    return catalog.fields().selectExpr(
        *COLUMN_KEYS, "field_type", "field_mode", "bigint(added_by) AS added_by"
    )


def _events_with_shapes(
    spark: SparkSession, data_dir: str, condition: str, column: str
) -> DataFrame:
    """Return events whose shape matches ``condition``, joined with that shape's ``column``.

    Untyped events are included. Types are inferred once per distinct shape.
    """
    scratch = ScratchSpace(spark)
    routed = route(
        parse_events(kafka_records(spark, data_dir), "outline", envelope=ROUTING_FIELDS)
    )
    events = scratch.keep(
        with_shape_id(routed.select("record_id", "table_name", "outline"))
    )
    return events.join(
        scratch.keep(
            distinct_shapes(events).filter(condition).select("shape_id", column)
        ),
        "shape_id",
    )


def infer_event_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of each storable event, returning one row per field."""
    return _events_with_shapes(spark, data_dir, "flaw IS NULL", "fields").select(
        "record_id", inline("fields")
    )


def unstorable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that cannot be stored in a typed table, with the reason and the first invalid field."""
    return _events_with_shapes(spark, data_dir, "flaw IS NOT NULL", "flaw").select(
        "record_id", "table_name", "flaw.*"
    )


def check_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each event conforms to its table's declared schema, and report the reason if not."""
    scratch = ScratchSpace(spark)
    events = typed_events(kafka_records(spark, data_dir), "outline").select(
        "record_id", "table_name", "outline"
    )
    return with_verdicts(
        scratch.keep(with_shape_id(events)),
        read_declared_fields(spark, data_dir),
        scratch,
    )


def build_evolved_catalog(
    spark: SparkSession, data_dir: str, output: str | None
) -> Catalog:
    """Evolve the declared catalog from the Kafka log, persist it and return it."""
    catalog = create_declared_dataset(spark, data_dir, output).catalog
    with ScratchSpace(spark) as scratch:
        evolve_catalog(
            catalog,
            first_seen_shapes(
                typed_events(read_kafka_messages(spark, data_dir), "outline")
            ),
            "log",
            scratch,
        )
    return catalog


def evolve_table_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add missing tables and fields from the log to the catalog, inferring each type from its first occurrence."""
    return read_catalog_columns(build_evolved_catalog(spark, data_dir, output))


def infer_table_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer a new dataset's catalog from Pub/Sub messages alone and report each field's fill rate."""
    catalog = open_dataset(spark, output).catalog
    scratch = ScratchSpace(spark)
    shapes = scratch.keep(
        first_seen_shapes(typed_events(pubsub_messages(spark, data_dir), "outline"))
    )
    evolution = evolve_catalog(catalog, shapes, "subscription", scratch)

    accepted_fields = (
        evolution.judge(shapes)
        .filter("NOT clashes")
        .withColumn("field_path", explode("fields.field_path"))
    )
    field_counts = scratch.keep(
        accepted_fields.groupBy(*COLUMN_KEYS).agg(F.sum("n_events").alias("n_events"))
    )
    totals = field_counts.filter(col("field_path") == PROCESSING_TIME_FIELD).selectExpr(
        "table_name", "n_events AS n_total"
    )
    columns = (
        read_catalog_columns(catalog)
        .join(field_counts, COLUMN_KEYS)
        .join(totals, "table_name")
    )
    return columns.withColumn("fill_rate", col("n_events") / col("n_total")).drop(
        "n_total"
    )


def schema_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that route events to the fallback table, with the incoming type and the final column type."""
    conflicts = schemas.find_schema_conflicts(
        read_kafka_messages(spark, data_dir),
        read_declared_fields(spark, data_dir),
        ScratchSpace(spark),
    )
    return conflicts.selectExpr(
        "table_name", *_FIELD_AND_COLUMN, "n_events", "first_seq AS first_record_id"
    )


def outvoted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns incompatible with most incoming values, e.g. because an atypical first event set their type.

    Declaring such a column with the incoming type before the load keeps those events out of the fallback table.
    """
    mismatches = schemas.find_majority_type_mismatches(
        read_kafka_messages(spark, data_dir),
        read_declared_fields(spark, data_dir),
        ScratchSpace(spark),
    )
    return mismatches.selectExpr(
        "table_name", *_FIELD_AND_COLUMN, "n_sent", "n_fitting"
    )


def map_like_records(
    spark: SparkSession, data_dir: str, sparseness: float = 10
) -> DataFrame:
    """Compare each record field's distinct key count with its keys per event to find producers using dynamic keys.

    A record ``is_map_like`` if it has at least ``sparseness`` times as many keys as an event populates. Every
    key becomes a column, so such records cause unbounded schema growth.
    """
    record_widths = schemas.profile_record_widths(
        read_kafka_messages(spark, data_dir), ScratchSpace(spark)
    )
    return record_widths.withColumn(
        "is_map_like", col("n_keys") >= sparseness * col("keys_per_event")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift before a load, classifying fields as new, unused, incompatible or matching the catalog."""
    return schemas.detect_schema_drift(
        read_kafka_messages(spark, data_dir), read_declared_fields(spark, data_dir)
    )


def altered_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a load would silently alter when converting them to their declared column types (dry run)."""
    lossy_conversions = values.find_lossy_conversions(
        read_kafka_messages(spark, data_dir), read_declared_fields(spark, data_dir)
    )
    return lossy_conversions.withColumnRenamed("first_seq", "first_record_id")


def distinct_event_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct schemas of each table's storable events, ranked by event count."""
    shapes = schemas.rank_shapes(
        read_kafka_messages(spark, data_dir), ScratchSpace(spark)
    )
    return shapes.selectExpr(
        "first_seq AS first_record_id",
        "table_name",
        "n_events",
        "n_fields",
        "shape_rank",
    )


def profile_array_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's repeated fields: element type, lengths, and the merged fields of object arrays."""
    return schemas.profile_arrays(read_kafka_messages(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each table's fields to help choose clustering fields."""
    return values.estimate_cardinalities(read_kafka_messages(spark, data_dir))

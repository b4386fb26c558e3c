"""Queries that run each event normalization step separately and report its effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
    to_date,
    when,
)

from eventweir.functions import dates, names
from eventweir.operators.envelopes import check_envelopes
from eventweir.operators.events import parse_events
from eventweir.operators.raw_messages import (
    colliding_keys,
    distinct_keys,
    prune_messages,
    string_values,
)
from eventweir.queries.inputs import kafka_records


def clean_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw key, at any depth, to its snake case, Pascal case and sanitized column names."""
    return (
        distinct_keys(kafka_records(spark, data_dir))
        .groupBy("raw_key")
        .agg(count("*").alias("n_events"))
        .withColumn("snake_name", names.to_snake_case(col("raw_key")))
        .withColumn("pascal_name", names.to_pascal_case(col("snake_name")))
        .withColumn("clean_name", names.sanitize_column_name(col("pascal_name")))
        .select("raw_key", "snake_name", "pascal_name", "clean_name", "n_events")
    )


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events where different keys of one object map to the same column name, and count the values lost."""
    collisions = colliding_keys(kafka_records(spark, data_dir))
    return collisions.groupBy("record_id", "field_path").agg(
        count("*").alias("n_objects"),
        sort_array(array_distinct(flatten(collect_list("keys")))).alias("raw_keys"),
        F.sum(greatest(col("n_values") - 1, lit(0))).alias("n_lost"),
    )


def localize_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct datetime string in the events to its formatted local time."""
    datetime_strings = string_values(kafka_records(spark, data_dir)).filter(
        dates.is_datetime("raw_text")
    )
    counts = datetime_strings.groupBy("raw_text").agg(count("*").alias("n_values"))
    return counts.select(
        "raw_text",
        dates.format_timestamp(dates.parse_datetime("raw_text")).alias("local_text"),
        "n_values",
    )


def classify_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datetime, date and plain string values per key, to identify keys with mixed formats."""
    value_counts = (
        string_values(kafka_records(spark, data_dir))
        .groupBy("raw_key", "raw_text")
        .count()
    )
    return value_counts.groupBy(
        "raw_key", dates.infer_string_type("raw_text").alias("string_type")
    ).agg(
        F.sum("count").alias("n_values"),
        count("*").alias("n_distinct"),
        F.min("raw_text").alias("min_text"),
        F.max("raw_text").alias("max_text"),
    )


def _extract_leaf_values(records: DataFrame) -> DataFrame:
    leaves = parse_events(records, "leaves", envelope=()).select(
        "record_id", inline("leaves")
    )
    return leaves.withColumn(
        "integer_value", when(col("kind") == "integer", col("text").try_cast("bigint"))
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten normalized events of all types into one long-format table of leaf paths and values."""
    is_number = col("kind").isin("integer", "number")
    text = col("text")
    return _extract_leaf_values(kafka_records(spark, data_dir)).select(
        "record_id",
        "leaf_path",
        when(is_number, "number").otherwise(col("kind")).alias("json_kind"),
        when(~is_number, text).alias("text_value"),
        when(is_number, text.cast("double")).alias("number_value"),
        "integer_value",
    )


def epoch_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert integer fields whose names end in ``Epoch`` from Unix seconds to formatted local time."""
    # A matching raw key contains "epoch" literally or via Unicode escapes, so other payloads need not be parsed.
    candidates = kafka_records(spark, data_dir).filter(
        col("payload").rlike(r"(?i)epoch|\\u00[4-7]")
    )
    seconds = col("integer_value")
    epoch_values = _extract_leaf_values(candidates).filter(
        col("leaf_path").endswith("Epoch") & isnotnull(seconds)
    )
    return epoch_values.select(
        "record_id",
        "leaf_path",
        seconds.alias("epoch_seconds"),
        dates.epoch_to_local(seconds).alias("local_text"),
    )


def prune_empty_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count each event's nulls, empty arrays and empty objects, whose types cannot be inferred."""
    return prune_messages(kafka_records(spark, data_dir).select("record_id", "payload"))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize events recursively: localize datetimes, sanitize keys to Pascal case and remove empty values."""
    output_columns = ("event_json", "field_names", "n_leaves", "depth")
    return parse_events(
        kafka_records(spark, data_dir), *output_columns, envelope=()
    ).select("record_id", *output_columns)


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's processing timestamp and ingestion date, and whether a producer's timestamp was replaced."""
    return parse_events(kafka_records(spark, data_dir), envelope=()).select(
        "record_id",
        dates.processing_time("landed_at").alias("processing_time"),
        to_date("landed_at").alias("ingest_day"),
        isnotnull("old_stamp").alias("was_replaced"),
    )


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event's missing and mistyped envelope fields, and return the valid ones as typed columns."""
    return check_envelopes(kafka_records(spark, data_dir)).selectExpr(
        "record_id",
        "Id AS event_id",
        "Source AS event_source",
        "Type AS event_type",
        "SchemaVersion AS schema_version",
        "DataVersion AS data_version",
        "CreatedAt AS created_at",
        "missing_fields",
        "mistyped_fields",
        "is_valid",
    )

"""Queries for routing events to their destination tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from eventweir.functions.names import qualified_table_name
from eventweir.operators.events import ROUTING_FIELDS, parse_events, route
from eventweir.operators.table_suggestions import suggest_tables
from eventweir.queries.inputs import (
    DATASET_ID,
    PROJECT_ID,
    check_input_unchanged,
    read_kafka_messages,
    kafka_records,
    resolve_output_folder,
)
from eventweir.reports import traffic
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.scratch import ScratchSpace

HOLD_OUT_EVERY = 5


def route_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each event's table and its qualified name, writing typed and untyped events to separate partitions."""
    events = route(
        parse_events(
            kafka_records(spark, data_dir), "event_json", envelope=ROUTING_FIELDS
        )
    )
    qualified_name = qualified_table_name(
        lit(PROJECT_ID), lit(DATASET_ID), "table_name"
    )
    routed_events = events.select(
        "record_id",
        "table_name",
        qualified_name.alias("table_address"),
        "event_json",
        "is_untyped",
    )
    check_input_unchanged(output, "routed", kafka_records(spark, data_dir))
    routed_log = AppendLog(resolve_output_folder(spark, output) / "routed")
    routed_log.append(routed_events, "log", partition_by=["is_untyped"])
    return routed_log.read_loads("log").drop("event_json")


def table_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source and type variants that map to the same table, flagging the most frequent one."""
    collisions = traffic.find_table_name_collisions(
        read_kafka_messages(spark, data_dir), ScratchSpace(spark)
    )
    return collisions.withColumnRenamed("first_seq", "first_record_id")


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's event count and cumulative share by arrival lag in days.

    Tables are partitioned by ingestion date, so this shows how many partitions a query must scan to cover
    a single event date.
    """
    return traffic.compute_arrival_lag_days(read_kafka_messages(spark, data_dir))


def suggest_table_for_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a table for untyped events, using only the field paths under ``Data``.

    Every fifth routed event is held out of training and also scored, so that accuracy can be evaluated.
    """
    is_labelled = ~col("is_untyped")
    events = route(
        parse_events(kafka_records(spark, data_dir), "outline", envelope=ROUTING_FIELDS)
    ).select(
        "record_id",
        "outline",
        when(is_labelled, col("table_name")).alias("label"),
        (is_labelled & (col("record_id") % HOLD_OUT_EVERY != 0)).alias("trains"),
    )
    suggestions = suggest_tables(events, ScratchSpace(spark))
    return suggestions.selectExpr(
        "record_id", "label AS true_table", "suggested_table", "confidence"
    )

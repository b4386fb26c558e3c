"""Queries over the raw Kafka message log, before normalization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    octet_length,
    zeroifnull,
)

from eventweir.functions.json_text import is_event, rejection_reason
from eventweir.operators.raw_messages import top_level_members, with_key_count
from eventweir.plans.resume import resume
from eventweir.queries.inputs import (
    CONSUMER_GROUP,
    check_input_unchanged,
    read_kafka_messages,
    kafka_records,
    resolve_output_folder,
)
from eventweir.reports import traffic
from eventweir.sources.kafka import PARTITION_KEY, POSITION_COLUMNS, KafkaConnection
from eventweir.sources.tables import read_table
from eventweir.warehouse.append_log import AppendLog

SUBSCRIBED_TOPICS = ("billing.events", "document.events")

PARTITION_CONTENTS_SQL = """
SELECT topic, partition_no, count(*) AS n_records, count(*) - count(payload) AS n_null,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS n_bytes,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       max(record_offset) - min(record_offset) + 1 - count(DISTINCT record_offset) AS n_skipped,
       min(create_time) AS first_time, max(create_time) AS last_time
FROM kafka_records
WHERE topic IN ('billing.events', 'document.events')
GROUP BY topic, partition_no
"""


def scan_subscribed_topics(
    spark: SparkSession,
    data_dir: str,
    topic: str | Sequence[str] = SUBSCRIBED_TOPICS,
    properties: Mapping[str, object] | None = None,
) -> DataFrame:
    """Summarize each partition of the subscribed topics: record and byte counts, offset range and gaps, and time range."""
    records = KafkaConnection.of(topic, properties).subscribed(
        kafka_records(spark, data_dir)
    )
    messages = records.select(
        *POSITION_COLUMNS, "create_time", octet_length("payload").alias("size")
    ).hint("rebalance")
    first_offset = F.min("record_offset")
    last_offset = F.max("record_offset")
    return messages.groupBy(*PARTITION_KEY).agg(
        count("*").alias("n_records"),
        count_if(isnull("size")).alias("n_null"),
        zeroifnull(F.sum("size")).alias("n_bytes"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count_distinct("record_offset")).alias(
            "n_skipped"
        ),
        F.min("create_time").alias("first_time"),
        F.max("create_time").alias("last_time"),
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key count and payload length of each record whose payload starts with a strictly valid JSON object."""
    events = kafka_records(spark, data_dir).filter(is_event("payload"))
    events_with_length = events.withColumn("n_chars", length("payload").cast("bigint"))
    return with_key_count(events_with_length).select(
        "record_id", "topic", "n_keys", "n_chars"
    )


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records that are not valid events, with their raw payload, rejection reason and log position."""
    records = kafka_records(spark, data_dir)
    rejected = records.filter(~is_event("payload")).withColumn(
        "reason", rejection_reason("payload")
    )
    check_input_unchanged(output, "quarantine", records)
    quarantine = AppendLog(resolve_output_folder(spark, output) / "quarantine")
    quarantine.append(
        rejected.select("record_id", *POSITION_COLUMNS, "reason", "payload"), "log"
    )
    return quarantine.read_loads("log")


def top_level_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, JSON type and text of each raw top-level field, for searching envelopes without a schema."""
    return top_level_members(
        kafka_records(spark, data_dir).select("record_id", "payload")
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per topic, for tuning the watermark delay and session gap."""
    return traffic.compute_delay_quantiles(
        read_kafka_messages(spark, data_dir), "topic"
    )


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Resume from the offsets committed by the loader's consumer group, write the events, and commit the new offsets."""
    commits = read_table(spark, data_dir, "offset_commits")
    return resume(
        kafka_records(spark, data_dir),
        commits,
        CONSUMER_GROUP,
        resolve_output_folder(spark, output),
        load_id,
    )

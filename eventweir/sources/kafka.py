"""Kafka message sources: live brokers or a stored copy of the log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, unix_micros

from eventweir.functions import dates

PARTITION_KEY = ["topic", "partition_no"]
POSITION_COLUMNS = [*PARTITION_KEY, "record_offset"]

# Spark's Kafka source rejects these client properties because it manages offsets, deserialization and commits.
_OFFSET_RESET = "auto.offset.reset"
_SPARK_MANAGED_PROPERTIES = (
    _OFFSET_RESET,
    "enable.auto.commit",
    "key.deserializer",
    "value.deserializer",
)


@dataclass(frozen=True)
class KafkaConnection:
    """The topics to subscribe to and the Kafka client properties as strings."""

    topics: tuple[str, ...]
    properties: Mapping[str, str]

    @classmethod
    def of(
        cls, topic: object, properties: Mapping[str, object] | None = None
    ) -> KafkaConnection:
        """Validate user settings and build a connection. ``topic`` is a name or a list; properties are scalars."""
        topics = [topic] if isinstance(topic, str) else topic
        if not (
            isinstance(topics, list | tuple)
            and topics
            and all(isinstance(t, str) and t for t in topics)
        ):
            raise ValueError(f"topic must be a name or a list of names, not {topic!r}")
        return cls(
            tuple(topics),
            {
                name: _format_property(name, value)
                for name, value in (properties or {}).items()
            },
        )

    def reader_options(self) -> dict[str, str]:
        """The options for Spark's Kafka source. ``auto.offset.reset`` says where a job without progress starts."""
        options = {
            f"kafka.{name}": value
            for name, value in self.properties.items()
            if name not in _SPARK_MANAGED_PROPERTIES
        }
        if _OFFSET_RESET in self.properties:
            options["startingOffsets"] = self.properties[_OFFSET_RESET]
        return options | {"subscribe": ",".join(self.topics)}

    def subscribed(self, records: DataFrame) -> DataFrame:
        """Filter stored log records to the subscribed topics."""
        return records.filter(col("topic").isin(*self.topics))


def _format_property(name: str, value: object) -> str:
    if value is None:
        return ""
    if not isinstance(value, str | int | float):
        raise ValueError(
            f"property {name} must be a string, number or boolean, not {value!r}"
        )
    return str(value).lower() if isinstance(value, bool) else str(value)


def read_kafka_stream(
    spark: SparkSession, connection: KafkaConnection, records_per_core: int = 500_000
) -> DataFrame:
    """Stream messages from the brokers. Requires the ``spark-sql-kafka-0-10`` package.

    Offset ranges are split into at least one Spark partition per core, which spreads a hot key or Kafka
    partition across tasks without a shuffle. Offsets are stored in the query's checkpoint.
    """
    cores = spark.sparkContext.defaultParallelism
    limits = {"minPartitions": cores, "maxOffsetsPerTrigger": cores * records_per_core}
    return broker_records_to_messages(
        spark.readStream.format("kafka")
        .options(**limits, **connection.reader_options())
        .load()
    )


def broker_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. The key is dropped, and ``seq`` holds the position in the log."""
    return records.select(
        struct(
            unix_micros("timestamp").alias("created"), "topic", "partition", "offset"
        ).alias("seq"),
        col("value").cast("string").alias("payload"),
        dates.from_instant("timestamp").alias("event_time"),
        dates.now().alias("arrived_at"),
    )


def log_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert stored log records to messages with ``POSITION_COLUMNS``, using ``landed_at`` as the arrival time."""
    return records.selectExpr(
        "record_id AS seq",
        "payload",
        "create_time AS event_time",
        "landed_at AS arrived_at",
        *POSITION_COLUMNS,
    )


def get_committed_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return a consumer group's latest committed offset per partition as ``start_offset``, even if it is a rewind."""
    latest_offset = max_by("next_offset", struct("committed_at", "commit_id"))
    return (
        commits.filter(col("group_id") == group_id)
        .groupBy(*PARTITION_KEY)
        .agg(latest_offset.alias("start_offset"))
    )

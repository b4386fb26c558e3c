"""Read messages from a Pub/Sub subscription, which has at-least-once delivery.

Spark has no Pub/Sub connector, so a subscription is represented by a folder of exported deliveries:
Parquet files with ``message_id``, ``payload`` and ``publish_time``.
"""

from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from eventweir.functions import dates
from eventweir.sources.tables import stream_files


def read_subscription(
    spark: SparkSession, subscription: str, retention: timedelta | None = None
) -> DataFrame:
    """Stream a subscription's deduplicated messages, with ``arrived_at`` set to the processing time."""
    deliveries = stream_files(spark, subscription, "pubsub_messages")
    return deliveries_to_messages(drop_redeliveries(deliveries, retention)).withColumn(
        "arrived_at", dates.now()
    )


def deliveries_to_messages(deliveries: DataFrame) -> DataFrame:
    """Convert stored deliveries to messages, using ``publish_time`` as the arrival time."""
    return deliveries.selectExpr(
        "message_id AS seq",
        "payload",
        "publish_time AS event_time",
        "publish_time AS arrived_at",
    )


def drop_redeliveries(
    deliveries: DataFrame, retention: timedelta | None = None
) -> DataFrame:
    """Deduplicate by ``message_id``. A streaming query keeps seen ids in its state, indefinitely by default.

    The broker never delivers messages older than the subscription's ``retention``. If it is provided, older
    ids are evicted, which bounds the state size.
    """
    if not deliveries.isStreaming:
        return deliveries.dropDuplicates(["message_id"])
    prefiltered = deliveries.filter(
        arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()("message_id")
    )
    if retention is None:
        return prefiltered.dropDuplicates(["message_id"])
    return (
        prefiltered.withColumn("published", dates.to_instant(col("publish_time")))
        .withWatermark(
            "published", f"{retention // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicatesWithinWatermark(["message_id"])
        .drop("published")
    )


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    """Flag the first occurrence of each id in an Arrow batch. Only the ids are sent to Python.

    Streaming deduplication has no partial aggregation, so this reduces bursts of redeliveries before the shuffle.
    """
    return pc.equal(pc.index_in(ids, ids), pa.array(range(len(ids)), pa.int32()))

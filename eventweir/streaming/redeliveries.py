"""Deduplicate messages from an at-least-once subscription into a routed table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventweir.operators.events import ROUTING_FIELDS, parse_events, route
from eventweir.sources.pubsub import drop_redeliveries
from eventweir.streaming.jobs import Batch, StreamingJob
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder

_ROUTED_SCHEMA = (
    "message_id bigint, publish_time timestamp_ntz, table_name string, raw_text string"
)


class RedeliveryDedup(StreamingJob):
    """Deduplicate deliveries in any order and write each message's text and table (null for non-events) to ``routed``.

    Seen message IDs are kept in Spark's state store, either indefinitely or for the subscription's ``retention``.
    """

    def __init__(self, folder: Folder, retention: timedelta | None = None):
        super().__init__(folder / "checkpoint")
        self._retention = retention
        self.routed = AppendLog(folder / "routed", _ROUTED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages_df = drop_redeliveries(stream, self._retention).withColumn(
            "raw_text", col("payload")
        )
        return route(
            parse_events(messages_df, envelope=ROUTING_FIELDS, keep_rejected=True)
        ).select(self.routed.schema.names)

    def process(self, batch: Batch) -> None:
        batch.append_to(self.routed)

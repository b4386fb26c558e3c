"""Detect late records using per-partition event-time watermarks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from eventweir.functions.dates import millis_between
from eventweir.operators.running import with_running_max
from eventweir.operators.sessions import SESSION_GAP
from eventweir.sources.kafka import PARTITION_KEY, POSITION_COLUMNS
from eventweir.streaming.jobs import Batch, SnapshotStore, StreamingJob
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace

ALLOWED_DISORDER = timedelta(minutes=1)

_LATE_RECORD_SCHEMA = """
    record_id bigint, topic string, partition_no bigint, watermark_at timestamp_ntz, behind_ms bigint,
    is_expired boolean"""


class LateRecordDetector(StreamingJob):
    """Append late log records to ``late``. Input must be in offset order within each partition.

    A record's watermark is the maximum event time at lower offsets in its partition, minus ``disorder``. Spark's
    built-in watermark can't express this, as it is global and advances only between batches. A record is expired
    if a session containing only that record would have closed. The state is one timestamp per partition.
    """

    def __init__(
        self,
        folder: Folder,
        disorder: timedelta = ALLOWED_DISORDER,
        gap: timedelta = SESSION_GAP,
    ):
        super().__init__(folder / "checkpoint")
        self._disorder = disorder
        self._gap = gap
        self._partition_times = SnapshotStore(self.checkpoint, "partition_times")
        self.late = AppendLog(folder / "late", _LATE_RECORD_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("record_id", *POSITION_COLUMNS, "create_time")

    def process(self, batch: Batch) -> None:
        with ScratchSpace(self.spark) as scratch:
            records = scratch.keep(batch.rows)
            event_times = records.selectExpr(*PARTITION_KEY, "create_time AS reached")
            with_progress = with_running_max(
                records, "progress", "create_time", PARTITION_KEY, "record_offset"
            )
            if (
                previous_max_times := self._partition_times.latest(
                    before=batch.step
                ).rows
            ) is not None:
                with_progress = with_progress.join(
                    previous_max_times, PARTITION_KEY, "left"
                )
                with_progress = with_progress.withColumn(
                    "progress", greatest("progress", "reached")
                )
                event_times = event_times.union(previous_max_times)
            self.late.append(self._late_ones(with_progress), batch.load_id)
            self._partition_times.save(
                batch.step,
                event_times.groupBy(*PARTITION_KEY).agg(
                    F.max("reached").alias("reached")
                ),
            )

    def _late_ones(self, records: DataFrame) -> DataFrame:
        event_time = col("create_time")
        watermark = col("progress") - self._disorder
        return records.filter(event_time < watermark).select(
            "record_id",
            *PARTITION_KEY,
            watermark.alias("watermark_at"),
            millis_between(event_time, watermark).alias("behind_ms"),
            (event_time + self._gap <= watermark).alias("is_expired"),
        )

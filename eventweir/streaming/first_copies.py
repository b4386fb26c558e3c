"""Low-latency deduplication: emit an event's first occurrence immediately and drop duplicates for a fixed interval."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventweir.functions import dates
from eventweir.operators.events import with_dedup_keys
from eventweir.operators.sessions import SESSION_GAP
from eventweir.operators.spacing import downsample
from eventweir.streaming.jobs import Batch, SnapshotStore, StreamingJob
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace

_PASSED_SCHEMA = "seq {seq_type}, dedup_key string, table_name string, event_time timestamp_ntz, event_json string"


class FirstSeenDedup(StreamingJob):
    """Deduplicate routed events and append the result to ``passed``. Input must be in event-time order.

    A duplicate is emitted only if it occurs at least ``ttl`` after the last emitted occurrence; dropped duplicates
    don't extend the TTL. The state holds the digest and event time of the events emitted within the last ``ttl``.

    ``dropDuplicatesWithinWatermark`` is avoided because it evicts state only between batches, so its result
    depends on batch boundaries, and because it shuffles all duplicates of a row to one task.
    """

    def __init__(
        self, folder: Folder, ttl: timedelta = SESSION_GAP, seq_type: str = "bigint"
    ):
        super().__init__(folder / "checkpoint")
        self._wait = ttl
        self._holding = SnapshotStore(self.checkpoint, "holding")
        self.passed = AppendLog(
            folder / "passed", _PASSED_SCHEMA.format(seq_type=seq_type)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_dedup_keys(stream).select("digest", *self.passed.schema.names)

    def process(self, batch: Batch) -> None:
        with ScratchSpace(self.spark) as scratch:
            events, metrics = scratch.keep_measured(
                batch.rows, latest=F.max("event_time")
            )
            if metrics["latest"] is None:
                return
            candidates = events.groupBy("digest", "event_time").agg(
                F.min("seq").alias("seq")
            )
            if (
                already_emitted := self._holding.latest(before=batch.step).rows
            ) is not None:
                # State rows replace matching candidates. Their seq is null, so they aren't emitted again.
                new_candidates = candidates.join(
                    already_emitted, ["digest", "event_time"], "left_anti"
                )
                candidates = new_candidates.unionByName(
                    already_emitted, allowMissingColumns=True
                )
            deduplicated = downsample(
                candidates, ["digest"], "event_time", self._wait, scratch
            )

            self.passed.append(
                events.join(deduplicated, "seq", "left_semi").drop("digest"),
                batch.load_id,
            )
            is_within_ttl = col("event_time") + self._wait > dates.timestamp_literal(
                metrics["latest"]
            )
            self._holding.save(
                batch.step,
                deduplicated.filter(is_within_ttl).select("digest", "event_time"),
            )

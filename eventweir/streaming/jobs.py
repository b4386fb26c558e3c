"""Shared streaming infrastructure: a ``foreachBatch`` base job and a snapshot store for state between batches.

Spark's built-in state store sends all rows of a key to one task, so only jobs without key skew use it. Jobs that
may have hot keys run the batch operators instead, which split those keys, and persist their open state in a table.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventweir.sources.replay import ReplaySource
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder, OwnedFolder

# Appended to the last batch's step to identify the end-of-stream flush.
END_SUFFIX = ".end"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Batch:
    """One micro-batch. Spark commits a batch only after processing it, so it may be processed more than once."""

    rows: DataFrame
    number: int
    query_id: str

    @property
    def step(self) -> str:
        """The batch number, zero-padded so that it sorts lexicographically."""
        return f"{self.number:012d}"

    @property
    def load_id(self) -> str:
        """An idempotency key that is stable across retries of this batch and unique across queries."""
        return f"{self.query_id}.{self.step}"

    def append_to(self, output: AppendLog) -> None:
        if not output.append(self.rows, self.load_id):
            self.skip()

    def skip(self) -> None:
        """Send an already written batch to the noop sink. It must still be computed for Spark to commit its state."""
        self.rows.write.format("noop").mode("append").save()


class StreamingJob(ABC):
    """A query that transforms a stream in ``prepare`` and writes each micro-batch in ``process``."""

    output_mode = "append"

    def __init__(self, checkpoint: Folder):
        self.checkpoint = checkpoint
        self.spark = checkpoint.spark
        self._progress = checkpoint / "progress"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def finish(self) -> None:
        """Flush any buffered rows at the end of the stream. Does nothing by default."""
        return None

    def was_started(self) -> bool:
        """Return whether a query has already been started with this checkpoint."""
        return self._progress.exists()

    def start(
        self, stream: DataFrame | ReplaySource, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from the checkpoint. It triggers every ``interval`` if given, else uses ``availableNow``."""
        spark_context = self.spark.sparkContext
        is_replay = isinstance(stream, ReplaySource)
        self.checkpoint.claim("source", "replay" if is_replay else "stream")

        def process_batch(df: DataFrame, batch_id: int) -> None:
            df = self.prepare(stream.batch(batch_id)) if is_replay else df
            self.process(
                Batch(
                    df,
                    batch_id,
                    spark_context.getLocalProperty("sql.streaming.queryId"),
                )
            )

        source = stream.ticks() if is_replay else self.prepare(stream)
        writer = source.writeStream.foreachBatch(process_batch).outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.option("checkpointLocation", self._progress.path).start()

    def run_to_end(self, stream: DataFrame | ReplaySource) -> None:
        """Process a bounded stream, such as a stored backlog, to completion."""
        self.start(stream).awaitTermination()
        self.finish()


@dataclass(frozen=True)
class Snapshot:
    """The state saved by one step: rows and a few named values. Empty before the first step."""

    step: str | None = None
    rows: DataFrame | None = None
    values: dict[str, Any] = field(default_factory=dict)

    def time(self, name: str) -> datetime | None:
        return (
            datetime.fromisoformat(self.values[name]) if self.values.get(name) else None
        )


class SnapshotStore:
    """Store one snapshot per step in the query's checkpoint folder. A retried step starts from the same snapshot."""

    def __init__(self, checkpoint: Folder, name: str):
        self._folder = checkpoint / name
        self._saved: list[OwnedFolder] = []

    def latest(self, before: str | None = None) -> Snapshot:
        """Return the latest snapshot, optionally limited to steps earlier than ``before``."""
        steps = [name.removeprefix("step-") for name in self._folder.names("step-")]
        step = max(
            (step for step in steps if before is None or step < before), default=None
        )
        if step is None:
            return Snapshot()
        folder = self._folder / f"step-{step}"
        values = json.loads((folder / "values.json").read_text())
        df = None
        if schema := values.pop("schema"):
            df = folder.spark.read.schema(StructType.fromJson(schema)).parquet(
                (folder / "rows").path
            )
        return Snapshot(step, df, values)

    def save(self, step: str, df: DataFrame | None = None, **values: Any) -> None:
        """Save a step's snapshot unless it already exists, and delete obsolete snapshots written by this run."""

        def write_snapshot(staging_folder: Folder) -> None:
            schema = None
            if df is not None:
                df.write.parquet((staging_folder / "rows").path)
                schema = df.schema.jsonValue()
            (staging_folder / "values.json").write_text(
                json.dumps(values | {"schema": schema}, default=str)
            )

        if snapshot_folder := self._folder.publish(f"step-{step}", write_snapshot):
            self._saved.append(snapshot_folder)
        if len(self._saved) > 2:
            self._saved.pop(0).remove()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def latest_time(*timestamps: datetime | None) -> datetime | None:
    """Return the latest timestamp, ignoring ``None`` values."""
    return max(filter(None, timestamps), default=None)

"""Replay a stored backlog through a streaming job as ordered, bounded micro-batches."""

import hashlib
import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    percentile_approx,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, IntegralType

from eventweir.functions.columns import checksum
from eventweir.operators.partitioning import MEGABYTE, estimated_bytes
from eventweir.sources.tables import MEGABYTES_PER_CORE
from eventweir.warehouse.folders import Folder

# Writing a range-partitioned copy of a table costs about this many full scans.
COST_OF_COPY = 3

_RANGE_COLUMN = "replay_range"


class ReplaySource:
    """A ``StreamingJob`` source whose micro-batches are consecutive ranges of a table's ``order_column``.

    Range bounds are computed once, from that column alone, and stored in ``folder``. Spark tracks progress by
    streaming one tick (a marker file) per range. Each batch reads its range in place using predicate pushdown,
    then applies ``transform``. A range-partitioned copy is written first only if the files span many ranges.

    Batch size scales with the cluster, not the table. There are at least ``min_batches`` if the values allow it.
    Rows with the same ``order_column`` value share a batch, and nulls come first. Reusing the folder with
    different input raises ``InputChangedError``.
    """

    def __init__(
        self,
        df: DataFrame,
        order_column: str,
        folder: Folder,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        min_batches: int = 2,
    ):
        self._rows = df
        self._order = order_column
        self._transform = transform
        self._folder = folder / "replay"
        self._bounds = self._plan(min_batches)
        self._folder.publish("ticks", self._write_ticks)
        self._is_copied = (self._folder / "ranges").exists() or self._is_scattered()
        if self._is_copied:
            writer = (
                df.withColumn(_RANGE_COLUMN, self._range_number())
                .hint("rebalance", _RANGE_COLUMN)
                .write.partitionBy(_RANGE_COLUMN)
            )
            self._folder.publish(
                "ranges", lambda staging_folder: writer.parquet(staging_folder.path)
            )

    def ticks(self) -> DataFrame:
        """Return a stream with one micro-batch per range. Only the batch ids are used."""
        return self._folder.spark.readStream.option("maxFilesPerTrigger", 1).text(
            (self._folder / "ticks").path
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the transformed rows of one range."""
        if self._is_copied:
            partitioned = self._folder.spark.read.parquet(
                (self._folder / "ranges").path
            )
            return self._transform(
                partitioned.filter(col(_RANGE_COLUMN) == batch_id).drop(_RANGE_COLUMN)
            )
        df = self._rows
        order_column = col(self._order)
        bounds = self._typed_bounds()
        if batch_id > 0:
            df = df.filter(order_column > bounds[batch_id - 1])
        if batch_id < len(self._bounds):
            df = df.filter(order_column.isNull() | (order_column <= bounds[batch_id]))
        return self._transform(df)

    def _plan(self, min_batches: int) -> list[str]:
        """Return the inclusive upper bound of every range except the last, as strings."""
        size_bytes = estimated_bytes(self._rows)
        cores = self._folder.spark.sparkContext.defaultParallelism
        n_batches = max(
            min_batches, math.ceil(size_bytes / (cores * MEGABYTES_PER_CORE * MEGABYTE))
        )
        probabilities = [i / n_batches for i in range(1, n_batches + 1)]
        quantiles = percentile_approx(
            self._order, probabilities, max(10_000, 10 * n_batches)
        )
        bounds = array_remove(array_distinct(quantiles), F.max(self._order)).cast(
            "array<string>"
        )
        bounds, order_checksum = self._rows.agg(bounds, checksum(self._order)).first()
        fingerprint = json.dumps(
            [sorted(self._rows.inputFiles()), size_bytes, order_checksum]
        )
        self._folder.claim("backlog", hashlib.sha256(fingerprint.encode()).hexdigest())
        return json.loads(self._folder.remember("bounds", json.dumps(bounds or [])))

    def _write_ticks(self, staging_folder: Folder) -> None:
        for batch_id in range(len(self._bounds) + 1):
            (staging_folder / str(batch_id)).write_text("tick")

    def _is_scattered(self) -> bool:
        """Return whether data skipping is so ineffective that reading in place costs more than a partitioned copy."""
        if len(self._bounds) < COST_OF_COPY:
            return False
        if not isinstance(self._rows.schema[self._order].dataType, IntegralType):
            # Parquet statistics are not used for timestamp_ntz columns.
            return True
        split = struct(input_file_name(), input_file_block_start()).alias("split")
        splits = self._rows.select(
            split, self._range_number().alias(_RANGE_COLUMN)
        ).groupBy("split")
        split_stats = splits.agg(
            count("*").alias("n_rows"),
            (F.max(_RANGE_COLUMN) - F.min(_RANGE_COLUMN) + 1).alias("n_reads"),
        )
        return (
            split_stats.selectExpr("sum(n_rows * n_reads) / sum(n_rows)").first()[0]
            > COST_OF_COPY
        )

    def _range_number(self) -> Column:
        return size(
            F.filter(self._typed_bounds(), lambda bound: bound < col(self._order))
        )

    def _typed_bounds(self) -> Column:
        return lit(self._bounds).cast(
            ArrayType(self._rows.schema[self._order].dataType)
        )

"""Choose the partition count from the input size, so that the same job scales from megabytes to terabytes."""

from pyspark.sql import DataFrame

MEGABYTE = 1 << 20
# Minimum split size of Spark's file scans.
MIN_SPLIT_BYTES = 4 * MEGABYTE


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job.

    The estimate is close to the on-disk size for scans, but is not usable for joins.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition round-robin if the input files are too small to use every core; otherwise avoid the shuffle.

    Streaming DataFrames are returned unchanged because the source determines how a micro-batch is partitioned.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= parallelism * MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism)

"""Utilities for running Spark jobs."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

CONCURRENT_JOBS = 12


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def repartition_by_salted_range(
    df: DataFrame, sort_columns: Sequence[Column | str]
) -> DataFrame:
    """Repartition by range, salting with the source partition ID so that even exact duplicates can be distributed.

    Unlike a random salt, the partition ID is stable across task retries.
    """
    return (
        df.withColumn("~origin", spark_partition_id())
        .repartitionByRange(*sort_columns, "~origin")
        .drop("~origin")
    )


def observe(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes the named aggregates during the next action, avoiding a second pass."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow, so that reading it requires no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

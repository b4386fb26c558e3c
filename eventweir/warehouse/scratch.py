"""Intermediate results, written to the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from eventweir.runtime import observe
from eventweir.warehouse.folders import Folder

# Parquet files split across tasks only at row group boundaries, so match the smallest scan split size.
ROW_GROUP_BYTES = 4 << 20


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a session without a cluster may go without one."""
    sc = spark.sparkContext
    if path := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return Folder(spark, path)
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, f"file://{tempfile.gettempdir()}")


class ScratchSpace:
    """Temporary storage for a job's intermediate results.

    Results are written rather than cached: they survive executor loss, later steps benefit from column
    pruning, and the planner knows their size when deciding whether to broadcast them. When used as a context manager,
    the folder is deleted on exit. Otherwise it remains available to dependent DataFrames until the application ends.
    """

    def __init__(self, spark: SparkSession, compression: str = "snappy"):
        self.spark = spark
        self.compression = compression
        self.folder = get_checkpoint_folder(spark).new("scratch")
        self.folder.remove_at_exit()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.folder.new("step").path
        splittable_writer(df).parquet(path, compression=self.compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_measured(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` like ``keep`` and also return the aggregate metrics observed during the write."""
        observed_df, observation = observe(df, **aggregates)
        return self.keep(observed_df), observation.get


def splittable_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with small Parquet row groups, so read parallelism is not limited by the file count."""
    return df.write.option("parquet.block.size", ROW_GROUP_BYTES)

"""Parquet outputs with idempotent appends."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from eventweir.runtime import create_local_dataframe
from eventweir.warehouse.folders import Folder, OwnedFolder

LOAD_ID = "load_id"


class AppendLog:
    """A Parquet folder partitioned by ``load_id``. Appending with an existing ID is a no-op.

    This makes it safe to rerun a load or a micro-batch without duplicating its rows.
    """

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(
        self, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()
    ) -> OwnedFolder | None:
        """Write a load and return its folder, or return None if it was already written."""
        self.schema = self.schema or df.schema
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        return self.folder.publish(
            load_partition_name(load_id), lambda staging: writer.parquet(staging.path)
        )

    def has(self, load_id: str) -> bool:
        return (self.folder / load_partition_name(load_id)).exists()

    def load_ids(self, prefix: str = "") -> list[str]:
        return [
            name.removeprefix(f"{LOAD_ID}=")
            for name in self.folder.names(f"{LOAD_ID}={prefix}")
        ]

    def read(self) -> DataFrame:
        """Read all rows with their ``load_id``. Columns missing from older loads are null."""
        spark = self.folder.spark
        if self.schema is None:
            return spark.read.parquet(self.folder.path)
        schema = StructType(
            [*self.schema, StructField(LOAD_ID, StringType())]
        ).toNullable()
        if not self.folder.exists():
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(self.folder.path)

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read the given loads without listing the other partitions."""
        reader = self.folder.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(
            *((self.folder / load_partition_name(load_id)).path for load_id in load_ids)
        )


def load_partition_name(load_id: str) -> str:
    """Validate a load ID and return the name of its partition."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(
            f"a load id may hold only letters, digits, '_', '.' and '-': {load_id!r}"
        )
    return f"{LOAD_ID}={load_id}"

"""Typed Parquet tables: definitions, storage layout, appends and reads."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, to_date, xxhash64
from pyspark.sql.types import DateType, StructField, StructType

from eventweir.functions.columns import quoted
from eventweir.runtime import repartition_by_salted_range
from eventweir.warehouse.append_log import LOAD_ID, AppendLog, load_partition_name
from eventweir.warehouse.fanout import get_destination_key
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.schema import (
    RECORD,
    CatalogRow,
    Field,
    build_field_tree,
    to_struct_type,
)

INGEST_DAY = "ingest_day"
# Holds each row's destination table in a multi-table write. No table has a column with this name.
OWNER_COLUMN = "~table"


@dataclass(frozen=True)
class TableDefinition:
    """A table specification requested by a migration.

    Partitioned tables are partitioned by the date of ``partition_field``, or by ingestion date if it is unset.
    ``clustering_fields`` set the sort order within each file and apply only when there is a partition field.
    """

    name: str
    fields: Sequence[Field]
    description: str | None = None
    is_partitioned: bool = False
    partition_field: str | None = None
    clustering_fields: Sequence[str] = ()


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and clustering. Tables auto-created from events use the defaults."""

    partitioning: str = INGEST_DAY
    partition_field: str | None = None
    clustering_fields: Sequence[str] = ()

    @property
    def day_columns(self) -> list[str]:
        """The partition column, if any: ``ingest_day``, or ``created_day`` for the field ``CreatedAt``."""
        if self.partition_field:
            return [re.sub("(_at|At)$", "", self.partition_field).lower() + "_day"]
        return [INGEST_DAY] if self.partitioning == INGEST_DAY else []


class Table:
    """A table handle with a snapshot of the schema taken at lookup time."""

    def __init__(
        self,
        name: str,
        folder: Folder,
        columns: Sequence[CatalogRow],
        layout: TableLayout,
    ):
        self.name = name
        self.layout = layout
        self.fields = build_field_tree(
            columns, reserved=(LOAD_ID, INGEST_DAY, *layout.day_columns)
        )
        self.schema = to_struct_type(self.fields)
        partition_fields = [
            StructField(column, DateType()) for column in layout.day_columns
        ]
        self.loads = AppendLog(folder, StructType([*self.schema, *partition_fields]))

    def read(self) -> DataFrame:
        """Read all rows, with the partition column and ``load_id``. Columns added later are null in older rows."""
        return self.loads.read()

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append rows idempotently, skipping the write if ``load_id`` is already committed.

        ``df`` may have a subset of the table's columns, and must have ``ingest_day`` if the table is partitioned
        by it. Extra columns are dropped.
        """
        input_columns = set(df.columns)
        columns = [quoted(name) for name in self.schema.names if name in input_columns]
        partition_columns = self.layout.day_columns
        if self.layout.partition_field:
            df = self._clustered(
                df.withColumn(
                    partition_columns[0], to_date(quoted(self.layout.partition_field))
                )
            )
        self.loads.append(
            df.selectExpr(*columns, *partition_columns), load_id, partition_columns
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by day and clustering fields. Salting spreads skewed keys over several files."""
        sort_columns = [
            *self.layout.day_columns,
            *map(quoted, self.layout.clustering_fields),
        ]
        row_hash = xxhash64(*map(quoted, df.columns))
        return repartition_by_salted_range(
            df, [*sort_columns, row_hash]
        ).sortWithinPartitions(*sort_columns)


def append_together(tables: Sequence[Table], df: DataFrame, load_id: str) -> list[str]:
    """Append each row to its ``OWNER_COLUMN`` table in one job, and return the names of the tables written to.

    The tables must share a schema, be partitioned by ``ingest_day`` and not yet contain this load. The append is
    atomic per table, so ``Table.append`` can complete the load after a failure.
    """
    staging_dir = tables[0].loads.folder.new("_draft")
    try:
        df.withColumn(OWNER_COLUMN, sha2(quoted(OWNER_COLUMN), 224)).write.partitionBy(
            OWNER_COLUMN, INGEST_DAY
        ).parquet(staging_dir.path)
        table_by_partition = {
            f"{OWNER_COLUMN}={get_destination_key(table.name)}": table
            for table in tables
        }
        partitions = staging_dir.names(f"{OWNER_COLUMN}=")
        for partition in partitions:
            table_by_partition[partition].loads.folder.adopt(
                load_partition_name(load_id), staging_dir.part(partition)
            )
        return [table_by_partition[partition].name for partition in partitions]
    finally:
        staging_dir.remove()


def find_field(fields: Sequence[Field], path: str) -> list[Field]:
    """Return the fields along a dotted path, outermost first, or an empty list if the path does not exist."""
    path_fields = []
    for name in path.split("."):
        matched_field = next((f for f in fields if f.name == name), None)
        if matched_field is None:
            return []
        path_fields.append(matched_field)
        fields = matched_field.children
    return path_fields


def column_or_null(
    fields: Sequence[Field],
    path: str,
    field_type: str,
    mode: str = "NULLABLE",
    record: Column | None = None,
) -> Column:
    """Return a field of the row or a nested ``record``, or a typed null if it is missing or its type or mode differs.

    A field's type is set by its first write, so reports that must tolerate schema mismatches should use this.
    """
    path_fields = find_field(fields, path)
    expected_types = [*[(RECORD, "NULLABLE")] * path.count("."), (field_type, mode)]
    if [(f.type, f.mode) for f in path_fields] != expected_types:
        return lit(None).cast(Field(path, field_type, mode).spark_type)
    for f in path_fields:
        record = col(quoted(f.column)) if record is None else record[f.column]
    return record

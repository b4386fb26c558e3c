"""Table metadata: an append-only column catalog and a store of table definitions updated by upsert."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    dense_rank,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from eventweir.functions.shapes import COLUMN_KEYS
from eventweir.warehouse.append_log import LOAD_ID, AppendLog, load_partition_name
from eventweir.warehouse.folders import Folder

DECLARED_FIELDS_SCHEMA = """
    table_name string, field_path string, field_type string, field_mode string, field_no int, description string"""
FIELD_PAIRS_TYPE = "array<struct<field_name: string, field_type: string>>"

_REVISION_PREFIX = "revision="
_CATALOG_SCHEMA = f"{DECLARED_FIELDS_SCHEMA}, version_no bigint, added_by string, added_at timestamp_ntz"
_DEFINITION_SCHEMA = f"""
    table_address string, description string, field_pairs {FIELD_PAIRS_TYPE},
    partitioning string, partition_field string, clustering_fields array<string>"""


class Catalog:
    """The columns of a dataset's tables, one row per table and field path.

    Columns are never dropped or retyped, so the catalog is an append-only log. Declared columns have
    version 0; each event that adds columns increments its table's schema version.

    Each load commits its additions as one numbered revision, using optimistic concurrency: it reads all earlier
    revisions and tries to commit the next. Only one load can succeed, so concurrent jobs never assign conflicting
    types to a field path.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def fields(self, before: int | None = None) -> DataFrame:
        """Return the columns with the ``load_id`` that added them, optionally only from revisions below ``before``."""
        fields_df = AppendLog(self._folder, f"{_CATALOG_SCHEMA}, revision int").read()
        return (
            fields_df if before is None else fields_df.filter(col("revision") < before)
        )

    def revision_for(self, load_id: str) -> int:
        """Return the revision committed by an earlier attempt of this load, or else the next available one."""
        existing = [
            name
            for name in self._folder.holders_of(load_partition_name(load_id))
            if name.startswith(_REVISION_PREFIX)
        ]
        return (
            int(existing[0].removeprefix(_REVISION_PREFIX))
            if existing
            else len(self._folder.names(_REVISION_PREFIX))
        )

    def pin(self, load_id: str) -> DataFrame:
        """Return the columns for a load that adds none, committing an empty revision so reruns see the same snapshot."""
        while True:
            revision = self.revision_for(load_id)
            if self._take(
                revision, load_id, lambda folder: (folder / "_SUCCESS").write_text("")
            ):
                return self.fields(before=revision)

    def declare(self, fields_df: DataFrame, load_id: str = "declared") -> None:
        """Register columns given as ``DECLARED_FIELDS_SCHEMA`` rows. Existing columns are left unchanged."""
        while True:
            revision = self.revision_for(load_id)
            missing_df = fields_df.join(
                self.fields(before=revision), COLUMN_KEYS, "left_anti"
            )
            if self._append(
                missing_df.withColumn("version_no", lit(0)), load_id, revision
            ):
                return

    def add(
        self,
        additions_df: DataFrame,
        load_id: str,
        revision: int,
        label_column: str = "added_by",
    ) -> bool:
        """Record the columns that a load adds, or return False if another load has committed the revision.

        Versions are ordered by ``added_by``, which is then overwritten with the value of ``label_column``.
        """
        latest_df = (
            self.fields(before=revision)
            .groupBy("table_name")
            .agg(F.max("version_no").alias("latest"))
        )
        version_offset = dense_rank().over(
            Window.partitionBy("table_name").orderBy("added_by")
        )
        versioned_df = (
            additions_df.join(latest_df, "table_name", "left")
            .withColumn("version_no", zeroifnull("latest") + version_offset)
            .withColumn("added_by", col(label_column).cast("string"))
        )
        return self._append(versioned_df, load_id, revision)

    def _append(self, fields_df: DataFrame, load_id: str, revision: int) -> bool:
        writer = fields_df.to(StructType.fromDDL(_CATALOG_SCHEMA)).write
        return self._take(revision, load_id, lambda folder: writer.parquet(folder.path))

    def _take(
        self, revision: int, load_id: str, write_fn: Callable[[Folder], None]
    ) -> bool:
        """Commit a revision unless it exists, and return whether it belongs to this load."""
        revision_partition = f"{_REVISION_PREFIX}{revision}"
        load_partition = load_partition_name(load_id)
        self._folder.publish(
            revision_partition, lambda staging: write_fn(staging / load_partition)
        )
        return (self._folder / revision_partition / load_partition).exists()

    def history(self) -> DataFrame:
        """Return one row per schema change, with the added field paths and the table's resulting field count."""
        by_version = self.fields().groupBy(
            "table_name", "version_no", "added_by", "added_at"
        )
        cumulative_window = Window.partitionBy("table_name").orderBy("version_no")
        return (
            by_version.agg(sort_array(collect_list("field_path")).alias("added_paths"))
            .withColumn("n_fields", F.sum(size("added_paths")).over(cumulative_window))
            .withColumn("is_creation", col("n_fields") == size("added_paths"))
            .filter("version_no > 0")
        )


class TableDefinitionStore:
    """Description, top-level fields, partitioning and clustering of tables in any dataset, keyed by qualified name."""

    def __init__(self, folder: Folder):
        self._log = AppendLog(folder, _DEFINITION_SCHEMA)

    def is_empty(self) -> bool:
        return not self._log.load_ids()

    def current(self) -> DataFrame:
        """Return the latest definition for each qualified table name."""
        latest = max_by(struct(*self._log.schema.names), LOAD_ID)
        return (
            self._log.read()
            .groupBy("table_address")
            .agg(latest.alias("latest"))
            .select("latest.*")
        )

    def upsert(self, definitions_df: DataFrame) -> None:
        """Insert or fully replace definitions. The input must have one row per ``table_address``."""
        revision = f"{len(self._log.load_ids()):012d}"
        if not self._log.append(
            definitions_df.select(self._log.schema.names), revision
        ):
            raise RuntimeError("another migration changed the definitions meanwhile")


def resolve_layout(requests_df: DataFrame) -> DataFrame:
    """Replace ``is_partitioned`` with ``partitioning``: ``none``, ``ingest_day`` or ``by_field``.

    A partition field applies only to partitioned tables, and clustering only to tables partitioned by a field.
    """
    is_partitioned = col("is_partitioned")
    is_field_partitioned = is_partitioned & isnotnull("partition_field")
    layout = {
        "partitioning": when(is_field_partitioned, "by_field")
        .when(is_partitioned, "ingest_day")
        .otherwise("none"),
        "partition_field": when(is_field_partitioned, col("partition_field")),
        "clustering_fields": coalesce(
            when(is_field_partitioned, col("clustering_fields")), array()
        ),
    }
    return requests_df.withColumns(layout).drop("is_partitioned")

"""A dataset: typed Parquet tables with a shared catalog, a fallback table and side outputs.

::

    <root>/definitions/                                   descriptions and layouts
    <root>/<dataset>/catalog/revision=<n>/                columns
    <root>/<dataset>/tables/table=<name>/load_id=<load>/ingest_day=<day>/
    <root>/<dataset>/<side output>/load_id=<load>/        ledger, quarantine, retry and others

Multiple jobs may load into the same dataset concurrently.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eventweir.functions.columns import quoted
from eventweir.functions.names import FALLBACK_TABLE
from eventweir.runtime import run_in_parallel, create_local_dataframe
from eventweir.warehouse.append_log import LOAD_ID, AppendLog, load_partition_name
from eventweir.warehouse.catalog import (
    DECLARED_FIELDS_SCHEMA,
    FIELD_PAIRS_TYPE,
    Catalog,
    TableDefinitionStore,
    resolve_layout,
)
from eventweir.warehouse.fanout import get_destination_key
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.metastore import create_database, register
from eventweir.warehouse.schema import CatalogRow, Field, flatten
from eventweir.warehouse.tables import (
    INGEST_DAY,
    TableLayout,
    Table,
    TableDefinition,
    find_field,
)

_LAYOUT_COLUMNS = ("partitioning", "partition_field", "clustering_fields")
_REQUEST_SCHEMA = f"""
    table_address string, description string, field_pairs {FIELD_PAIRS_TYPE},
    is_partitioned boolean, partition_field string, clustering_fields array<string>"""


class TableNotFoundError(LookupError):
    """Raised when a table has not been created."""


class Dataset:
    """The tables under ``<root>/<dataset_id>``. The constructor performs no I/O.

    If ``database`` is set, migrations and loads keep the tables registered in that Spark catalog database.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset_id: str = "events",
        project_id: str | None = None,
        fallback_table: str = FALLBACK_TABLE,
        database: str | None = None,
    ):
        if not re.fullmatch("[a-z0-9_]+", fallback_table):
            raise ValueError(
                f"the fallback table's name may hold only a-z, 0-9 and '_': {fallback_table!r}"
            )
        self.spark = spark
        self.fallback_table = fallback_table
        self.database = database
        self.folder = Folder(spark, root) / dataset_id
        self.catalog = Catalog(self.folder / "catalog")
        self.definitions = TableDefinitionStore(Folder(spark, root) / "definitions")
        self._address_prefix = (
            f"{project_id}:{dataset_id}." if project_id else f"{dataset_id}."
        )
        self._layouts: dict[str, TableLayout] = {}

    @property
    def ledger(self) -> AppendLog:
        """The audit log of message outcomes for all completed loads."""
        return self.side_output("ledger")

    def outcomes(self) -> DataFrame:
        """Read ``load_id``, ``table_name`` and ``outcome`` from the ledger; its other columns depend on the source."""
        return AppendLog(self.ledger.folder, "table_name string, outcome string").read()

    def side_output(self, name: str) -> AppendLog:
        """Return the named side output, whose schema is inferred from the data written to it."""
        return AppendLog(self.folder / name)

    def claim(self, load_id: str, fingerprint: str) -> None:
        """Record a load's input fingerprint, raising ``InputChangedError`` if a different one is already recorded."""
        self.folder.claim(load_partition_name(load_id), fingerprint)

    def publish(self, tables: Collection[Table] | None = None) -> None:
        """Register or refresh the given tables (all by default) in ``database``, if one is configured."""
        if self.database:
            create_database(self.database, self.folder / "database")
            tables = self.tables().values() if tables is None else tables
            jobs = [
                partial(register, table, self.database, _folder_name(table.name))
                for table in tables
            ]
            run_in_parallel(self.spark, jobs)

    def migrate(self, definition: TableDefinition) -> None:
        """Create a table, or update it in place, preserving its rows and adding missing columns."""
        resolved_df = resolve_layout(self._as_request(definition))
        layout = TableLayout(*resolved_df.select(*_LAYOUT_COLUMNS).first())
        existing = self.table_or_empty(definition.name)
        if (
            layout.day_columns != existing.layout.day_columns
            and existing.loads.load_ids()
        ):
            raise ValueError(
                f"{definition.name} has rows, so its partitioning cannot change"
            )
        if missing := _find_missing_columns(existing, definition):
            df = create_local_dataframe(
                self.spark,
                [(definition.name, *column) for column in missing],
                DECLARED_FIELDS_SCHEMA,
            )
            self.catalog.declare(df.hint("rebalance"), f"migration-{uuid4().hex}")
        layouts = self._known_layouts()
        self.definitions.upsert(resolved_df)
        layouts[definition.name] = layout

    def require_migrated(self, name: str) -> None:
        """Raise ``TableNotFoundError`` unless a migration has created the table."""
        if name not in self._known_layouts() and name not in self._known_layouts(
            refresh=True
        ):
            raise self._unknown(name)

    def table(self, name: str) -> Table:
        """Return an existing table with its current schema."""
        tables = self.tables([name])
        if name not in tables:
            raise self._unknown(name)
        return tables[name]

    def table_or_empty(self, name: str) -> Table:
        """Like ``table``, but return a table with no fields or rows if it does not exist."""
        return self.tables([name]).get(name) or self._open(name, [])

    def tables(self, table_names: Collection[str] | None = None) -> dict[str, Table]:
        """Return existing tables keyed by name, optionally filtered to ``table_names``."""
        fields_df = self.catalog.fields().select(
            "version_no", "table_name", *CatalogRow._fields
        )
        if table_names is not None:
            fields_df = fields_df.filter(col("table_name").isin(*table_names))
        columns_by_table = defaultdict(list)
        for row in sorted(
            fields_df.collect(),
            key=lambda row: (row.version_no, row.field_no or 0, row.field_path),
        ):
            columns_by_table[row.table_name].append(CatalogRow(*row[2:]))
        return {
            name: self._open(name, columns)
            for name, columns in columns_by_table.items()
        }

    def event_tables(self) -> list[Table]:
        """Return all tables except the fallback table."""
        return [
            table
            for name, table in self.tables().items()
            if name != self.fallback_table
        ]

    def create_views(self) -> None:
        """Register a snapshot of each table as a temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(quoted(name))

    def scan(self, tables: Collection[Table], column: str) -> DataFrame:
        """Read a top-level column across tables as ``table_name``, ``load_id``, ``ingest_day`` and a string ``value``.

        Tables with the same layout and column type are read in one scan, so the query plan stays
        small regardless of the number of tables. Tables without the column yield nulls.
        """
        groups = defaultdict(list)
        for table in tables:
            if table.loads.folder.exists():
                (field,) = find_field(table.fields, column) or [
                    Field("~absent", "STRING")
                ]
                groups[
                    field.column, field.spark_type, *table.layout.day_columns
                ].append(table)

        partition_schema = StructType.fromDDL(
            f"table string, {LOAD_ID} string, {INGEST_DAY} date"
        )
        scans = [
            create_local_dataframe(
                self.spark, [], StructType([*partition_schema]).add("value", "string")
            )
        ]
        for (name, spark_type, *_), group_tables in groups.items():
            reader = self.spark.read.schema(
                StructType([*partition_schema]).add(name, spark_type)
            )
            paths = [table.loads.folder.path for table in group_tables]
            df = reader.option("basePath", (self.folder / "tables").path).parquet(
                *paths
            )
            scans.append(
                df.select(*partition_schema.names, col(quoted(name)).cast("string"))
            )
        df = reduce(DataFrame.union, scans).withColumnRenamed("table", "table_name")
        folder_to_table = {
            _folder_name(table.name): table.name
            for table in tables
            if _folder_name(table.name) != table.name
        }
        return (
            df.replace(folder_to_table, subset="table_name") if folder_to_table else df
        )

    def _open(self, name: str, columns: list[CatalogRow]) -> Table:
        folder = self.folder / "tables" / f"table={_folder_name(name)}"
        return Table(
            name, folder, columns, self._known_layouts().get(name, TableLayout())
        )

    def _known_layouts(self, refresh: bool = False) -> dict[str, TableLayout]:
        """Return the cached table layouts. Picking up external migrations requires ``refresh`` or a job restart."""
        if (refresh or not self._layouts) and not self.definitions.is_empty():
            definitions_df = self.definitions.current().filter(
                col("table_address").startswith(self._address_prefix)
            )
            for qualified_name, *layout in definitions_df.select(
                "table_address", *_LAYOUT_COLUMNS
            ).collect():
                self._layouts[qualified_name.removeprefix(self._address_prefix)] = (
                    TableLayout(*layout)
                )
        return self._layouts

    def _as_request(self, definition: TableDefinition) -> DataFrame:
        request = (
            self._address_prefix + definition.name,
            definition.description,
            [(field.name, field.type) for field in definition.fields],
            definition.is_partitioned,
            definition.partition_field,
            list(definition.clustering_fields),
        )
        return create_local_dataframe(self.spark, [request], _REQUEST_SCHEMA)

    def _unknown(self, name: str) -> TableNotFoundError:
        return TableNotFoundError(
            f"table {self._address_prefix}{name} doesn't exist; migrate first"
        )


def _find_missing_columns(
    table: Table, definition: TableDefinition
) -> list[CatalogRow]:
    """Return the columns that a definition adds to a table. Raise if it changes an existing column's type or mode."""
    existing = {
        row.field_path: (row.field_type, row.field_mode)
        for row in flatten(table.fields)
    }
    missing = []
    for row in flatten(definition.fields):
        if row.field_path not in existing:
            missing.append(row)
        elif existing[row.field_path] != (row.field_type, row.field_mode):
            raise ValueError(
                f"column {row.field_path} of {table.name} cannot change type or mode"
            )
    return missing


def _folder_name(table_name: str) -> str:
    """Sanitize a producer-supplied table name for use as a folder name. Long or unsafe names get a hash suffix."""
    if re.fullmatch("[a-z0-9_]{1,128}", table_name):
        return table_name
    return f"{re.sub('[^a-z0-9_]', '_', table_name[:64].lower())}-{get_destination_key(table_name)}"

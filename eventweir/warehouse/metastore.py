"""Register tables in the Spark catalog, so any session can query them by name without this library.

Such readers see only registered partitions, and a load registers its partitions only once they are fully written.
They therefore do not depend on the storage supporting atomic folder renames.
"""

from eventweir.functions.columns import quoted
from eventweir.warehouse.append_log import LOAD_ID
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.tables import Table


def create_database(database: str, folder: Folder) -> None:
    """Create a database if it does not exist."""
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_quote_sql_string(folder.path)}"
    )


def register(table: Table, database: str, short_name: str) -> None:
    """Create or refresh the external table over a table's files. The table comment stores the full name."""
    spark = table.loads.folder.spark
    qualified_name = f"{quoted(database)}.{quoted(short_name.replace('-', '_'))}"
    partition_types = {LOAD_ID: "string"} | dict.fromkeys(
        table.layout.day_columns, "date"
    )
    if spark.catalog.tableExists(qualified_name):
        existing = spark.catalog.getTable(qualified_name)
        if (existing.tableType, existing.description) != ("EXTERNAL", table.name):
            raise ValueError(
                f"{qualified_name} exists and doesn't stand for {table.name}"
            )
        # Spark cannot add a nested column to a Parquet table, so recreate it. Dropping an external table keeps its files.
        if (
            spark.table(qualified_name).drop(*partition_types).schema.simpleString()
            != table.schema.simpleString()
        ):
            spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}) USING parquet
        PARTITIONED BY ({", ".join(f"{quoted(column)} {data_type}" for column, data_type in partition_types.items())})
        COMMENT {_quote_sql_string(table.name)} LOCATION {_quote_sql_string(table.loads.folder.path)}"""
    )
    if table.loads.folder.exists():
        spark.catalog.recoverPartitions(qualified_name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Profiling of a published database, as seen by a consumer that has only the database name."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table

from eventweir.functions.columns import quoted
from eventweir.runtime import run_in_parallel, create_local_dataframe
from eventweir.warehouse.append_log import LOAD_ID, AppendLog
from eventweir.warehouse.schema import Field, from_struct_type, flatten
from eventweir.warehouse.scratch import ScratchSpace

_FIELD_SCHEMA = (
    "table_name string, field_path string, field_type string, field_mode string"
)


def profile_published_fields(spark: SparkSession, database: str) -> DataFrame:
    """List each field visible to a new Spark session, at any depth, with its non-null row count as ``n_rows``."""
    reader_session = spark.newSession()
    profile_log = AppendLog(
        ScratchSpace(spark).folder, f"{_FIELD_SCHEMA}, n_rows bigint"
    )

    def profile_table(table: Table) -> None:
        df = reader_session.table(f"{quoted(database)}.{quoted(table.name)}")
        fields = from_struct_type(df.schema[: df.columns.index(LOAD_ID)])
        counts_sql = ", ".join(
            f"count_if({condition})" for condition in _build_presence_conditions(fields)
        )
        counts = df.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
            "posexplode(counts) AS (place, n_rows)"
        )
        field_rows = [
            (table.description, *row[:3], index)
            for index, row in enumerate(flatten(fields))
        ]
        profile_log.append(
            create_local_dataframe(
                reader_session, field_rows, f"{_FIELD_SCHEMA}, place int"
            ).join(counts, "place"),
            table.name,
        )

    tables = [
        table
        for table in reader_session.catalog.listTables(database)
        if not table.isTemporary
    ]
    run_in_parallel(reader_session, [partial(profile_table, table) for table in tables])
    return profile_log.read().drop(LOAD_ID)


def _build_presence_conditions(
    fields: Sequence[Field], prefix: str = ""
) -> Iterator[str]:
    """Yield one SQL predicate per field, in ``flatten`` order, that checks for a non-null value at its path."""
    for field in fields:
        path = prefix + quoted(field.column)
        yield f"{path} IS NOT NULL"
        if field.is_repeated:
            yield from (
                f"exists({path}, item -> {condition})"
                for condition in _build_presence_conditions(field.children, "item.")
            )
        else:
            yield from _build_presence_conditions(field.children, f"{path}.")

"""Audit queries that scan a dataset to check what loads actually wrote."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from eventweir.functions.shapes import COLUMN_KEYS
from eventweir.operators.stored_rows import PROFILE_SCHEMA, profile_values
from eventweir.plans.ingestion import IN_FALLBACK
from eventweir.runtime import run_in_parallel
from eventweir.warehouse.append_log import LOAD_ID, AppendLog
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.fanout import get_destination_key
from eventweir.warehouse.schema import RECORD, Field
from eventweir.warehouse.scratch import ScratchSpace
from eventweir.warehouse.tables import Table, column_or_null


def summarize_tables(dataset: Dataset) -> DataFrame:
    """Return ``n_fields``, ``n_rows``, ``n_with_id`` (non-null Ids) and ``n_ids`` (distinct Ids) per table."""
    ids = dataset.scan(dataset.tables().values(), "Id")
    row_counts = ids.groupBy("table_name").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_with_id"),
        count_distinct("value").alias("n_ids"),
    )
    field_counts = (
        dataset.catalog.fields().groupBy("table_name").agg(count("*").alias("n_fields"))
    )
    return field_counts.join(row_counts, "table_name", "left").fillna(0)


def destinations(dataset: Dataset) -> DataFrame:
    """Return ``summarize_tables`` for the fallback table and every table events were routed to, created or not.

    ``n_routed`` counts the routed events, and ``n_fallback`` counts the subset written to the fallback table.
    """
    events = dataset.outcomes().filter("table_name IS NOT NULL")
    routed_counts = events.groupBy("table_name").agg(
        count("*").alias("n_routed"), count_if(expr(IN_FALLBACK)).alias("n_fallback")
    )
    summary = routed_counts.join(
        summarize_tables(dataset), "table_name", "full"
    ).fillna(0)
    return summary.filter(
        (col("n_routed") > 0) | (col("table_name") == dataset.fallback_table)
    )


def union_event_tables(dataset: Dataset, **field_specs: tuple[str, str]) -> DataFrame:
    """Union all event tables, selecting ``table_name`` and the fields given as ``alias=(path, type)``."""

    def select_fields(
        df: DataFrame, table_name: str, fields: Sequence[Field]
    ) -> DataFrame:
        columns = [
            column_or_null(fields, *spec).alias(alias)
            for alias, spec in field_specs.items()
        ]
        return df.select(lit(table_name).alias("table_name"), *columns)

    projections = [
        select_fields(table.read(), table.name, table.fields)
        for table in dataset.event_tables()
    ]
    return reduce(
        DataFrame.union, projections, select_fields(dataset.spark.range(0), "", [])
    )


def profile_columns(dataset: Dataset) -> DataFrame:
    """Return the type, ``n_values`` and sum or min/max of each non-record column in every event table.

    Schemas differ between tables, so each table gets its own aggregation. The aggregations run in parallel.
    """
    profiles = AppendLog(
        ScratchSpace(dataset.spark).folder, f"table_name string, {PROFILE_SCHEMA}"
    )

    def profile_table(table: Table) -> None:
        stats = profile_values(table.read(), table.fields).withColumn(
            "table_name", lit(table.name)
        )
        profiles.append(stats, get_destination_key(table.name))

    loaded_tables = [
        table for table in dataset.event_tables() if table.loads.folder.exists()
    ]
    run_in_parallel(
        dataset.spark, [partial(profile_table, table) for table in loaded_tables]
    )
    return (
        dataset.catalog.fields()
        .filter(
            (col("field_type") != RECORD)
            & (col("table_name") != dataset.fallback_table)
        )
        .select(*COLUMN_KEYS, "field_type")
        .join(profiles.read().drop(LOAD_ID), COLUMN_KEYS, "left")
        .fillna({"n_values": 0})
    )

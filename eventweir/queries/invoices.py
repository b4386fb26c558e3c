"""Read, append to, rewrite and export the issued invoices table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_filter,
    map_keys,
    map_values,
    sort_array,
    struct,
    to_date,
    transform,
)
from pyspark.sql.types import StructType

from eventweir.functions import dates
from eventweir.functions.shapes import PROCESSING_TIME_FIELD
from eventweir.operators.partitioning import repartition_if_small
from eventweir.operators.stored_rows import leaf_counts, to_json
from eventweir.plans.ingestion import LoadSettings, load_events, migrate
from eventweir.plans.merge import filter_events_for_table, merge_by_id
from eventweir.queries.backfills import backfill
from eventweir.queries.inputs import (
    check_input_unchanged,
    create_declared_dataset,
    read_kafka_messages,
    open_dataset,
)
from eventweir.sources.tables import read_table
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.schema import RECORD, from_struct_type
from eventweir.warehouse.tables import (
    INGEST_DAY,
    TableDefinition,
    column_or_null,
    find_field,
)

INVOICES_TABLE = "billing_invoice_was_issued"
HISTORY_LOAD_ID = "history"

# The ``invoice_history`` columns in source order, with their warehouse names.
_WAREHOUSE_SCHEMA = """
    Id string, Source string, Type string, SchemaVersion decimal(38,9), DataVersion decimal(38,9),
    CreatedAt timestamp_ntz,
    Data struct<
        AccountId: bigint, InvoiceId: bigint, Total: decimal(38,9), Currency: string, DueDate: date,
        IssuedAt: timestamp_ntz, Paid: boolean, Tags: array<string>,
        Lines: array<struct<ProductId: bigint, Quantity: decimal(38,9), UnitPrice: decimal(38,9)>>>,
    ProcessingTime timestamp_ntz"""

# Invoice and line item columns exposed to analysts, as (path, type[, mode]). The mode defaults to NULLABLE.
_ANALYST_COLUMNS = {
    "event_id": ("Id", "STRING"),
    "created_at": ("CreatedAt", "DATETIME"),
    "processing_time": (PROCESSING_TIME_FIELD, "DATETIME"),
    "account_id": ("Data.AccountId", "INTEGER"),
    "invoice_id": ("Data.InvoiceId", "INTEGER"),
    "total": ("Data.Total", "NUMERIC"),
    "currency": ("Data.Currency", "STRING"),
    "due_date": ("Data.DueDate", "DATE"),
    "issued_at": ("Data.IssuedAt", "DATETIME"),
    "paid": ("Data.Paid", "BOOLEAN"),
    "tags": ("Data.Tags", "STRING", "REPEATED"),
}
_LINE_COLUMNS = {
    "product_id": ("ProductId", "INTEGER"),
    "quantity": ("Quantity", "NUMERIC"),
    "unit_price": ("UnitPrice", "NUMERIC"),
}

DAILY_INVOICES_SQL = """
SELECT created_at::DATE AS created_day, count(*) AS n_rows, count(DISTINCT event_id) AS n_ids,
       min(event_id) AS min_id, max(event_id) AS max_id, sum(event_data.total) AS total_sum
FROM invoice_history
GROUP BY created_day
"""


def _read_invoice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    renamed = struct("*").cast(StructType.fromDDL(_WAREHOUSE_SCHEMA))
    return (
        read_table(spark, data_dir, "invoice_history")
        .select(renamed.alias("row"))
        .select("row.*")
    )


def _create_dataset_with_history(
    spark: SparkSession, data_dir: str, output: str | None
) -> Dataset:
    """Create the declared tables and load the historical invoices, partitioned by their original ingestion day."""
    dataset = create_declared_dataset(spark, data_dir, output)
    history = _read_invoice_history(spark, data_dir)
    check_input_unchanged(output, INVOICES_TABLE, history)
    table = dataset.table_or_empty(INVOICES_TABLE)
    if not table.fields:
        dataset.migrate(
            TableDefinition(
                INVOICES_TABLE, from_struct_type(history.schema), is_partitioned=True
            )
        )
        table = dataset.table(INVOICES_TABLE)
    rows = history.withColumn(
        INGEST_DAY, to_date(dates.from_local(PROCESSING_TIME_FIELD))
    ).to(table.loads.schema)
    table.append(rows.hint("rebalance", INGEST_DAY), HISTORY_LOAD_ID)
    return dataset


def ingest_invoice_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the log and read the invoices back as a typed, nested table for analysts."""
    dataset, _ = backfill(spark, data_dir, output)
    table = dataset.table_or_empty(INVOICES_TABLE)
    lines_path = find_field(table.fields, "Data.Lines")
    line_fields = lines_path[-1].children if lines_path else []

    def project_line(line: Column) -> Column:
        return struct(
            *(
                column_or_null(line_fields, *spec, record=line).alias(name)
                for name, spec in _LINE_COLUMNS.items()
            )
        )

    return table.read().select(
        *(
            column_or_null(table.fields, *spec).alias(name)
            for name, spec in _ANALYST_COLUMNS.items()
        ),
        transform(
            column_or_null(table.fields, "Data.Lines", RECORD, "REPEATED"), project_line
        ).alias("invoice_lines"),
    )


def append_with_new_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the log's invoices to the history with schema evolution, then aggregate by day and currency."""
    dataset = _create_dataset_with_history(spark, data_dir, output)
    migrate(dataset)
    events = filter_events_for_table(
        read_kafka_messages(spark, data_dir), dataset, INVOICES_TABLE
    )
    load_events(events, dataset, "log", LoadSettings(dedup_scope="none"))

    table = dataset.table(INVOICES_TABLE)
    # Count Channel values regardless of the type inferred from the field's first occurrence.
    channel_path = find_field(table.fields, "Data.Channel")
    channel_spec = (
        (channel_path[-1].type, channel_path[-1].mode) if channel_path else ("STRING",)
    )
    by_day_and_currency = table.read().groupBy(
        to_date(column_or_null(table.fields, "CreatedAt", "DATETIME")).alias(
            "created_day"
        ),
        column_or_null(table.fields, "Data.Currency", "STRING").alias("currency"),
    )
    return by_day_and_currency.agg(
        count("*").alias("n_rows"),
        count_if(col("load_id") == HISTORY_LOAD_ID).alias("n_old"),
        count(column_or_null(table.fields, "Data.Channel", *channel_spec)).alias(
            "n_channel"
        ),
        F.sum(column_or_null(table.fields, "Data.Total", "NUMERIC")).alias("total_sum"),
        F.sum(column_or_null(table.fields, "Data.Tax.Amount", "NUMERIC")).alias(
            "tax_sum"
        ),
    )


def merge_replayed_invoices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: str = "replay",
) -> DataFrame:
    """Merge the log into the historical invoices by event id and report the action taken for each event."""
    dataset = _create_dataset_with_history(spark, data_dir, output)
    check_input_unchanged(
        output, f"merge-{load_id}", read_kafka_messages(spark, data_dir)
    )
    actions = merge_by_id(
        read_kafka_messages(spark, data_dir), dataset, INVOICES_TABLE, load_id
    )
    return actions.withColumnRenamed("seq", "record_id")


def write_clustered_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the history partitioned by creation day and clustered by source and id, then summarize each partition."""
    history = read_table(spark, data_dir, "invoice_history")
    dataset = open_dataset(spark, output)
    definition = TableDefinition(
        "invoice_history",
        from_struct_type(history.schema),
        description="Issued invoices by day of creation",
        is_partitioned=True,
        partition_field="created_at",
        clustering_fields=("event_source", "event_id"),
    )
    check_input_unchanged(output, definition.name, history)
    dataset.migrate(definition)
    table = dataset.table(definition.name)
    table.append(history, HISTORY_LOAD_ID)
    by_day = table.read().groupBy("created_day")
    return by_day.agg(
        count("*").alias("n_rows"),
        count_distinct("event_id").alias("n_ids"),
        F.min("event_id").alias("min_id"),
        F.max("event_id").alias("max_id"),
        F.sum("event_data.total").alias("total_sum"),
    )


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the historical invoices to JSON for republishing or export, with each row's populated field paths."""
    history = repartition_if_small(_read_invoice_history(spark, data_dir))
    fields = [
        field
        for field in from_struct_type(history.schema)
        if field.name != PROCESSING_TIME_FIELD
    ]
    return history.withColumn(
        "filled", map_filter(leaf_counts(fields), lambda _, n: n > 0)
    ).select(
        col("Id").alias("event_id"),
        col(PROCESSING_TIME_FIELD).alias("processing_time"),
        to_json(fields).alias("row_json"),
        sort_array(map_keys("filled")).alias("field_paths"),
        aggregate(
            map_values("filled"), lit(0).cast("bigint"), lambda total, n: total + n
        ).alias("n_leaves"),
    )

"""The fallback (dead-letter) table: six string columns per event that has no target table or cannot be stored in it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, to_date, when

from eventweir.functions import dates
from eventweir.functions.json_text import (
    count_leaves,
    is_string_member,
    extract_members,
)
from eventweir.warehouse.schema import Field
from eventweir.warehouse.tables import INGEST_DAY, TableDefinition

# Maps the table's columns, in order, to their names in reports and exports.
FALLBACK_COLUMNS = {
    "Id": "event_id",
    "Source": "event_source",
    "Type": "event_type",
    "MessagePayload": "message_payload",
    "CreatedAt": "created_at",
    "ProcessingTime": "processing_time",
}

# Placeholders for missing envelope members in rows whose schema change was rejected.
MISSING_VALUE_MARKERS = {
    "Id": "WithoutId",
    "Source": "WithoutSource",
    "Type": "WithoutType",
    "CreatedAt": "WithoutCreatedAt",
}


def fallback_definition(table_name: str) -> TableDefinition:
    """Return the fallback table definition: six nullable string columns, partitioned by ingestion date."""
    fields = [Field(column, "STRING") for column in FALLBACK_COLUMNS]
    return TableDefinition(
        table_name,
        fields,
        "Events that could not be stored in a table of their own",
        is_partitioned=True,
    )


def with_fallback_columns(
    events: DataFrame, use_markers: Column | bool = False
) -> DataFrame:
    """Add the fallback table's columns, derived from ``event_json`` and ``arrived_at``.

    Array and object members are treated as missing. Missing members are filled with markers where ``use_markers``
    is true, and are null otherwise.
    """
    event_json = col("event_json")

    def get_envelope_value(name: str) -> Column:
        text = col(f"members.{name}")
        is_scalar = ~substring(text, 1, 1).isin("[", "{") | is_string_member(
            event_json, name
        )
        return when(is_scalar, text).when(lit(use_markers), MISSING_VALUE_MARKERS[name])

    columns = {name: get_envelope_value(name) for name in MISSING_VALUE_MARKERS} | {
        "MessagePayload": event_json,
        "ProcessingTime": dates.processing_time("arrived_at"),
        INGEST_DAY: to_date("arrived_at"),
    }
    return (
        events.withColumn("members", extract_members(event_json, MISSING_VALUE_MARKERS))
        .withColumns(columns)
        .drop("members")
    )


def to_report_rows(fallback_df: DataFrame, *keys: str) -> DataFrame:
    """Rename the fallback columns to their report names and add each payload's leaf value count."""
    renamed = fallback_df.select(*keys, *FALLBACK_COLUMNS).withColumnsRenamed(
        FALLBACK_COLUMNS
    )
    return renamed.withColumn("n_leaves", count_leaves("message_payload"))


def from_export(export_df: DataFrame) -> DataFrame:
    """Convert exported rows to the fallback schema, with their values unchanged and today as the ingestion date."""
    renamed = export_df.select(*FALLBACK_COLUMNS.values()).toDF(*FALLBACK_COLUMNS)
    return renamed.withColumn(INGEST_DAY, to_date(dates.now()))

"""Triage reports for rows in the fallback table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    substring,
    when,
)

from eventweir.functions.columns import digest, full_match
from eventweir.functions.dates import TIME_PATTERN, DATE_PATTERN
from eventweir.functions.json_text import is_event
from eventweir.operators.fallback import FALLBACK_COLUMNS, MISSING_VALUE_MARKERS


def summarize_fallback_by_day(fallback_rows: DataFrame) -> DataFrame:
    """Count fallback rows per day, source and type. Expects report column names and treats sentinel values as null."""
    sentinels = {
        FALLBACK_COLUMNS[field]: sentinel
        for field, sentinel in MISSING_VALUE_MARKERS.items()
    }
    is_timestamp = full_match("processing_time", f"{DATE_PATTERN} {TIME_PATTERN}")
    cleaned_rows = fallback_rows.select(
        when(is_timestamp, substring("processing_time", 1, 10).try_cast("date")).alias(
            "processing_day"
        ),
        *(
            nullif(column, lit(sentinel)).alias(column)
            for column, sentinel in sentinels.items()
        ),
        reduce(
            or_, (col(column) == sentinel for column, sentinel in sentinels.items())
        ).alias("is_marked"),
        digest("message_payload").alias("payload_digest"),
        (~is_event("message_payload")).alias("is_unreadable"),
    )
    return cleaned_rows.groupBy("processing_day", "event_source", "event_type").agg(
        count("*").alias("n_rows"),
        count_if("is_marked").alias("n_marked"),
        count_if(isnull("event_id")).alias("n_without_id"),
        count_distinct("event_id").alias("n_ids"),
        count_distinct("payload_digest").alias("n_payloads"),
        count_if("is_unreadable").alias("n_unreadable"),
    )

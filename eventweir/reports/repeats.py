"""Reports on duplicate event IDs and payloads, and on the effect deduplication would have."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from eventweir.functions.columns import approx_distinct
from eventweir.functions.dates import millis_between
from eventweir.operators.events import parse_events, route, with_dedup_keys
from eventweir.operators.sessions import SESSION_KEYS, with_sessions
from eventweir.warehouse.scratch import ScratchSpace


def _events_with_identity(messages: DataFrame) -> DataFrame:
    events = route(parse_events(messages, "event_json"))
    return with_dedup_keys(events).withColumn("event_id", col("envelope.Id.text"))


def find_reused_ids(messages: DataFrame) -> DataFrame:
    """Return each ``event_id`` that has multiple content digests, with its event, variant and table counts."""
    events_by_id = (
        _events_with_identity(messages)
        .filter("event_id IS NOT NULL")
        .groupBy("event_id")
    )
    id_stats = events_by_id.agg(
        count("*").alias("n_events"),
        count_distinct("digest").alias("n_variants"),
        count_distinct("table_name").alias("n_tables"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return id_stats.filter("n_variants > 1")


def estimate_daily_distinct_counts(messages: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct ID and digest counts per table and UTC ``event_day``."""
    # Hash the IDs first because the sketch ignores empty strings.
    id_hash = when(isnotnull("event_id"), xxhash64("event_id"))
    events_by_day = _events_with_identity(messages).groupBy(
        "table_name", to_date("event_time").alias("event_day")
    )
    return events_by_day.agg(
        count("*").alias("n_events"),
        approx_distinct(id_hash).alias("approx_ids"),
        approx_distinct("digest").alias("approx_distinct"),
    )


def compare_session_gaps(
    messages: DataFrame, gap_minutes: Sequence[int], scratch: ScratchSpace
) -> DataFrame:
    """Sessionize typed events with each gap and report the session count, duplicates removed and maximum session size."""
    event_keys = scratch.keep(
        _events_with_identity(messages)
        .filter("NOT is_untyped")
        .select("dedup_key", "digest", "event_time")
    )

    def summarize_gap(minutes: int) -> DataFrame:
        sessions = with_sessions(event_keys, timedelta(minutes=minutes)).groupBy(
            *SESSION_KEYS, "session_end"
        )
        session_sizes = sessions.agg(
            count("*").alias("n_rows"), count_distinct("digest").alias("n_distinct")
        )
        return session_sizes.agg(
            lit(minutes).alias("gap_minutes"),
            count("*").alias("n_sessions"),
            zeroifnull(F.sum(col("n_rows") - col("n_distinct"))).alias("n_removed"),
            F.max("n_rows").alias("max_session_rows"),
            F.max(millis_between(col("session_start"), col("session_end"))).alias(
                "max_session_ms"
            ),
        )

    return reduce(DataFrame.union, map(summarize_gap, gap_minutes))

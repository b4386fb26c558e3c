"""Sessionize rows by event id and deduplicate them within each session.

A row extends its key's session if it follows the previous row by less than the session gap. Keys can be heavily
skewed (all events without an id share one), so rows are never sorted by key, as ``session_window`` would do.
Instead, time is bucketed into slots one gap wide. All of a key's rows in one slot belong to the same session, so
sessions can be built from each slot's first and last timestamps. The number of slots per key is bounded by the
time span divided by the gap.

Rows are assigned to sessions with a join that Spark can split on skewed slots. The operators scan their input
twice, so pass a table or a DataFrame materialized in scratch space.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, struct, when

from eventweir.functions.dates import time_slot_index
from eventweir.warehouse.scratch import ScratchSpace

SESSION_GAP = timedelta(minutes=10)
SESSION_KEYS = ["dedup_key", "session_start"]
SLOT_KEYS = ["dedup_key", "slot"]


def with_slot(df: DataFrame, gap: timedelta) -> DataFrame:
    """Add the ``slot`` that each row's ``event_time`` falls in."""
    return df.withColumn("slot", time_slot_index(col("event_time"), gap))


def aggregate_slots(
    slotted_df: DataFrame, *aggregates: Column, since: str = "event_time"
) -> DataFrame:
    """Return one row per ``dedup_key`` and ``slot``, with ``first_time``, ``last_time`` and any extra aggregates.

    For a row that summarizes an earlier part of its session, the ``since`` column holds that part's start time.
    """
    time_bounds = F.min(since).alias("first_time"), F.max("event_time").alias(
        "last_time"
    )
    return slotted_df.groupBy(*SLOT_KEYS).agg(*time_bounds, *aggregates)


def sessionize_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start`` and ``session_end`` (one gap after the last row) to the output of ``aggregate_slots``."""
    key_window = Window.partitionBy("dedup_key").orderBy("first_time", "slot")
    preceding_window, running_window = (
        key_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    first_time = col("first_time")
    new_session_start = when(first_time < col("reached") + gap, None).otherwise(
        first_time
    )
    return (
        slots.withColumn("reached", F.max("last_time").over(preceding_window))
        .withColumn("session_start", F.max(new_session_start).over(running_window))
        .withColumn(
            "session_end",
            F.max("last_time").over(Window.partitionBy(*SESSION_KEYS)) + gap,
        )
        .drop("reached")
    )


def with_sessions(
    df: DataFrame, gap: timedelta = SESSION_GAP, since: str = "event_time"
) -> DataFrame:
    """Add ``session_start`` and ``session_end`` to rows that have ``dedup_key`` and ``event_time``."""
    slotted_df = with_slot(df, gap)
    sessions = sessionize_slots(aggregate_slots(slotted_df, since=since), gap).drop(
        "first_time", "last_time"
    )
    # Every row has a match. The left join only prevents Spark from broadcasting the input rows.
    return slotted_df.join(sessions, SLOT_KEYS, "left").drop("slot")


def deduplicate_by_digest(
    df: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Keep the earliest row per key and ``digest``, breaking ties by ``seq``, with the row count as ``n_copies``."""
    first_row = F.min(struct("event_time", "seq", *passthrough_cols))
    deduplicated = df.groupBy(*keys, "digest").agg(
        first_row.alias("first"), count("*").alias("n_copies")
    )
    return deduplicated.select(*keys, "first.*", "n_copies")


def mark_duplicates(
    df: DataFrame,
    gap: timedelta,
    scratch: ScratchSpace,
    history: DataFrame | None = None,
    among: Column | bool = True,
) -> DataFrame:
    """Add ``kept_id``: for each duplicate within a session, the ``seq`` of the retained row.

    Only rows matching ``among`` are considered. The earliest row is retained, with ties broken by ``seq``.
    ``history`` holds previously processed rows, which extend sessions and take precedence over new rows. Sessions are
    computed from keys and timestamps alone; full rows are joined only to the digests that have duplicates.
    """
    columns = ("dedup_key", "event_time", "digest", "seq")
    candidates = df.filter(lit(among)).selectExpr(*columns, "true AS is_new")
    if history is not None:
        candidates = candidates.union(history.selectExpr(*columns, "false AS is_new"))
    duplicate_digests = scratch.keep(
        _find_duplicate_digests(with_slot(candidates, gap), gap)
    )
    joined = with_slot(df, gap).join(duplicate_digests, ["digest", "slot"], "left")
    return joined.withColumn(
        "kept_id", when(lit(among), nullif("kept_id", "seq"))
    ).drop("slot")


def _find_duplicate_digests(slotted_df: DataFrame, gap: timedelta) -> DataFrame:
    """Return the ``digest``, ``slot`` and ``kept_id`` for content that occurs more than once in its session."""
    slots = sessionize_slots(
        aggregate_slots(slotted_df, count("*").alias("n_in_slot")), gap
    )
    # Most sessions have a single row and cannot contain duplicates.
    candidate_slots = slots.filter(
        (col("n_in_slot") > 1) | (col("session_end") > col("session_start") + gap)
    )

    first_row = F.min(struct("is_new", "event_time", "seq"))
    slot_digests = slotted_df.groupBy("digest", *SLOT_KEYS).agg(
        first_row.alias("first"), count("*").alias("n_rows")
    )
    # Each window partition holds one row per slot, regardless of the number of duplicates.
    digest_window = Window.partitionBy("digest", "session_start")
    return (
        slot_digests.join(candidate_slots, SLOT_KEYS)
        .withColumns(
            {
                "kept": F.min("first").over(digest_window),
                "n_copies": F.sum("n_rows").over(digest_window),
            }
        )
        .filter("n_copies > 1")
        .selectExpr("digest", "slot", "kept.seq AS kept_id")
    )

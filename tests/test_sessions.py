"""Tests for operators that process each key in time order without sorting all its rows in one task."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, session_window

from eventweir.operators.running import BLOCK_SIZE, with_rank, with_running_max
from eventweir.operators.sessions import SESSION_GAP, mark_duplicates, with_sessions
from eventweir.operators.spacing import downsample
from eventweir.runtime import create_local_dataframe
from tests.rows import assert_rows_equal, minute, collect_rows


def create_keyed_df(spark, rows, first_seq=0):
    """Create a DataFrame from (key, minute offset, content) tuples."""
    numbered_rows = [
        (seq, key, minute(offset), key + content)
        for seq, (key, offset, content) in enumerate(rows, first_seq)
    ]
    return create_local_dataframe(
        spark,
        numbered_rows,
        "seq bigint, dedup_key string, event_time timestamp_ntz, digest string",
    )


def test_marks_duplicates_only_within_same_session(spark, scratch):
    cases = [
        *[
            ("apart", 0, "a", None),
            ("apart", 5, "a", 0),
            ("apart", 6, "b", None),
            ("apart", 40, "a", None),
        ],
        *[("one gap", 0, "a", None), ("one gap", 10, "a", None)],
        *[
            ("bridged", 27, "a", 9),
            ("bridged", 9, "b", None),
            ("bridged", 18, "c", None),
            ("bridged", 0, "a", None),
        ],
        *[("tied", 3, "a", None), ("tied", 3, "a", 10)],
    ]
    marked_df = mark_duplicates(
        create_keyed_df(spark, [case[:3] for case in cases]), SESSION_GAP, scratch
    )
    assert_rows_equal(
        marked_df.select("seq", "kept_id"),
        [(seq, case[3]) for seq, case in enumerate(cases)],
    )


def test_out_of_scope_rows_are_not_marked_and_do_not_merge_sessions(spark, scratch):
    df = create_keyed_df(
        spark,
        [("k", 0, "a"), ("k", 1, "a"), ("k", 15, "a"), ("k", 2, "a"), ("k", 8, "b")],
    )
    marked_df = mark_duplicates(df, SESSION_GAP, scratch, among=col("seq") < 3)
    assert_rows_equal(
        marked_df.filter("kept_id IS NOT NULL").select("seq", "kept_id"), [(1, 0)]
    )


def test_keeps_previously_written_row_over_older_duplicate(spark, scratch):
    existing_df = create_keyed_df(spark, [("k", 5, "a")])
    marked_df = mark_duplicates(
        create_keyed_df(spark, [("k", 0, "a"), ("k", 30, "a")], first_seq=1),
        SESSION_GAP,
        scratch,
        existing_df,
    )
    assert_rows_equal(marked_df.select("seq", "kept_id"), [(1, 0), (2, None)])


def test_sessions_match_builtin_session_window(spark):
    rng = random.Random(4)
    df = create_keyed_df(
        spark, [(rng.choice("aaabc"), rng.randrange(3000) / 2, "") for _ in range(500)]
    )
    # Spark's session_window includes a row exactly one gap later, so shorten the gap by one microsecond.
    grouped_by_session = df.groupBy(
        "dedup_key", session_window("event_time", "599999999 microseconds")
    )
    expected_df = grouped_by_session.agg(
        F.min("event_time"), F.max("event_time") + SESSION_GAP, count("*")
    ).drop("session_window")
    assert_rows_equal(
        with_sessions(df).groupBy("dedup_key", "session_start", "session_end").count(),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize("per_step", [3, 512])
def test_downsampling_is_exact_regardless_of_per_step_limit(spark, scratch, per_step):
    rng = random.Random(5)
    min_interval = timedelta(minutes=12)
    points = sorted(
        {(rng.choice("aaaaaaaabc"), minute(rng.randrange(400) / 4)) for _ in range(150)}
    )
    sampled_times = {key: [] for key, _ in points}
    for key, time in points:
        if not sampled_times[key] or time - sampled_times[key][-1] >= min_interval:
            sampled_times[key].append(time)
    expected = [
        (key, time, rank)
        for key, times in sampled_times.items()
        for rank, time in enumerate(times, 1)
    ]

    df = create_local_dataframe(spark, points, "key string, time timestamp_ntz")
    assert_rows_equal(
        downsample(df, ["key"], "time", min_interval, scratch, per_step), expected
    )


def test_downsamples_bursts_for_one_key_in_single_pass(spark, scratch):
    points = [
        ("k", minute(61 * burst + offset))
        for burst in range(50)
        for offset in range(30)
    ]
    df = create_local_dataframe(spark, points, "key string, time timestamp_ntz")
    expected_times = [
        minute(61 * burst + offset) for burst in range(50) for offset in (0, 12, 24)
    ]
    downsampled_df = downsample(
        df, ["key"], "time", timedelta(minutes=12), scratch, per_step=3
    )
    assert_rows_equal(
        downsampled_df,
        [("k", time, rank) for rank, time in enumerate(expected_times, 1)],
    )
    assert len(scratch.folder.names("step")) == 2


def test_downsamples_continuous_series_across_many_batches(spark, scratch):
    seconds = range(0, 3 * 24 * 3600, 3)
    df = create_local_dataframe(
        spark,
        [("k", minute(0) + timedelta(seconds=n)) for n in seconds],
        "k string, at timestamp_ntz",
    )
    expected = [("k", minute(10 * i), i + 1) for i in range(3 * 24 * 6)]
    assert_rows_equal(
        downsample(df, ["k"], "at", timedelta(minutes=10), scratch), expected
    )
    assert len(scratch.folder.names("step")) == 2


def test_blockwise_rank_and_running_max_match_window_functions(spark):
    rng = random.Random(6)
    positions = rng.sample(range(-3 * BLOCK_SIZE, 5 * BLOCK_SIZE), 400)
    rows = [
        (rng.choice("ab"), rng.randrange(3), position, rng.randrange(1000))
        for position in positions
    ]
    df = create_local_dataframe(
        spark, rows, "key string, tier int, position bigint, value int"
    )
    key_window = Window.partitionBy("key")

    rank_col = row_number().over(key_window.orderBy("tier", "position"))
    ranked_df = with_rank(df, "found", ["key"], ["tier"], "position")
    assert_rows_equal(
        ranked_df.select("position", "found"),
        collect_rows(df.select("position", rank_col)),
    )

    running_max_col = F.max("value").over(
        key_window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    )
    running_max_df = with_running_max(df, "found", "value", ["key"], "position")
    assert_rows_equal(
        running_max_df.select("position", "found"),
        collect_rows(df.select("position", running_max_col)),
    )

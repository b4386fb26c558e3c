"""Helpers for building small DataFrames and comparing results regardless of row order."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb

from eventweir.runtime import create_local_dataframe
from tests.model.values import by_value

JSON_COLUMNS = {"event_json", "pruned_json", "row_text", "row_json", "message_payload"}
MESSAGE_SCHEMA = (
    "seq bigint, payload string, event_time timestamp_ntz, arrived_at timestamp_ntz"
)


def minute(number):
    """Return the timestamp ``number`` minutes after noon on a fixed date with no DST transition."""
    return datetime(2018, 11, 6, 12) + timedelta(minutes=number)


def create_messages_df(spark, events, minutes=None, first_seq=0):
    """Create a DataFrame of numbered test messages from dicts or raw payloads, one minute apart by default."""
    times = map(minute, range(len(events)) if minutes is None else minutes)
    payloads = [
        json.dumps(event) if isinstance(event, dict) else event for event in events
    ]
    messages = enumerate(zip(payloads, times, strict=True), first_seq)
    return create_local_dataframe(
        spark,
        [(seq, payload, time, time) for seq, (payload, time) in messages],
        MESSAGE_SCHEMA,
    )


def evaluate_expressions(spark, texts, *columns):
    """Evaluate expressions on a ``text`` column holding the given strings and return results in input order."""
    df = (
        create_local_dataframe(spark, enumerate(texts), "place int, text string")
        .repartition(1)
        .sortWithinPartitions("place")
    )
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_for_comparison, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, parsing JSON columns into a canonical form."""
    return [
        tuple(
            by_value(json.loads(value)) if name in JSON_COLUMNS else value
            for name, value in row.items()
        )
        for row in df.toArrow().to_pylist()
    ]


def assert_rows_equal(df, expected):
    actual, expected = (
        Counter(map(_normalize_for_comparison, rows))
        for rows in (collect_rows(df), expected)
    )
    unexpected, missing = (
        sorted(map(str, rows))[:5] for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}\nmissing rows: {missing}"


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.execute(sql).fetchall()

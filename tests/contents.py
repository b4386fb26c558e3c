"""Helpers for checking the stored contents of a dataset's tables."""

from collections import Counter
from functools import partial

from eventweir.runtime import run_in_parallel


def row_counts(dataset):
    """Return the row count of each non-empty table."""
    return Counter(
        dict(
            dataset.scan(dataset.tables().values(), "Id")
            .groupBy("table_name")
            .count()
            .collect()
        )
    )


def _normalize_row(value):
    """Convert a typed row to a hashable form that treats null and missing fields as equal."""
    if isinstance(value, dict):
        return frozenset(
            (name.rstrip("~"), _normalize_row(v))
            for name, v in value.items()
            if v is not None
        )
    return (
        tuple(map(_normalize_row, value))
        if isinstance(value, list)
        else (type(value), value)
    )


def _collect_table_rows(table):
    rows = table.read().drop("load_id", "ingest_day").collect()
    return [(table.name, _normalize_row(row.asDict(recursive=True))) for row in rows]


def assert_event_tables(dataset, expected):
    """Assert that the event tables contain exactly the expected (table name, typed nested row) pairs."""
    read_tasks = [
        partial(_collect_table_rows, table) for table in dataset.event_tables()
    ]
    actual_counts = Counter(
        row for rows in run_in_parallel(dataset.spark, read_tasks) for row in rows
    )
    expected_counts = Counter((name, _normalize_row(row)) for name, row in expected)
    assert (
        not list(actual_counts - expected_counts)[:3]
        and not list(expected_counts - actual_counts)[:3]
    )

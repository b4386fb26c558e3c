from collections import Counter

from eventweir.queries import streams
from eventweir.queries.inputs import open_dataset
from tests.contents import row_counts
from tests.model import loads
from tests.model import streams as model
from tests.model.values import FALLBACK_TABLE
from tests.rows import assert_rows_equal, collect_rows, run_duckdb_query


def assert_ingested(summary_df, tables, messages):
    """Assert that the ingestion summary matches the reference model.

    All counts are exact except the stored row count, which is checked against bounds because
    micro-batch boundaries determine which duplicates count as failed inserts.
    """
    has_rejected_duplicates = any(
        m.outcome == "duplicate" for m in tables.ingested(messages)[0]
    )
    messages, catalog = tables.ingested(messages, scope=())
    rows = {row[0]: row[1:] for row in collect_rows(summary_df)}
    routed = dict(loads.groups(loads.filter_events(messages), lambda m: m.table))
    assert rows.keys() == routed.keys()
    for table, (*counts, n_stored) in rows.items():
        written = [m for m in routed[table] if m.outcome in loads.WRITTEN_OUTCOMES]
        n_fields = len(catalog.tables.get(table, ()))
        n_ids = len({m.key for m in written if "Id" in m.event})
        assert counts == [
            len(routed[table]),
            len(routed[table]) - len(written),
            n_fields,
            n_ids,
        ], table
        assert len(loads.group_by_content(written)) <= n_stored <= len(written), table
    n_written = sum(m.outcome in loads.WRITTEN_OUTCOMES for m in messages)
    assert (
        sum(n_stored for *_, n_stored in rows.values()) < n_written
    ) == has_rejected_duplicates


def test_ingest_kafka_stream(spark, tables):
    assert_ingested(
        streams.ingest_kafka_stream(spark, tables.path), tables, tables.kafka()
    )


def test_ingest_pubsub_stream(spark, tables):
    assert_ingested(
        streams.ingest_pubsub_stream(spark, tables.path), tables, tables.pubsub()
    )


def test_update_running_job_processes_events_exactly_once(spark, tables, folder):
    rows = streams.update_running_job(spark, tables.path, folder.path).collect()
    routed, written = Counter(), Counter()
    for row in rows:
        assert row.n_routed == row.n_stored + row.n_duplicates + row.n_fallback
        routed[row.table_name] += row.n_routed
        written[row.table_name] += row.n_stored
        written[FALLBACK_TABLE] += row.n_fallback

    messages, _ = tables.ingested()
    assert {row.job_version for row in rows} == {"before", "after"}
    assert routed == Counter(m.table for m in loads.filter_events(messages))
    assert written[FALLBACK_TABLE] == sum(
        m.outcome in ("untyped", "clash") for m in messages
    )
    assert row_counts(open_dataset(spark, folder.path)) == written


def test_schema_version_history(spark, tables):
    field_counts = Counter(row.table_name for row in tables.rows("dest_fields"))
    versions = Counter()
    expected = []
    for m in tables.ingested(tables.failed())[0]:
        if m.added:
            is_new_table = not field_counts[m.table]
            versions[m.table] += 1
            field_counts[m.table] += len(m.added)
            schema_change = is_new_table, sorted(m.added), field_counts[m.table]
            expected.append(
                (m.table, versions[m.table], m.seq, m.arrived_at, *schema_change)
            )
    assert_rows_equal(streams.schema_version_history(spark, tables.path), expected)


def test_stream_redelivery_dedup(spark, tables):
    expected = [
        (m.seq, m.event_time, m.table, len(m.row.payload.encode()))
        for m in tables.pubsub()
    ]
    assert_rows_equal(streams.stream_redelivery_dedup(spark, tables.path), expected)


def test_stream_session_dedup(spark, tables):
    expected = model.deduplicate_by_session(
        loads.filter_typed_events(tables.pubsub(once=False))
    )
    assert_rows_equal(streams.stream_session_dedup(spark, tables.path), expected)


def test_stream_early_panes(spark, tables):
    expected = []
    for pane in model.compute_event_time_panes(loads.filter_events(tables.failed())):
        fired_at = min(pane.opened_at + loads.FIRING_DELAY, pane.session.end)
        expected.append(
            (*pane.name, *pane.sizes, fired_at, fired_at < pane.session.end)
        )
    assert_rows_equal(streams.stream_early_panes(spark, tables.path), expected)


def test_early_firing_wall_clock_drops_exactly_the_late_rows(spark, tables):
    rows = streams.early_firing_wall_clock(spark, tables.path).collect()
    events = loads.filter_events(tables.failed())
    dropped = Counter(
        (row.dedup_key, row.session_start, row.opened_at)
        for row in rows
        if row.firing == "dropped"
    )
    assert dropped == Counter(
        (m.key, m.event_time, m.arrived_at) for m in model.find_late_events(events)
    )

    processed_counts = Counter()
    for row in rows:
        processed_counts[row.dedup_key] += row.n_rows
        assert (
            row.n_emitted == 0
            if row.firing == "dropped"
            else 1 <= row.n_emitted <= row.n_rows
        )
    assert processed_counts == Counter(m.key for m in events)


def test_stream_first_copy_dedup(spark, tables):
    assert_rows_equal(
        streams.stream_first_copy_dedup(spark, tables.path),
        model.deduplicate_keep_first(loads.filter_events(tables.failed())),
    )


def test_stream_late_records(spark, tables):
    assert_rows_equal(
        streams.stream_late_records(spark, tables.path),
        run_duckdb_query(streams.LATE_RECORDS_SQL, tables.path),
    )


def test_stream_table_counters(spark, tables):
    assert_rows_equal(
        streams.stream_table_counters(spark, tables.path),
        run_duckdb_query(streams.HOURLY_REFUSALS_SQL, tables.path),
    )

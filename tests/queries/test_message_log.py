from datetime import timedelta

from eventweir.queries import message_log
from tests.model import loads, values
from tests.rows import assert_rows_equal, run_duckdb_query


def test_scan_subscribed_topics(spark, tables):
    expected = run_duckdb_query(message_log.PARTITION_CONTENTS_SQL, tables.path)
    assert_rows_equal(message_log.scan_subscribed_topics(spark, tables.path), expected)


def test_parse_messages(spark, tables):
    expected = [
        (r.record_id, r.topic, len(tree), len(r.payload)) for r, tree in tables.trees()
    ]
    assert_rows_equal(message_log.parse_messages(spark, tables.path), expected)


def test_quarantine_bad_messages(spark, tables):
    expected = [
        (
            r.record_id,
            r.topic,
            r.partition_no,
            r.record_offset,
            values.get_rejection_reason(r.payload),
            r.payload,
        )
        for r in tables.rows("kafka_records")
        if values.parse_payload(r.payload) is None
    ]
    assert_rows_equal(message_log.quarantine_bad_messages(spark, tables.path), expected)


def test_top_level_text(spark, tables):
    expected = [
        (
            r.record_id,
            key,
            values.get_json_type(value),
            "" if value is None else values.text_of(value),
        )
        for r, tree in tables.trees()
        for key, value in tree.items()
    ]
    assert_rows_equal(message_log.top_level_text(spark, tables.path), expected)


def test_resume_from_committed_offsets_does_not_reprocess_on_rerun(
    spark, tables, folder
):
    commits = sorted(
        tables.rows("offset_commits"), key=lambda c: (c.committed_at, c.commit_id)
    )
    committed_offsets = {
        (c.topic, c.partition_no): c.next_offset
        for c in commits
        if c.group_id == "event-loader"
    }
    first_run, second_run = [], []
    for partition, messages in loads.groups(
        tables.kafka(), lambda m: (m.row.topic, m.row.partition_no)
    ):
        start_offset = committed_offsets.get(partition)
        consumed = [
            m
            for m in messages
            if start_offset is None or m.row.record_offset >= start_offset
        ]
        n_untyped = sum(m.table == values.FALLBACK_TABLE for m in consumed)
        new_offset = max(
            (m.row.record_offset + 1 for m in consumed), default=start_offset
        )
        first_run.append(
            (
                *partition,
                start_offset,
                len(consumed),
                len(loads.filter_events(consumed)),
                n_untyped,
                new_offset,
            )
        )
        second_run.append((*partition, new_offset, 0, 0, 0, new_offset))

    assert_rows_equal(
        message_log.resume_from_committed_offsets(spark, tables.path, folder.path),
        first_run,
    )
    assert_rows_equal(
        message_log.resume_from_committed_offsets(
            spark, tables.path, folder.path, "again"
        ),
        second_run,
    )


def test_approx_delay_quantiles(spark, tables):
    actual = {
        row.topic: row
        for row in message_log.approx_delay_quantiles(spark, tables.path).collect()
    }
    records_by_topic = dict(
        loads.groups(tables.rows("kafka_records"), lambda r: r.topic)
    )
    assert actual.keys() == records_by_topic.keys()
    for topic, row in actual.items():
        delays = [
            (r.landed_at - r.create_time) // timedelta(milliseconds=1)
            for r in records_by_topic[topic]
        ]
        assert row[1:4] == (
            len(delays),
            max(delays),
            sum(delay > 60_000 for delay in delays),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in delays
            assert (
                sum(delay <= estimate for delay in delays) / len(delays)
                >= quantile - 0.002
            )
            assert (
                sum(delay < estimate for delay in delays) / len(delays)
                <= quantile + 0.002
            )

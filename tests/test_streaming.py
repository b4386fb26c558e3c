"""Tests for the streaming jobs, one micro-batch at a time.

Each batch restarts the job from the same checkpoint, so these tests also cover checkpoint recovery.
All failures are simulated.
"""

import random
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventweir.functions import dates
from eventweir.operators.events import typed_events
from eventweir.plans.ingestion import LoadSettings
from eventweir.runtime import create_local_dataframe
from eventweir.sources.tables import SCHEMAS
from eventweir.streaming.closed_sessions import SessionDedup
from eventweir.streaming.counters import TableCounters
from eventweir.streaming.first_copies import FirstSeenDedup
from eventweir.streaming.ingestion import IngestionJob
from eventweir.streaming.jobs import SnapshotStore
from eventweir.streaming.panes import EarlyPaneEmitter, PaneSettings, with_heartbeat
from eventweir.streaming.redeliveries import RedeliveryDedup
from eventweir.warehouse.append_log import AppendLog
from tests.contents import row_counts
from tests.model import loads
from tests.model import streams as model
from tests.rows import MESSAGE_SCHEMA, assert_rows_equal, minute


class StreamInputDirectory:
    """A streaming source directory that tests append Parquet files to."""

    def __init__(self, folder, schema=MESSAGE_SCHEMA):
        self._spark = folder.spark
        self._schema = schema
        self._path = (folder / "inbox").path
        self.sent = []

    def put(self, rows):
        create_local_dataframe(self._spark, rows, self._schema).coalesce(2).write.mode(
            "append"
        ).parquet(self._path)
        return self._spark.readStream.schema(self._schema).parquet(self._path)

    def send(self, *events):
        """Append messages given as (id, content, event minute[, arrival minute]) tuples and return the stream."""
        rows = []
        for event_id, content, *minutes in events:
            payload = (
                f'{{"source":"s","type":"t","id":"{event_id}","content":"{content}"}}'
            )
            rows.append(
                (len(self.sent), payload, minute(minutes[0]), minute(minutes[-1]))
            )
            self.sent.append(loads.make_routed_message(*rows[-1]))
        return self.put(rows)

    def send_events(self, *events):
        return typed_events(
            self.send(*events), "event_json", envelope=["Id", "Source", "Type"]
        )


@pytest.fixture
def inbox(folder):
    return StreamInputDirectory(folder)


def process_available_data(job, stream_df):
    job.start(stream_df).awaitTermination()
    return job


def generate_random_batches(seed, n_batches):
    """Generate time-ordered events skewed toward one hot key and split them into randomly sized batches."""
    rng = random.Random(seed)
    events = [
        (rng.choice("aaaabcd"), rng.choice("xy"), offset)
        for offset in sorted(rng.choices(range(150), k=120))
    ]
    boundaries = [
        0,
        *sorted(rng.sample(range(1, len(events)), n_batches - 1)),
        len(events),
    ]
    return [
        events[start:end]
        for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]


def test_session_is_emitted_exactly_once_on_close(folder, inbox):
    def run_batch(*events):
        return process_available_data(
            SessionDedup(folder, disorder=timedelta(minutes=15)),
            inbox.send_events(*events),
        )

    def read_emitted(job):
        return job.emitted.read().select(
            "seq", "session_start", "session_end", "n_copies"
        )

    assert_rows_equal(read_emitted(run_batch(("a", "x", 0), ("a", "x", 16))), [])
    merged_session_rows = [(0, minute(0), minute(26), 2), (2, minute(0), minute(26), 1)]
    assert_rows_equal(
        read_emitted(run_batch(("a", "y", 8), ("b", "x", 41))), merged_session_rows
    )

    job = run_batch(("a", "x", 17))
    job.finish()
    job.finish()
    assert_rows_equal(
        read_emitted(job),
        [
            *merged_session_rows,
            (3, minute(41), minute(51), 1),
            (4, minute(17), minute(27), 1),
        ],
    )


def test_session_dedup_is_independent_of_batching_and_evicts_buffered_rows(
    folder, inbox
):
    job = SessionDedup(folder, disorder=timedelta(0))
    for events in [
        *generate_random_batches(1, 3),
        [("z", "x", 500)],
        [("z", "x", 501)],
    ]:
        process_available_data(job, inbox.send_events(*events))
    assert len(AppendLog(job.checkpoint / "waiting_rows").load_ids()) == 2
    job.finish()
    columns = (
        "seq",
        "dedup_key",
        "table_name",
        "session_start",
        "session_end",
        "n_copies",
    )
    assert_rows_equal(
        job.emitted.read().select(*columns), model.deduplicate_by_session(inbox.sent)
    )


def test_batch_writes_only_updated_sessions(folder, inbox):
    for events in ([("a", "x", 0), ("b", "x", 1)], [("a", "x", 2)]):
        job = process_available_data(SessionDedup(folder), inbox.send_events(*events))
    state_df = AppendLog(job.checkpoint / "chained_slots").read()
    assert_rows_equal(
        state_df.select("batch_no", "dedup_key"), [(0, "a"), (0, "b"), (1, "a")]
    )
    job.finish()
    assert_rows_equal(
        job.emitted.read().select("seq", "session_end", "n_copies"),
        [(0, minute(12), 2), (1, minute(11), 1)],
    )


def test_long_running_session_does_not_block_eviction_of_closed_sessions(folder, inbox):
    job = SessionDedup(folder, disorder=timedelta(0), sweep_every=2)
    for events in (
        [(key, "x", 0) for key in "abcde"],
        [("a", "x", 8), ("a", "y", 16)],
        [("a", "x", 24)],
        [],
    ):
        process_available_data(job, inbox.send_events(*events))
    assert_rows_equal(
        AppendLog(job.checkpoint / "waiting_rows").read().select("dedup_key"),
        [("a",)] * 4,
    )
    job.finish()
    columns = (
        "seq",
        "dedup_key",
        "table_name",
        "session_start",
        "session_end",
        "n_copies",
    )
    assert_rows_equal(
        job.emitted.read().select(*columns), model.deduplicate_by_session(inbox.sent)
    )


def test_first_seen_dedup_is_independent_of_batching_and_expires_state(folder, inbox):
    for events in [*generate_random_batches(2, 4), [("z", "x", 500)]]:
        job = process_available_data(FirstSeenDedup(folder), inbox.send_events(*events))
    deduplicated_df = job.passed.read().select(
        "seq", "dedup_key", "table_name", "event_time"
    )
    assert_rows_equal(deduplicated_df, model.deduplicate_keep_first(inbox.sent))
    assert SnapshotStore(job.checkpoint, "holding").latest().rows.count() == 1


def test_event_time_panes_are_independent_of_batching(folder, inbox):
    for events in generate_random_batches(3, 4):
        job = process_available_data(
            EarlyPaneEmitter(folder, PaneSettings(disorder=timedelta(0))),
            inbox.send_events(*events),
        )
    job.finish()
    panes = model.compute_event_time_panes(inbox.sent)
    expected = [
        (*pane.name, group[0].seq, len(group))
        for pane in panes
        for group in loads.group_by_content(pane.rows)
    ]
    columns = "dedup_key", "session_start", "pane_no", "opened_at", "seq", "n_copies"
    assert_rows_equal(job.emitted.read().select(*columns), expected)


def test_panes_fire_on_processing_time_and_late_rows_go_to_side_output(folder, inbox):
    settings = PaneSettings(clock="arrived_at", drop_late=True)
    # The first three event times span two minutes, but the third event arrives after the first pane has fired.
    process_available_data(
        EarlyPaneEmitter(folder, settings),
        inbox.send_events(("a", "x", 0), ("a", "x", 1, 11), ("a", "x", 2, 12)),
    )
    job = process_available_data(
        EarlyPaneEmitter(folder, settings),
        inbox.send_events(("b", "x", 14), ("a", "x", 3, 15)),
    )
    job.finish()
    emitted_df = job.emitted.read().select(
        "dedup_key", "pane_no", "opened_at", "seq", "n_copies", "is_early"
    )
    expected = [
        ("a", 1, minute(0), 0, 2, True),
        ("a", 2, minute(12), 2, 1, False),
        ("b", 1, minute(14), 3, 1, False),
    ]
    assert_rows_equal(emitted_df, expected)
    assert_rows_equal(job.late.read().select("seq"), [(4,)])


def test_processing_time_panes_handle_out_of_order_events(folder, inbox):
    rng, batches = random.Random(8), []
    for start in range(0, 100, 25):
        arrivals = sorted(rng.choices(range(start, start + 25), k=150))
        events = [
            (
                rng.randrange(rng.choice([2, 60])),
                rng.choice("xy"),
                arrival - rng.randrange(14),
                arrival,
            )
            for arrival in arrivals
        ]
        job = process_available_data(
            EarlyPaneEmitter(folder, PaneSettings(clock="arrived_at", drop_late=True)),
            inbox.send_events(*events),
        )
        batches.append(inbox.sent[-len(events) :])
    job.finish()
    emitted_df = job.emitted.read().select(
        "dedup_key", "pane_no", "opened_at", "seq", "n_copies"
    )
    assert_rows_equal(emitted_df, model.compute_processing_time_panes(batches))
    assert_rows_equal(
        job.late.read().select("seq"),
        [(m.seq,) for m in model.find_late_events(inbox.sent)],
    )


def test_pane_fires_while_source_is_idle(folder, inbox):
    job = EarlyPaneEmitter(
        folder, PaneSettings(firing_delay=timedelta(seconds=1), clock="arrived_at")
    )
    stream_df = inbox.send_events(("a", "x", 0), ("a", "x", 1)).withColumn(
        "arrived_at", dates.now()
    )
    query = job.start(with_heartbeat(stream_df), interval="1 second")
    try:
        deadline = time.monotonic() + 120
        while job.emitted.read().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert_rows_equal(
        job.emitted.read().select("seq", "n_copies", "is_early"), [(0, 2, True)]
    )


@pytest.mark.parametrize("retention", [None, timedelta(days=7)])
def test_deduplicates_redelivered_messages_across_restart(folder, retention):
    inbox = StreamInputDirectory(folder, SCHEMAS["pubsub_messages"])
    first = (1, '{"source":"s","type":"t"}', minute(0))
    second = (2, "not JSON", minute(600))
    process_available_data(
        RedeliveryDedup(folder, retention), inbox.put([first, first])
    )
    job = process_available_data(
        RedeliveryDedup(folder, retention), inbox.put([second, first])
    )
    assert_rows_equal(
        job.routed.read().select("message_id", "table_name"), [(1, "s_t"), (2, None)]
    )
    # The RocksDB state store keeps the IDs off-heap and checkpoints them as zip archives.
    assert any(Path(folder.path).glob("checkpoint/progress/state/**/*.zip"))


def test_counts_persist_across_restart_and_include_late_rows(folder):
    inbox = StreamInputDirectory(folder, "table_name string, failed_at timestamp_ntz")
    process_available_data(
        TableCounters(folder), inbox.put([("t", minute(0)), ("t", minute(60))])
    )
    job = process_available_data(TableCounters(folder), inbox.put([("t", minute(59))]))
    assert_rows_equal(job.read(), [("t", minute(0), 2, 2), ("t", minute(60), 1, 3)])


def test_job_update_preserves_progress_and_open_sessions(dataset, inbox):
    def make_job(gap_minutes):
        return IngestionJob(
            dataset, LoadSettings(timedelta(minutes=gap_minutes), dedup_scope="all")
        )

    messages_df = inbox.send(("a", "x", 0), ("b", "x", 15))
    with pytest.raises(ValueError, match="no job to update"):
        make_job(10).execute("update", messages_df)
    make_job(10).execute("run", messages_df).awaitTermination()

    messages_df = inbox.send(("a", "x", 20), ("c", "x", 20))
    with pytest.raises(ValueError, match="update it"):
        make_job(30).execute("run", messages_df)
    make_job(30).execute("update", messages_df).awaitTermination()
    outcomes = [
        (0, "reinserted", None),
        (1, "reinserted", None),
        (2, "duplicate", 0),
        (3, "stored", None),
    ]
    assert_rows_equal(
        dataset.ledger.read().select("seq", "outcome", "kept_id"), outcomes
    )
    assert row_counts(dataset) == {"s_t": 3}


def test_state_retains_first_row_of_long_session_and_evicts_closed_session(
    dataset, inbox
):
    job = IngestionJob(dataset, LoadSettings(dedup_scope="all"))
    process_available_data(
        job,
        inbox.send(
            ("b", "x", 0), *(("a", offset, offset) for offset in range(0, 60, 5))
        ),
    )
    assert (
        SnapshotStore(job.checkpoint, "recent_events")
        .latest()
        .rows.filter("dedup_key = 'b'")
        .isEmpty()
    )
    process_available_data(job, inbox.send(("a", 0, 60)))
    assert_rows_equal(
        dataset.ledger.read().filter("outcome = 'duplicate'").select("seq", "kept_id"),
        [(13, 1)],
    )


def test_partially_written_batch_resumes_with_original_settings(
    dataset, inbox, monkeypatch
):
    original_append = AppendLog.append

    def fail_on_ledger(log, *args):
        if log.folder.path == dataset.ledger.folder.path:
            raise OSError("made-up fault")
        return original_append(log, *args)

    messages_df = inbox.send(("a", "x", 0), ("a", "x", 1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up fault"
    ):
        patch.setattr(AppendLog, "append", fail_on_ledger)
        IngestionJob(dataset, LoadSettings(dedup_scope="none")).execute(
            "run", messages_df
        ).awaitTermination()
    IngestionJob(dataset, LoadSettings(dedup_scope="all")).execute(
        "update", messages_df
    ).awaitTermination()
    assert_rows_equal(dataset.outcomes().select("outcome"), 2 * [("reinserted",)])
    assert row_counts(dataset) == {"s_t": 2}


def test_concurrent_jobs_on_shared_dataset_register_single_field_type(dataset, folder):
    queries = []
    for name, value in (("numbers", "1"), ("flags", "true")):
        messages_df = StreamInputDirectory(folder / name).put(
            [(0, f'{{"source":"s","type":"t","a":{value}}}', minute(0), minute(0))]
        )
        queries.append(
            IngestionJob(dataset, checkpoint=folder / name).execute("run", messages_df)
        )
    for query in queries:
        query.awaitTermination()
    assert_rows_equal(
        dataset.outcomes().select("outcome"), [("reinserted",), ("clash",)]
    )
    assert dataset.catalog.fields().filter("field_path = 'A'").count() == 1
    assert dataset.table("s_t").read().first().A == 1


def test_rejects_unknown_mode(dataset):
    with pytest.raises(ValueError, match="unknown mode 'deploy'"):
        IngestionJob(dataset).execute("deploy")


def test_retried_step_starts_from_same_snapshot(spark, folder):
    store = SnapshotStore(folder, "state")
    for step in range(4):
        store.save(str(step), spark.range(step), number=step)
    store.save("3", spark.range(9), number=9)
    assert (store.latest(before="3").rows.count(), store.latest().values) == (
        2,
        {"number": 3},
    )
    assert (folder / "state").names() == ["step-2", "step-3"]

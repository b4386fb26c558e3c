"""Deduplicate within session windows per event id, emitting each session's events once, when it closes."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from eventweir.functions import dates
from eventweir.operators.events import with_dedup_keys
from eventweir.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP,
    SLOT_KEYS,
    sessionize_slots,
    deduplicate_by_digest,
    aggregate_slots,
    with_slot,
)
from eventweir.streaming.jobs import (
    END_SUFFIX,
    Batch,
    SnapshotStore,
    Snapshot,
    StreamingJob,
    latest_time,
)
from eventweir.streaming.lateness import ALLOWED_DISORDER
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder, OwnedFolder
from eventweir.warehouse.scratch import ScratchSpace

_EMITTED_SCHEMA = """
    dedup_key string, session_start timestamp_ntz, session_end timestamp_ntz, event_time timestamp_ntz,
    seq {seq_type}, table_name string, event_json string, n_copies bigint"""


class _State(NamedTuple):
    """State passed between batches, including the earliest batches that hold rows and slots of open sessions."""

    next_batch: int = 0
    latest: datetime = datetime.min
    rows_since: int = 0
    slots_since: int = 0

    @property
    def has_open_sessions(self) -> bool:
        return self.slots_since < self.next_batch

    def emptied(self) -> "_State":
        return self._replace(rows_since=self.next_batch, slots_since=self.next_batch)


class _BatchLog:
    """An append log that tags each row with the ``batch_no`` of the batch that wrote it."""

    def __init__(self, folder: Folder):
        self._log = AppendLog(folder)
        self._written_here: dict[int, OwnedFolder] = {}

    def add(self, df: DataFrame, batch: Batch) -> DataFrame:
        if folder := self._log.append(
            df.withColumn("batch_no", lit(batch.number)), batch.step
        ):
            self._written_here[batch.number] = folder
        return self._log.read_loads(batch.step)

    def read(self, since: int, before: int) -> DataFrame:
        return self._log.read_loads(
            *(step for step in self._log.load_ids() if since <= int(step) < before)
        )

    def release(self, before: int) -> None:
        """Delete the batches written by this run whose ids are less than ``before``."""
        for batch_id in [
            batch_id for batch_id in self._written_here if batch_id < before
        ]:
            self._written_here.pop(batch_id).remove()


class SessionDedup(StreamingJob):
    """Deduplicate routed events per session, appending each first occurrence to ``emitted`` with ``n_copies``.

    The watermark trails the latest event time by ``disorder``, and a session closes when the watermark reaches
    its end. Until then, a row can extend it or merge it with another. A row that arrives later starts a new one.

    A hot key's session can stay open for days, so buffered rows are not rewritten on every batch. A batch writes
    only its own rows, buffered until their session closes, and the slots of the keys it updates. Compaction runs
    every ``sweep_every`` batches if most stored rows have been emitted: the remaining rows are rewritten into the
    current batch so that the old batches can be deleted.
    """

    def __init__(
        self,
        folder: Folder,
        gap: timedelta = SESSION_GAP,
        disorder: timedelta = ALLOWED_DISORDER,
        seq_type: str = "bigint",
        sweep_every: int = 16,
    ):
        super().__init__(folder / "checkpoint")
        self._gap = gap
        self._disorder = disorder
        self._sweep_every = sweep_every
        self._states = SnapshotStore(self.checkpoint, "open_slots")
        self._waiting = _BatchLog(self.checkpoint / "waiting_rows")
        self._chained = _BatchLog(self.checkpoint / "chained_slots")
        self.emitted = AppendLog(
            folder / "emitted", _EMITTED_SCHEMA.format(seq_type=seq_type)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        slotted = with_slot(with_dedup_keys(stream), self._gap)
        return slotted.select(
            *SLOT_KEYS, "event_time", "seq", "digest", "table_name", "event_json"
        )

    def process(self, batch: Batch) -> None:
        events = batch.rows
        state = _restore_state(self._states.latest(before=batch.step))
        self._release(state)
        if (pending_events := self._rows_to_move(state)) is not None:
            events = pending_events.select(events.columns).union(events)
            state = state.emptied()

        previous_slots = self._unclosed_slots(state)
        updated_slots = self._chained.add(
            self._chain(self._waiting.add(events, batch), previous_slots), batch
        )
        max_event_time = latest_time(
            state.latest, updated_slots.agg(F.max("last_time")).first()[0]
        )
        slots = (
            updated_slots
            if previous_slots is None
            else _get_latest_slots(previous_slots.unionByName(updated_slots))
        )
        state = self._close(
            slots,
            self._is_closed(max_event_time),
            _State(batch.number + 1, max_event_time),
            batch.load_id,
        )
        self._states.save(batch.step, **state._asdict())

    def finish(self) -> None:
        """Close all open sessions at the end of the stream."""
        snapshot = self._states.latest()
        state = _restore_state(snapshot)
        if state.has_open_sessions:
            state = self._close(
                _get_latest_slots(self._unclosed_slots(state)),
                lit(True),
                state,
                snapshot.step + END_SUFFIX,
            )
            self._states.save(snapshot.step + END_SUFFIX, **state._asdict())
        self._release(state)

    def _is_closed(self, max_event_time: datetime) -> Column:
        return col("session_end") + self._disorder <= dates.timestamp_literal(
            max_event_time
        )

    def _unclosed_slots(self, state: _State) -> DataFrame | None:
        """Return all versions of the open slots. Sessions only grow, so no stale version closes after the latest."""
        if not state.has_open_sessions:
            return None
        return self._chained.read(state.slots_since, state.next_batch).filter(
            ~self._is_closed(state.latest)
        )

    def _chain(self, events: DataFrame, previous_slots: DataFrame | None) -> DataFrame:
        """Sessionize the open slots of the keys that have new events."""
        intervals = events.selectExpr(
            *SLOT_KEYS, "event_time AS since", "event_time", "batch_no"
        )
        if previous_slots is not None:
            affected_slots = _get_latest_slots(
                previous_slots.join(
                    events.select("dedup_key").distinct(), "dedup_key", "left_semi"
                )
            )
            intervals = intervals.union(
                affected_slots.select(
                    *SLOT_KEYS, "first_time", "last_time", "first_batch"
                )
            )
        return sessionize_slots(
            aggregate_slots(
                intervals, F.min("batch_no").alias("first_batch"), since="since"
            ),
            self._gap,
        )

    def _close(
        self, slots: DataFrame, is_closed: Column, state: _State, load_id: str
    ) -> _State:
        """Emit closed sessions and return the state updated with the earliest batches that open sessions need."""
        agg_specs = (
            (is_closed, "first_batch"),
            (~is_closed, "first_batch"),
            (~is_closed, "batch_no"),
        )
        min_batch_ids = [
            coalesce(F.min(when(condition, col(column))), lit(state.next_batch))
            for condition, column in agg_specs
        ]
        closed_since, rows_since, slots_since = slots.agg(*min_batch_ids).first()
        if closed_since < state.next_batch:
            events = _filter_rows_by_slots(
                self._waiting.read(closed_since, state.next_batch),
                slots.filter(is_closed),
            )
            self.emitted.append(
                deduplicate_by_digest(
                    events, [*SESSION_KEYS, "session_end"], "table_name", "event_json"
                ),
                load_id,
            )
        return state._replace(rows_since=rows_since, slots_since=slots_since)

    def _rows_to_move(self, state: _State) -> DataFrame | None:
        """Return the rows of open sessions if compaction is due and they are less than half of the stored rows."""
        if (
            state.next_batch % self._sweep_every
            or state.next_batch - state.rows_since < self._sweep_every
        ):
            return None
        stored_events = self._waiting.read(state.rows_since, state.next_batch)
        pending_events = _filter_rows_by_slots(
            stored_events, _get_latest_slots(self._unclosed_slots(state))
        )
        return (
            pending_events
            if 2 * pending_events.count() < stored_events.count()
            else None
        )

    def _release(self, state: _State) -> None:
        self._waiting.release(before=state.rows_since)
        self._chained.release(before=state.slots_since)


def _restore_state(snapshot: Snapshot) -> _State:
    return _State(
        **snapshot.values | {"latest": snapshot.time("latest") or datetime.min}
    )


def _get_latest_slots(slots: DataFrame) -> DataFrame:
    """Return each key's slots from the latest batch that updated the key."""
    is_latest = col("batch_no") == F.max("batch_no").over(
        Window.partitionBy("dedup_key")
    )
    return (
        slots.withColumn("is_newest", is_latest).filter("is_newest").drop("is_newest")
    )


def _filter_rows_by_slots(events: DataFrame, slots: DataFrame) -> DataFrame:
    """Join events to their slots, excluding those already emitted before a late event reopened the slot."""
    return events.join(slots.drop("batch_no"), SLOT_KEYS).filter(
        "batch_no >= first_batch"
    )

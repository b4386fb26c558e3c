"""Emit long sessions early, in panes that are deduplicated independently and then evicted from state."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from eventweir.functions import dates
from eventweir.operators.events import with_dedup_keys
from eventweir.operators.running import with_running_max
from eventweir.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP,
    deduplicate_by_digest,
    with_sessions,
)
from eventweir.operators.spacing import downsample
from eventweir.runtime import run_in_parallel
from eventweir.streaming.jobs import (
    END_SUFFIX,
    Batch,
    SnapshotStore,
    StreamingJob,
    latest_time,
)
from eventweir.streaming.lateness import ALLOWED_DISORDER
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace

FIRING_DELAY = timedelta(minutes=12)

PANE_COLUMNS = [*SESSION_KEYS, "session_end", "pane_no", "opened_at", "is_early"]
_EMITTED_SCHEMA = """
    dedup_key string, session_start timestamp_ntz, session_end timestamp_ntz, pane_no bigint,
    opened_at timestamp_ntz, is_early boolean, event_time timestamp_ntz, seq {seq_type}, table_name string,
    event_json string, n_copies bigint"""
_STATE_ROW_SCHEMA = """
    dedup_key string, event_time timestamp_ntz, clock timestamp_ntz, seq {seq_type}, digest binary,
    table_name string, event_json string"""


@dataclass(frozen=True)
class PaneSettings:
    """Session window and trigger settings.

    The watermark lags the latest event time by ``disorder``, and a session closes when the watermark reaches
    its end. A session's first row opens a pane that buffers rows for ``firing_delay``, measured on the ``clock``
    column, and is then emitted; the next row opens the next pane. With ``drop_late``, a row whose own session
    window would already have closed goes to the late output; otherwise it starts a new session.
    """

    gap: timedelta = SESSION_GAP
    disorder: timedelta = ALLOWED_DISORDER
    firing_delay: timedelta = FIRING_DELAY
    clock: str = "event_time"
    drop_late: bool = False


class EarlyPaneEmitter(StreamingJob):
    """Consume routed events in clock order and write each pane's distinct events, with ``n_copies``, to ``emitted``.

    The state holds the rows of pending panes (at most one firing delay's worth of traffic) and one marker
    per open session that has already emitted a pane. A marker is a row without a payload that spans its session
    from ``since`` to ``event_time`` and stores the number of emitted panes in ``n_fired``.
    """

    def __init__(
        self, folder: Folder, settings: PaneSettings, seq_type: str = "bigint"
    ):
        super().__init__(folder / "checkpoint")
        self._settings = settings
        self._open_panes = SnapshotStore(self.checkpoint, "open_panes")
        self.emitted = AppendLog(
            folder / "emitted", _EMITTED_SCHEMA.format(seq_type=seq_type)
        )
        self.late = AppendLog(
            folder / "late", _STATE_ROW_SCHEMA.format(seq_type=seq_type)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_dedup_keys(stream)
            .withColumn("clock", col(self._settings.clock))
            .select(self.late.schema.names)
        )

    def process(self, batch: Batch) -> None:
        state = self._open_panes.latest(before=batch.step)
        with ScratchSpace(self.spark) as scratch:
            df, metrics = scratch.keep_measured(
                batch.rows, progress=F.max(_progress()), now=F.max("clock")
            )
            df = df.filter("digest IS NOT NULL")
            if self._settings.drop_late:
                flagged_df = self._with_lateness(
                    df, state.time("progress") or datetime.min, scratch
                )
                self.late.append(
                    flagged_df.filter("is_late").select(df.columns), batch.load_id
                )
                df = flagged_df.filter("NOT is_late").select(df.columns)
            df = df.selectExpr("*", "event_time AS since", "0L AS n_fired")
            if state.rows is not None:
                df = df.unionByName(state.rows)

            times = {
                name: latest_time(state.time(name), metrics[name]) or datetime.min
                for name in ("progress", "now")
            }
            is_closed = col(
                "session_end"
            ) + self._settings.disorder <= dates.timestamp_literal(times["progress"])
            emitted_df, next_state_df = self._fire(df, is_closed, times["now"], scratch)
            writes = [
                lambda: self.emitted.append(emitted_df, batch.load_id),
                lambda: self._open_panes.save(batch.step, next_state_df, **times),
            ]
            run_in_parallel(self.spark, writes)

    def finish(self) -> None:
        """Close all sessions at the end of the stream."""
        state = self._open_panes.latest()
        if state.rows is not None:
            with ScratchSpace(self.spark) as scratch:
                emitted_df, _ = self._fire(
                    state.rows, lit(True), state.time("now"), scratch
                )
                self.emitted.append(emitted_df, state.step + END_SUFFIX)
            self._open_panes.save(state.step + END_SUFFIX, **state.values)

    def _with_lateness(
        self, df: DataFrame, previous_progress: datetime, scratch: ScratchSpace
    ) -> DataFrame:
        """Add ``is_late``, based on the watermark from earlier batches and earlier clock ticks."""
        with_tick_df = df.withColumn(
            "tick", dates.time_slot_index(col("clock"), timedelta(milliseconds=1))
        )
        ticks_df = with_tick_df.groupBy("tick").agg(F.max(_progress()).alias("reached"))
        progress_df = scratch.keep(
            with_running_max(ticks_df, "progress", "reached", [], "tick").select(
                "tick", "progress"
            )
        )
        closes_at = col("event_time") + self._settings.gap + self._settings.disorder
        progress = greatest("progress", dates.timestamp_literal(previous_progress))
        return with_tick_df.join(progress_df, "tick").withColumn(
            "is_late", closes_at <= progress
        )

    def _fire(
        self, df: DataFrame, is_closed: Column, now: datetime, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Split events and session markers into the rows to emit now and the state for the next batch."""
        sessions_df = scratch.keep(with_sessions(df, self._settings.gap, since="since"))
        markers_df = sessions_df.filter("digest IS NULL")
        panes_df = self._with_panes(
            sessions_df.filter("digest IS NOT NULL"), markers_df, scratch
        )

        deadline = col("opened_at") + self._settings.firing_delay
        is_due = is_closed | (deadline <= dates.timestamp_literal(now))
        is_early = ~is_closed | (
            deadline < col("session_end") + self._settings.disorder
        )
        due_df = panes_df.filter(is_due).withColumn("is_early", is_early)

        session_columns = [*SESSION_KEYS, "session_end", "event_time"]
        next_markers_df = (
            due_df.select(*session_columns, "pane_no")
            .union(markers_df.select(*session_columns, "n_fired"))
            .filter(~is_closed)
            .groupBy("dedup_key", col("session_start").alias("since"))
            .agg(
                F.max("event_time").alias("event_time"),
                F.max("pane_no").alias("n_fired"),
            )
        )
        next_state_df = (
            panes_df.filter(~is_due)
            .select(df.columns)
            .unionByName(next_markers_df, allowMissingColumns=True)
        )
        return (
            deduplicate_by_digest(due_df, PANE_COLUMNS, "table_name", "event_json"),
            next_state_df,
        )

    def _with_panes(
        self, df: DataFrame, markers_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Assign each row to a pane, adding ``pane_no`` and ``opened_at``."""
        delay = self._settings.firing_delay
        pane_starts_df = downsample(
            df.select(*SESSION_KEYS, "clock").distinct(),
            SESSION_KEYS,
            "clock",
            delay,
            scratch,
        )
        fired_counts_df = markers_df.groupBy(*SESSION_KEYS).agg(
            F.max("n_fired").alias("fired_before")
        )
        slot = dates.time_slot_index(col("clock"), delay)
        pane_no = col("taken_no") + zeroifnull("fired_before")
        # A pane overlaps up to two time slots, so each slot has at most two candidate panes for its rows.
        panes_by_slot_df = (
            pane_starts_df.join(fired_counts_df, SESSION_KEYS, "left")
            .withColumn("slot", explode(array(slot, slot + 1)))
            .groupBy(*SESSION_KEYS, "slot")
            .agg(
                collect_list(
                    struct(col("clock").alias("opened_at"), pane_no.alias("pane_no"))
                ).alias("panes")
            )
        )
        latest_pane = array_max(
            F.filter("panes", lambda pane: pane["opened_at"] <= col("clock"))
        )
        joined_df = df.withColumn("slot", slot).join(
            scratch.keep(panes_by_slot_df), [*SESSION_KEYS, "slot"], "left"
        )
        return joined_df.withColumn("pane", latest_pane).select(*df.columns, "pane.*")


def _progress() -> Column:
    """Return the event time capped at ``clock``, so a producer with future timestamps cannot close all sessions."""
    return expr("if(event_time > clock, clock, event_time)")


def with_heartbeat(events_df: DataFrame) -> DataFrame:
    """Add an empty row each second to a live stream, so that panes timed by ``arrived_at`` fire while it is idle."""
    heartbeats_df = (
        events_df.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    return events_df.unionByName(
        heartbeats_df.select(dates.now().alias("arrived_at")), allowMissingColumns=True
    )

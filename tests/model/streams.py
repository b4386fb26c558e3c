"""Expected output of the streaming jobs, independent of micro-batch boundaries unless noted."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from tests.model import loads
from tests.model.loads import FIRING_DELAY, SESSION_GAP

WATERMARK_DELAY = timedelta(minutes=1)


def deduplicate_by_session(events):
    """Return (seq, key, table, session start, session end, occurrence count) for each distinct event per session."""
    return [
        (
            group[0].seq,
            session.key,
            group[0].table,
            session.start,
            session.end,
            len(group),
        )
        for session in loads.sessionize(events)
        for group in loads.group_by_content(session)
    ]


def deduplicate_keep_first(events):
    """Return (seq, key, table, event time) for the first occurrence of each event per deduplication window."""
    return [
        (first.seq, first.key, first.table, first.event_time)
        for group in loads.group_by_content(loads.sort_by_event_time(events))
        for first, *_ in loads.split_into_windows(group, SESSION_GAP)
    ]


@dataclass
class Pane:
    session: loads.Session
    number: int
    opened_at: datetime
    rows: list = field(default_factory=list)

    @property
    def name(self):
        return self.session.key, self.session.start, self.number, self.opened_at

    @property
    def sizes(self):
        return len(self.rows), len(loads.group_by_content(self.rows))


def compute_event_time_panes(events):
    """Return the panes of all sessions under an event-time trigger."""
    return [
        Pane(session, pane_number, rows[0].event_time, rows)
        for session in loads.sessionize(events)
        for pane_number, rows in enumerate(
            loads.split_into_windows(session, FIRING_DELAY), 1
        )
    ]


def find_late_events(events):
    """Return events whose single-event session would be closed by the watermark as of the previous millisecond."""
    late_events, max_event_time = [], datetime.min
    arrivals_by_ms = loads.groups(
        events, lambda m: (m.arrived_at - datetime.min) // timedelta(milliseconds=1)
    )
    for _, arrivals in sorted(arrivals_by_ms):
        late_events += [
            m
            for m in arrivals
            if m.event_time + SESSION_GAP + WATERMARK_DELAY <= max_event_time
        ]
        max_event_time = max(
            max_event_time, *(min(m.event_time, m.arrived_at) for m in arrivals)
        )
    return late_events


def compute_processing_time_panes(batches):
    """Return (key, pane number, open time, seq, occurrence count) for each event emitted by a processing-time trigger.

    Sessions close only between batches, so the result depends on micro-batch boundaries.
    """
    late_events = set(find_late_events([m for batch in batches for m in batch]))
    seen, finalized, pane_by_event, emitted = [], set(), {}, []
    for batch in [*batches, None]:
        seen += batch or []
        now = max(m.arrived_at for m in seen)
        max_event_time = max(min(m.event_time, m.arrived_at) for m in seen)
        for session in loads.sessionize(set(seen) - late_events - finalized):
            is_closed = batch is None or session.end + WATERMARK_DELAY <= max_event_time
            pending = sorted(
                set(session) - set(pane_by_event), key=lambda m: m.arrived_at
            )
            n_fired = max(pane_by_event.get(m, 0) for m in session)
            for pane_number, rows in enumerate(
                loads.split_into_windows(pending, FIRING_DELAY, lambda m: m.arrived_at),
                n_fired + 1,
            ):
                if is_closed or rows[0].arrived_at + FIRING_DELAY <= now:
                    pane_by_event |= dict.fromkeys(rows, pane_number)
                    for group in loads.group_by_content(loads.sort_by_event_time(rows)):
                        emitted.append(
                            (
                                session.key,
                                pane_number,
                                rows[0].arrived_at,
                                group[0].seq,
                                len(group),
                            )
                        )
            if is_closed:
                finalized.update(session)
    return emitted

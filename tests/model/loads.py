"""Reference model for multi-message operations: sessionization, windowing and end-to-end loads."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from tests.model import schemas, values
from tests.model.values import FALLBACK_TABLE

SESSION_GAP = timedelta(minutes=10)
FIRING_DELAY = timedelta(minutes=12)
WRITTEN_OUTCOMES = ("stored", "reinserted")


@dataclass(eq=False)
class Message:
    """An input message and its source ``row``. ``outcome``, ``kept_id`` and ``added`` are set by ``ingest``."""

    seq: object
    event: dict | None
    event_time: datetime
    arrived_at: datetime
    table: str | None
    row: object = None
    outcome: str | None = None
    kept_id: object = None
    added: list | None = None

    @cached_property
    def content(self):
        return values.by_value(self.event)

    @cached_property
    def fields(self):
        return schemas.infer_schema(self.event)[0]

    @property
    def key(self):
        return values.dedup_key(self.event)


def make_routed_message(seq, payload, event_time, arrived_at, row=None):
    event = values.normalize_payload(payload)
    return Message(
        seq,
        event,
        event_time,
        arrived_at,
        None if event is None else values.get_destination_table(event),
        row,
    )


def groups(items, key):
    grouped = defaultdict(list)
    for item in items:
        grouped[key(item)].append(item)
    return grouped.items()


def filter_events(messages):
    return [m for m in messages if m.event is not None]


def filter_typed_events(messages):
    return [m for m in filter_events(messages) if m.table != FALLBACK_TABLE]


def filter_storable_events(messages):
    return [m for m in filter_events(messages) if m.fields is not None]


def sort_by_event_time(messages):
    return sorted(messages, key=lambda m: (m.event_time, m.seq))


def group_by_content(messages):
    return [group for _, group in groups(messages, lambda m: m.content)]


class Session(list):
    """The messages in one session window, ordered by event time."""

    @property
    def key(self):
        return self[0].key

    @property
    def start(self):
        return self[0].event_time

    @property
    def end(self):
        return self[-1].event_time + SESSION_GAP


def sessionize(messages, gap=SESSION_GAP):
    sessions_by_key = defaultdict(list)
    for m in sort_by_event_time(messages):
        sessions = sessions_by_key[m.key]
        if not sessions or m.event_time - sessions[-1][-1].event_time >= gap:
            sessions.append(Session())
        sessions[-1].append(m)
    return [session for sessions in sessions_by_key.values() for session in sessions]


def split_into_windows(messages, duration, get_time=lambda m: m.event_time):
    """Split time-ordered messages into windows, each ending ``duration`` after its first message (exclusive)."""
    windows = []
    for m in messages:
        if not windows or get_time(m) - get_time(windows[-1][0]) >= duration:
            windows.append([])
        windows[-1].append(m)
    return windows


def ingest(messages, declared_fields, scope=("reinserted",)):
    """Process messages in input order, set each outcome in place and return the evolved catalog."""
    initial_catalog = schemas.Catalog(declared_fields)
    catalog = schemas.Catalog(declared_fields)
    for m in messages:
        m.kept_id = m.added = None
        if m.event is None:
            m.outcome = "rejected"
        elif m.table == FALLBACK_TABLE:
            m.outcome = "untyped"
        else:
            m.added = catalog.grow(m.table, m.event, m.seq)
            is_accepted = initial_catalog.check(m.table, m.event)[0] == "accepted"
            m.outcome = (
                "stored"
                if is_accepted
                else "clash" if m.added is None else "reinserted"
            )
    for session in sessionize([m for m in messages if m.outcome in scope]):
        for first, *duplicates in group_by_content(session):
            for duplicate in duplicates:
                duplicate.outcome, duplicate.kept_id = "duplicate", first.seq
    return catalog


def get_stored_rows(messages, catalog):
    """Return the destination table and schema-coerced row for each written message."""
    return [
        (
            m.table,
            schemas.coerce_to_schema(
                m.event
                | {"ProcessingTime": values.format_local_timestamp(m.arrived_at)},
                catalog.tables[m.table],
            ),
        )
        for m in messages
        if m.outcome in WRITTEN_OUTCOMES
    ]


def build_fallback_row(m, use_placeholders):
    def get_field(name):
        text = values.text_of(m.event.get(name))
        return f"Without{name}" if use_placeholders and text is None else text

    envelope = get_field("Id"), get_field("Source"), get_field("Type")
    return (
        *envelope,
        m.content,
        get_field("CreatedAt"),
        values.format_local_timestamp(m.arrived_at),
        len(values.get_leaf_values(m.event)),
    )

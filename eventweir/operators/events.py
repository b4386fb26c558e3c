"""Parse messages into normalized events, extract their envelopes and route them to tables.

Column contract between sources and operators:

``seq``          any orderable value, unique per message, that defines the message order
``payload``      the raw message text
``event_time``   the broker timestamp, UTC
``arrived_at``   when the job received the message, UTC; determines the processing time and the ingestion date
``event_json``   the event as compact JSON with sorted keys, without a top-level ProcessingTime
``outline``      the paths and JSON types of its values; events with equal outlines have equal schemas
``envelope``     selected top-level fields, each a struct of ``kind`` and ``text``, null where missing
``table_name``   the destination table
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    inline_outer,
    isnotnull,
    lit,
    when,
)

from eventweir.functions import names, trees
from eventweir.functions.columns import evaluate_once
from eventweir.functions.json_text import content_digest
from eventweir.functions.shapes import PROCESSING_TIME_FIELD
from eventweir.functions.trees import (
    NORMALIZED_NAMES,
    CONTAINERS,
    Tree,
    describe_value,
    has_values,
    nodes,
    prune,
)
from eventweir.operators.parsing import extract_message_rows
from eventweir.operators.partitioning import repartition_if_small

# The top-level fields used to route an event to its table, and those required to load it.
ROUTING_FIELDS = ("Source", "Type")
ENVELOPE_FIELDS = ("Id", *ROUTING_FIELDS)
# The session key shared by all events without an Id.
NO_ID = "NoId"

_MEMBER_SCHEMA = "struct<kind: string, text: string>"


class DerivedColumn(NamedTuple):
    """A column computed from each event's parsed JSON tree."""

    sql_type: str
    compute: Callable[[Tree], Any]


def _list_leaves(event: Tree, positions: bool = True) -> list[tuple[str, str, str]]:
    return [
        (path, *describe_value(value))
        for path, _, value in nodes(event, positions)
        if type(value) not in CONTAINERS
    ]


def _list_array_lengths(event: Tree) -> list[tuple[str, list[int]]]:
    lengths = defaultdict(list)
    for path, _, value in nodes(event, positions=False):
        if type(value) is list:
            lengths[path].append(len(value))
    return list(lengths.items())


# Derived columns available for each event. Only the requested ones are computed.
DERIVED_COLUMNS = {
    "event_json": DerivedColumn("string", trees.dump),
    "outline": DerivedColumn("string", trees.outline),
    "depth": DerivedColumn("int", trees.depth),
    "n_leaves": DerivedColumn("bigint", trees.n_leaves),
    "field_names": DerivedColumn("array<string>", sorted),
    "leaves": DerivedColumn(
        "array<struct<leaf_path: string, kind: string, text: string>>", _list_leaves
    ),
    "values": DerivedColumn(
        "array<struct<field_path: string, kind: string, text: string>>",
        partial(_list_leaves, positions=False),
    ),
    "arrays": DerivedColumn(
        "array<struct<field_path: string, lengths: array<int>>>", _list_array_lengths
    ),
}


def parse_events(
    messages: DataFrame,
    *derived_columns: str,
    envelope: Sequence[str] = ENVELOPE_FIELDS,
    normalize: bool = True,
    keep_rejected: bool = False,
    kind_only: Sequence[str] = (),
) -> DataFrame:
    """Replace each message's ``payload`` with its event's ``envelope`` and the requested ``DERIVED_COLUMNS``.

    An event is the JSON object with nulls and empty containers removed. ``normalize`` sanitizes its keys and converts
    its datetimes to local time; disable it for rows that are already normalized. The job sets its own processing
    time, so a top-level ProcessingTime is moved out of the event into ``old_stamp``.

    Messages that are not JSON objects are dropped. With ``keep_rejected`` they are retained with ``is_event`` false,
    and are the only rows that keep their ``payload``. Objects and arrays in the ``kind_only`` fields are not
    normalized, and their ``text`` is not meaningful.
    """
    compute_fns = [DERIVED_COLUMNS[name].compute for name in derived_columns]
    selected_fields = {*envelope, PROCESSING_TIME_FIELD}

    def extract_event_row(tree: Tree) -> list[tuple]:
        if normalize and not compute_fns:
            tree = {
                key: (
                    _placeholder(value) if NORMALIZED_NAMES[key] in kind_only else value
                )
                for key, value in tree.items()
                if NORMALIZED_NAMES[key] in selected_fields
            }
        event = prune(tree, normalize) or {}
        old_timestamp = (
            describe_value(event.pop(PROCESSING_TIME_FIELD))
            if PROCESSING_TIME_FIELD in event
            else None
        )
        envelope_values = tuple(
            [
                describe_value(event[name]) if name in event else None
                for name in envelope
            ]
        )
        return [
            (
                old_timestamp,
                envelope_values,
                *[compute(event) for compute in compute_fns],
            )
        ]

    envelope_ddl = ", ".join(f"{name}: {_MEMBER_SCHEMA}" for name in envelope)
    derived_ddl = [
        f"{name} {DERIVED_COLUMNS[name].sql_type}" for name in derived_columns
    ]
    schema = ", ".join(
        [
            f"old_stamp {_MEMBER_SCHEMA}",
            f"envelope struct<{envelope_ddl}>",
            *derived_ddl,
        ]
    )
    parsed = extract_message_rows("payload", extract_event_row, schema)
    if not keep_rejected:
        return (
            repartition_if_small(messages).select("*", inline(parsed)).drop("payload")
        )
    is_event = isnotnull("envelope")
    events = repartition_if_small(messages).select("*", inline_outer(parsed))
    return events.withColumns(
        {"is_event": is_event, "payload": when(~is_event, col("payload"))}
    )


def _placeholder(value: Any) -> Any:
    """Return a minimal value with the same JSON type and pruning behavior."""
    if type(value) not in CONTAINERS:
        return value
    return (
        None
        if not has_values(value)
        else [True] if type(value) is list else {"_": True}
    )


def route(events: DataFrame, fallback_table: str = names.FALLBACK_TABLE) -> DataFrame:
    """Add ``table_name`` and ``is_untyped``; both are null for messages that are not events."""
    table = names.table_name(
        names.sanitize_table_name_part("envelope.Source.text"),
        col("type_part"),
        fallback_table,
    )
    return (
        events.withColumn(
            "type_part", names.sanitize_table_name_part("envelope.Type.text")
        )
        .withColumn("table_name", evaluate_once(when(isnotnull("envelope"), table)))
        .withColumn("is_untyped", col("table_name") == fallback_table)
        .drop("type_part")
    )


def typed_events(
    messages: DataFrame, *derived_columns: str, envelope: Sequence[str] = ROUTING_FIELDS
) -> DataFrame:
    """Parse, normalize and route events, dropping the untyped ones that would go to the fallback table."""
    return route(parse_events(messages, *derived_columns, envelope=envelope)).filter(
        "NOT is_untyped"
    )


def with_dedup_keys(events: DataFrame) -> DataFrame:
    """Add the deduplication keys: ``dedup_key`` (the Id as text) and ``digest`` (the content hash)."""
    dedup_key = coalesce("envelope.Id.text", lit(NO_ID))
    return events.withColumns(
        {"dedup_key": dedup_key, "digest": content_digest(col("event_json"))}
    )


def scalar_text(field_name: str) -> Column:
    """Return the text of an envelope field, or null for arrays and objects."""
    is_container = col(f"envelope.{field_name}.kind").isin("array", "object")
    return when(~is_container, col(f"envelope.{field_name}.text"))

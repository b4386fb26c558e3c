"""Ingest a bounded set of messages: a backfill or one streaming micro-batch.

Messages are parsed once and staged in scratch space, grouped by table. Schema evolution then runs on the distinct
shapes, and deduplication on keys and timestamps. Each table's write reads its own events, minus the excluded ones.

Every message gets one outcome, recorded in the dataset's ledger:

``rejected``    not a JSON object; the raw payload is quarantined
``untyped``     no usable event type; written to the fallback table
``stored``      written to its table without a schema change
``clash``       schema conflict that adding columns cannot resolve; written to the fallback table with markers
``duplicate``   duplicate of an event in the same session, whose ``seq`` is in ``kept_id``
``reinserted``  written after its table was created or had columns added
``diverted``    could not be written to its table; written to the fallback table
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from eventweir.functions.shapes import PROCESSING_TIME_FIELD
from eventweir.operators.conformance import join_shape_columns, with_shape_id
from eventweir.operators.events import parse_events, route, with_dedup_keys
from eventweir.operators.evolution import SchemaEvolution, first_seen_shapes
from eventweir.operators.fallback import fallback_definition
from eventweir.operators.sessions import SESSION_GAP, mark_duplicates
from eventweir.plans.delivery import (
    PART_SEPARATOR,
    EventDispatcher,
    TypedWriter,
    input_checksum,
    quarantine_invalid_messages,
)
from eventweir.plans.schema_changes import evolve_catalog
from eventweir.runtime import run_in_parallel, observe
from eventweir.warehouse.append_log import AppendLog
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.fanout import Fanout
from eventweir.warehouse.retry import DEFAULT_RETRY, RetryPolicy
from eventweir.warehouse.scratch import ScratchSpace

log = logging.getLogger(__name__)

OUTCOMES = (
    "rejected",
    "untyped",
    "stored",
    "clash",
    "duplicate",
    "reinserted",
    "diverted",
)

# The events that each scope deduplicates, identified by their outcome before deduplication.
DEDUP_SCOPES = {"none": (), "refused": ("reinserted",), "all": ("stored", "reinserted")}

# SQL predicates on ledger rows.
IN_EVENT_TABLE = "outcome IN ('stored', 'reinserted')"
IN_FALLBACK = "outcome IN ('untyped', 'clash', 'diverted')"

# Maximum number of excluded events per load to broadcast when writing tables.
MAX_BROADCAST_ROWS = 1 << 20

_OUTCOME_BEFORE_DEDUP = """
    CASE WHEN NOT is_event THEN 'rejected'
         WHEN is_untyped THEN 'untyped'
         WHEN verdict = 'accepted' THEN 'stored'
         WHEN clashes THEN 'clash'
         ELSE 'reinserted' END"""


@dataclass(frozen=True)
class LoadSettings:
    """Configures deduplication, write retries and the event table writer."""

    session_gap: timedelta = SESSION_GAP
    dedup_scope: str = "refused"
    retry: RetryPolicy = DEFAULT_RETRY
    writer: Callable[[bool], TypedWriter] = TypedWriter

    def __post_init__(self) -> None:
        if self.dedup_scope not in DEDUP_SCOPES:
            raise ValueError(
                f"dedup_scope must be one of {list(DEDUP_SCOPES)}, not {self.dedup_scope!r}"
            )
        if self.session_gap <= timedelta(0):
            raise ValueError("session_gap must be positive")


DEFAULT_SETTINGS = LoadSettings()


def migrate(dataset: Dataset) -> None:
    """Create the fallback table or update its definition. The table must exist before any load runs."""
    dataset.migrate(fallback_definition(dataset.fallback_table))
    dataset.publish()


def parse_and_route_messages(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse and route messages for ``load_events``, keeping invalid ones. Also supports streaming DataFrames."""
    return route(
        parse_events(messages, "event_json", "outline", keep_rejected=True),
        dataset.fallback_table,
    )


def load_messages(
    messages: DataFrame,
    dataset: Dataset,
    load_id: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest messages with ``seq``, ``payload``, ``event_time`` and ``arrived_at``; other columns go to the ledger."""
    return load_events(
        parse_and_route_messages(messages, dataset), dataset, load_id, settings
    )


def load_events(
    events: DataFrame,
    dataset: Dataset,
    load_id: str,
    settings: LoadSettings = DEFAULT_SETTINGS,
    history: DataFrame | None = None,
    localized: bool = True,
    check_input: bool = True,
) -> DataFrame:
    """Ingest parsed and routed events, and return this load's ledger rows.

    An interrupted load can be rerun with the same id: it makes the same decisions and skips completed writes.
    The ledger is written last and marks the load as complete. Reusing an id with different events raises
    ``InputChangedError``. Streams can disable ``check_input`` because Spark replays their batches exactly.

    ``history`` holds ledger rows from previous loads whose sessions may still be open. Set ``localized`` to
    False if the events' datetimes have not been normalized.
    """
    ledger = dataset.ledger
    if ledger.has(load_id):
        if check_input:
            dataset.claim(load_id, events.agg(input_checksum()).first()[0])
        log.info("load %s was completed before; nothing to do", load_id)
        return ledger.read_loads(load_id)
    dataset.require_migrated(dataset.fallback_table)

    with ScratchSpace(dataset.spark) as scratch:
        keyed = with_shape_id(with_dedup_keys(events)).drop("envelope", "old_stamp")
        routed = keyed.withColumn(
            "destination", when(col("is_event"), col("table_name"))
        )
        parsed = Fanout(
            routed,
            scratch,
            n_rejected=count_if(~col("is_event")),
            checksum=input_checksum(),
        )
        if check_input:
            dataset.claim(load_id, parsed.measured["checksum"])

        events = parsed.rows().drop("destination")
        shapes = first_seen_shapes(events.filter("NOT is_untyped"))
        jobs = [lambda: evolve_catalog(dataset.catalog, shapes, load_id, scratch)]
        if parsed.measured["n_rejected"]:
            jobs.append(lambda: quarantine_invalid_messages(events, dataset, load_id))
        evolution, *_ = run_in_parallel(dataset.spark, jobs)

        keys = events.drop("payload", "event_json").withColumn("shape", col("shape_id"))
        outcomes = _with_outcomes(keys, evolution, settings, history, scratch).drop(
            "is_event", "is_untyped"
        )
        dispatcher = EventDispatcher(
            dataset, load_id, settings.retry, settings.writer(localized), scratch
        )
        outcomes = _write_events(
            parsed, outcomes, dataset.fallback_table, dispatcher, scratch
        )
        _write_ledger(dispatcher.with_diversions(outcomes), ledger, load_id)
    return ledger.read_loads(load_id)


def _write_events(
    parsed: Fanout,
    outcomes: DataFrame,
    fallback: str,
    dispatcher: EventDispatcher,
    scratch: ScratchSpace,
) -> DataFrame:
    """Write the parsed events according to their outcomes, and return the materialized outcomes."""
    outcomes, table_names = scratch.keep_measured(
        outcomes,
        receiving=collect_set(when(expr(IN_EVENT_TABLE), col("table_name"))),
        refusing=collect_set(when(expr(IN_FALLBACK), col("table_name"))),
    )
    excluded_keys = outcomes.filter("outcome IN ('clash', 'duplicate')")
    excluded_keys = excluded_keys.selectExpr(
        "table_name AS destination", "seq", "shape AS shape_id", "outcome"
    )
    excluded = Fanout(excluded_keys, scratch, n_rows=count("*"))
    tables_with_exclusions = set(excluded.destinations)
    can_broadcast = excluded.measured["n_rows"] <= MAX_BROADCAST_ROWS

    def get_events(*names: str) -> DataFrame:
        if fallback in names:
            conflicting_shapes = (
                excluded.rows()
                .filter("outcome = 'clash'")
                .select("shape_id", "outcome")
                .distinct()
            )
            events = parsed.rows(*table_names["refusing"]).join(
                scratch.keep(conflicting_shapes), "shape_id", "left"
            )
            return events.filter("is_untyped OR outcome = 'clash'")
        events = parsed.rows(*names)
        tables_to_filter = tables_with_exclusions.intersection(names)
        return (
            exclude_events(events, excluded.rows(*tables_to_filter), can_broadcast)
            if tables_to_filter
            else events
        )

    names = [fallback] if table_names["refusing"] else []
    dispatcher.run(
        names + sorted(table_names["receiving"]), get_events, marked=~col("is_untyped")
    )
    return outcomes.drop("shape")


def exclude_events(
    events: DataFrame, excluded: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Anti-join events against ``excluded`` on ``seq``.

    If ``excluded`` is too large to broadcast, only events in the affected shape buckets are shuffled.
    """
    if can_broadcast:
        return events.join(broadcast(excluded), "seq", "left_anti")
    buckets = broadcast(excluded.select(_shape_bucket().alias("bucket")).distinct())
    matches_bucket = _shape_bucket() == buckets["bucket"]
    filtered = events.join(buckets, matches_bucket, "left_semi").join(
        excluded, "seq", "left_anti"
    )
    return events.join(buckets, matches_bucket, "left_anti").unionByName(filtered)


def _shape_bucket() -> Column:
    """Hash ``shape_id`` into a bucket, bounding the broadcast size regardless of the number of shapes."""
    return pmod(xxhash64("shape_id"), MAX_BROADCAST_ROWS)


def _write_ledger(outcomes: DataFrame, ledger: AppendLog, load_id: str) -> None:
    """Write every message's outcome, without its content, and log the totals."""
    entries = outcomes.withColumn(
        "outcome", expr("if(is_diverted, 'diverted', outcome)")
    ).drop("is_diverted")
    entries, totals = observe(
        entries,
        **{outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES},
    )
    if ledger.append(entries, load_id):
        log.info("load %s is complete: %s", load_id, totals.get)


def _with_outcomes(
    events: DataFrame,
    evolution: SchemaEvolution,
    settings: LoadSettings,
    history: DataFrame | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add each event's ``outcome`` and, for a duplicate, ``kept_id``."""
    classified = join_shape_columns(events, evolution.shapes, "verdict", "clashes")
    classified = classified.withColumn("outcome", expr(_OUTCOME_BEFORE_DEDUP)).drop(
        "verdict", "clashes"
    )
    # Without schema changes, every event is stored or goes to the fallback table, so the "refused" scope is empty.
    if settings.dedup_scope == "none" or (
        settings.dedup_scope == "refused" and not evolution.has_grown
    ):
        return classified.withColumn(
            "kept_id", lit(None).cast(events.schema["seq"].dataType)
        )

    in_scope = col("outcome").isin(*DEDUP_SCOPES[settings.dedup_scope])
    marked = mark_duplicates(
        classified, settings.session_gap, scratch, history, among=in_scope
    )
    return marked.withColumn(
        "outcome", expr("if(kept_id IS NULL, outcome, 'duplicate')")
    )


def _with_destination(outcomes: DataFrame, dataset: Dataset) -> DataFrame:
    """Derive ``destination`` from ``outcome``. It is null for rejected messages and duplicates."""
    event_table = when(expr(IN_EVENT_TABLE), col("table_name"))
    return outcomes.withColumn(
        "destination", event_table.when(expr(IN_FALLBACK), dataset.fallback_table)
    )


def verify_load(dataset: Dataset, load_id: str) -> None:
    """Reconcile a load's row count in each table against the ledger, and raise on any mismatch."""
    expected = _with_destination(dataset.ledger.read_loads(load_id), dataset).filter(
        "destination IS NOT NULL"
    )
    stored = dataset.scan(dataset.tables().values(), PROCESSING_TIME_FIELD)
    actual = stored.filter(
        (col("load_id") == load_id)
        | col("load_id").startswith(load_id + PART_SEPARATOR)
    )
    totals = (
        expected.selectExpr("destination", "1 AS given", "0 AS found")
        .union(actual.selectExpr("table_name", "0", "1"))
        .groupBy("destination")
        .agg(F.sum("given").alias("given"), F.sum("found").alias("found"))
    )
    if mismatches := totals.filter("given != found").head(10):
        raise RuntimeError(
            f"tables and ledger disagree about load {load_id}: {[row.asDict() for row in mismatches]}"
        )

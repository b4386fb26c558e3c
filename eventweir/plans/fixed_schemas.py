"""Loads without schema evolution: no tables are created and no columns are added."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from eventweir.functions import dates
from eventweir.operators.conformance import with_shape_id, with_verdicts
from eventweir.operators.events import parse_events, route, scalar_text, with_dedup_keys
from eventweir.operators.fallback import FALLBACK_COLUMNS
from eventweir.plans.delivery import (
    EventDispatcher,
    TypedWriter,
    input_checksum,
    quarantine_invalid_messages,
)
from eventweir.plans.ingestion import parse_and_route_messages
from eventweir.runtime import run_in_parallel
from eventweir.sources.refused import as_failed_inserts
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.fanout import Fanout
from eventweir.warehouse.retry import DEFAULT_RETRY, RetryPolicy
from eventweir.warehouse.scratch import ScratchSpace
from eventweir.warehouse.tables import INGEST_DAY

_FIRST_WRITE_VERDICT = "CASE WHEN NOT is_event THEN 'rejected' WHEN is_untyped THEN 'untyped' ELSE verdict END"
_REPLAY_OUTCOME = """
    CASE WHEN NOT is_event THEN 'unreadable'
         WHEN is_untyped THEN 'untyped'
         WHEN verdict = 'accepted' THEN 'restored'
         ELSE verdict END"""


def _validate_events(
    events: DataFrame, dataset: Dataset, load_id: str, scratch: ScratchSpace
) -> DataFrame:
    """Materialize parsed events and add their schema validation ``verdict``. Fails if the load's input has changed."""
    dataset.require_migrated(dataset.fallback_table)
    staged, metrics = scratch.keep_measured(
        with_shape_id(events).drop("envelope", "old_stamp"), checksum=input_checksum()
    )
    dataset.claim(load_id, metrics["checksum"])
    event_tables = dataset.catalog.pin(load_id).filter(
        col("table_name") != dataset.fallback_table
    )
    return with_verdicts(staged, event_tables, scratch).drop("n_new", "n_misfit")


def _write_events(
    events: DataFrame,
    dataset: Dataset,
    load_id: str,
    retry: RetryPolicy,
    scratch: ScratchSpace,
    localized: bool = False,
) -> DataFrame:
    """Write events to their ``destination``, and return them with ``is_diverted``."""
    fanout = Fanout(events.drop("payload"), scratch)
    dispatcher = EventDispatcher(
        dataset, load_id, retry, TypedWriter(localized), scratch
    )
    dispatcher.run(fanout.destinations, fanout.rows)
    return dispatcher.with_diversions(fanout.rows())


def first_write(
    messages: DataFrame,
    dataset: Dataset,
    load_id: str,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Write messages that match their table's schema, and send failed inserts to the ``retry`` side output.

    Failed inserts use the input format of ``plans.recovery``. Returns ``n_messages`` per ``table_name`` and
    ``verdict``; messages that are not events count as ``rejected`` under an empty table name.
    """
    summary = dataset.side_output("first_write_counts")
    with ScratchSpace(dataset.spark) as scratch:
        events = _validate_events(
            parse_and_route_messages(messages, dataset), dataset, load_id, scratch
        )
        events = events.withColumn("verdict", expr(_FIRST_WRITE_VERDICT))
        writable = events.filter("verdict IN ('accepted', 'untyped')").withColumn(
            "destination", col("table_name")
        )
        failed_inserts = as_failed_inserts(
            events.filter("verdict NOT IN ('accepted', 'untyped', 'rejected')")
        )
        counts = (
            events.fillna({"table_name": ""}).groupBy("table_name", "verdict").count()
        )
        writes = [
            lambda: _write_events(
                writable, dataset, load_id, retry, scratch, localized=True
            ),
            lambda: dataset.side_output("retry").append(
                failed_inserts.hint("rebalance"), load_id
            ),
            lambda: quarantine_invalid_messages(
                events.drop("verdict"), dataset, load_id
            ),
            lambda: summary.append(
                counts.withColumnRenamed("count", "n_messages"), load_id
            ),
        ]
        run_in_parallel(dataset.spark, writes)
    return summary.read_loads(load_id)


def reinsert_refused_rows(
    failed_inserts: DataFrame,
    dataset: Dataset,
    load_id: str,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Retry failed inserts once. Rows that fail again go to the fallback table, with nulls for missing fields.

    Returns ``seq``, ``table_name``, ``verdict``, ``written_to``, ``event_id`` and the new ``processing_time``
    for every parseable row.
    """
    reinsertions = dataset.side_output("reinsertions")
    fallback = lit(dataset.fallback_table)
    parsed = parse_events(
        failed_inserts, "event_json", "outline", normalize=False
    ).withColumn("event_id", scalar_text("Id"))
    with ScratchSpace(dataset.spark) as scratch:
        events = _validate_events(parsed, dataset, load_id, scratch)
        destination = when(col("verdict") == "accepted", col("table_name")).otherwise(
            fallback
        )
        report = _write_events(
            events.withColumn("destination", destination),
            dataset,
            load_id,
            retry,
            scratch,
        ).select(
            "seq",
            "table_name",
            "verdict",
            when(col("is_diverted"), fallback)
            .otherwise(col("destination"))
            .alias("written_to"),
            "event_id",
            dates.processing_time("arrived_at").alias("processing_time"),
        )
        reinsertions.append(report, load_id)
    return reinsertions.read_loads(load_id)


def replay_fallback(
    rows: DataFrame, dataset: Dataset, load_id: str, retry: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Restore fallback rows that now match their table's schema, deduplicated by payload.

    ``rows`` come from a previous fallback table and include ``ingest_day``. Rows that still don't match are copied
    unchanged to this dataset's fallback table. Returns ``n_rows`` and ``n_payloads`` (distinct payloads) per
    ``table_name`` and ``outcome``.
    """
    summary = dataset.side_output("replay_counts")
    fallback = dataset.table(dataset.fallback_table)
    messages = rows.withColumn("payload", col("MessagePayload"))
    parsed = parse_events(
        messages, "event_json", "outline", normalize=False, keep_rejected=True
    ).drop("payload")
    with ScratchSpace(dataset.spark) as scratch:
        events = _validate_events(
            with_dedup_keys(route(parsed, fallback.name)), dataset, load_id, scratch
        )
        events = events.withColumn("outcome", expr(_REPLAY_OUTCOME)).fillna(
            {"table_name": fallback.name}
        )
        restored = (
            events.filter("outcome = 'restored'")
            .groupBy("table_name", "digest")
            .agg(F.min("event_json").alias("event_json"))
            .selectExpr("table_name AS destination", "digest AS seq", "event_json")
            .withColumn("arrived_at", dates.now())
        )
        remaining = events.filter("outcome != 'restored'").select(
            *FALLBACK_COLUMNS, INGEST_DAY
        )
        counts = events.groupBy("table_name", "outcome").agg(
            count("*").alias("n_rows"), count_distinct("digest").alias("n_payloads")
        )
        writes = [
            lambda: _write_events(restored, dataset, load_id, retry, scratch),
            lambda: fallback.append(remaining.hint("rebalance", INGEST_DAY), load_id),
            lambda: summary.append(counts, load_id),
        ]
        run_in_parallel(dataset.spark, writes)
    return summary.read_loads(load_id)

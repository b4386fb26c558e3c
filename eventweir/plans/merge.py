"""Merge a replayed log into a table that already has rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, to_date

from eventweir.functions.names import may_route_to
from eventweir.operators.conformance import join_shape_columns, with_shape_id
from eventweir.operators.evolution import first_seen_shapes
from eventweir.operators.typed_rows import TypedRowParser
from eventweir.plans.ingestion import parse_and_route_messages
from eventweir.plans.schema_changes import evolve_catalog
from eventweir.runtime import run_in_parallel
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.scratch import ScratchSpace

_ACTION = """
    CASE WHEN clashes THEN 'clash'
         WHEN event_id IS NULL THEN 'no_id'
         WHEN is_stored THEN 'already_stored'
         WHEN seq > first_seq THEN 'repeated'
         ELSE 'inserted' END AS action"""


def filter_events_for_table(
    messages: DataFrame, dataset: Dataset, table_name: str
) -> DataFrame:
    """Return the events routed to one event table. Most other messages are filtered out before parsing."""
    candidates = messages.filter(may_route_to(col("payload"), table_name))
    return parse_and_route_messages(candidates, dataset).filter(
        col("table_name") == table_name
    )


def merge_by_id(
    messages: DataFrame, dataset: Dataset, table_name: str, load_id: str
) -> DataFrame:
    """Insert events whose Id is not yet in the table, evolving its schema as needed. Existing rows never change.

    Returns ``seq``, ``event_id`` and ``action`` for every event without a schema conflict. The action is ``no_id``,
    ``already_stored``, ``repeated`` (an earlier event has the same Id) or ``inserted``. Events with no Id or with a
    schema conflict go to the ``set_aside`` side output. Merging the same log again inserts nothing.
    """
    merges = dataset.side_output("merges")
    if merges.has(load_id):
        return merges.read_loads(load_id)
    with ScratchSpace(dataset.spark) as scratch:
        parsed = filter_events_for_table(messages, dataset, table_name).withColumn(
            "event_id", col("envelope.Id.text")
        )
        events = scratch.keep(with_shape_id(parsed).drop("envelope", "old_stamp"))
        evolution = evolve_catalog(
            dataset.catalog, first_seen_shapes(events), load_id, scratch
        )
        table = dataset.table_or_empty(table_name)

        events = join_shape_columns(events, evolution.shapes, "clashes")
        existing = dataset.scan([table], "Id").filter(col("load_id") != load_id)
        matched_ids = scratch.keep(
            _find_existing_or_duplicate_ids(
                events.filter("NOT clashes"), existing.selectExpr("value AS event_id")
            )
        )
        classified = events.join(matched_ids, "event_id", "left")
        classified = scratch.keep(
            classified.selectExpr(
                "seq", "event_id", "event_json", "arrived_at", _ACTION
            )
        )

        inserts = classified.filter("action = 'inserted'").withColumn(
            "day", to_date("arrived_at")
        )
        unmergeable = classified.filter("action IN ('no_id', 'clash')")
        writes = [
            lambda: dataset.side_output("set_aside").append(
                unmergeable.hint("rebalance"), load_id
            )
        ]
        if table.fields:
            typed_rows = TypedRowParser(localized=True).rows(
                inserts.hint("rebalance", "day"), table.fields
            )
            writes.append(lambda: table.append(typed_rows, load_id))
        run_in_parallel(dataset.spark, writes)
        merges.append(
            classified.filter("action != 'clash'").select("seq", "event_id", "action"),
            load_id,
        )
    return merges.read_loads(load_id)


def _find_existing_or_duplicate_ids(
    events: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Return incoming ids that already exist or are duplicated in the input, with ``is_stored`` and ``first_seq``."""
    all_ids = events.select("event_id", "seq").unionByName(
        existing_ids, allowMissingColumns=True
    )
    return (
        all_ids.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.min("seq").alias("first_seq"),
            bool_or(isnull("seq")).alias("is_stored"),
            count("*").alias("n"),
        )
        .filter("first_seq IS NOT NULL AND n > 1")
        .drop("n")
    )

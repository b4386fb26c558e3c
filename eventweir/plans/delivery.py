"""Write rows to their destination tables as the final step of every load."""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from eventweir.functions.columns import checksum, quoted
from eventweir.functions.json_text import rejection_reason
from eventweir.operators.fallback import with_fallback_columns
from eventweir.operators.typed_rows import TypedRowParser
from eventweir.runtime import run_in_parallel
from eventweir.warehouse.dataset import Dataset, TableNotFoundError
from eventweir.warehouse.fanout import get_destination_key
from eventweir.warehouse.retry import RetryPolicy, java_causes
from eventweir.warehouse.scratch import ScratchSpace
from eventweir.warehouse.tables import INGEST_DAY, OWNER_COLUMN, Table, append_together

log = logging.getLogger(__name__)

# Writes after a load's first attempt use an id made of the load id, this separator and a suffix.
PART_SEPARATOR = ".part."
# Number of table schemas fetched per batch.
TABLES_PER_STEP = 256

# Columns that hold an event's content, and columns derived from it.
_CONTENT_COLUMNS = ("payload", "event_json", "outline", "envelope", "old_stamp")
_DERIVED_COLUMNS = ("is_event", "is_untyped", "dedup_key", "digest", "shape_id")


class TypedWriter:
    """Appends events to their table as typed rows. Set ``localized`` if datetimes are already in local time."""

    def __init__(self, localized: bool = False):
        self._typer = TypedRowParser(localized)

    def append(
        self, table: Table, events: DataFrame, load_id: str, attempt: int
    ) -> DataFrame | None:
        """Write the valid events and return the failed ones with an ``is_transient`` flag, or None if none failed.

        Here an event fails if it cannot be parsed with the table's schema. Override this to write to another sink.
        """
        write_id = load_id if attempt == 1 else f"{load_id}{PART_SEPARATOR}{attempt}"
        try:
            table.append(self._typer.rows(events, table.fields), write_id)
            return None
        except Exception as error:
            if not _is_malformed_record_error(error):
                raise
        is_valid = self._typer.can_read(table.fields)
        # Use a separate id so that a rerun of the load detects the malformed events again.
        table.append(
            self._typer.rows(events.filter(is_valid), table.fields),
            f"{write_id}{PART_SEPARATOR}sound",
        )
        return events.filter(~is_valid).withColumn("is_transient", lit(False))

    def can_share_job(self, table: Table) -> bool:
        """Return whether ``append_together`` can replace ``append``. Always false if ``append`` is overridden."""
        has_default_layout = (
            table.layout.day_columns == [INGEST_DAY]
            and not table.layout.partition_field
        )
        return has_default_layout and type(self).append is TypedWriter.append

    def append_together(
        self, tables: Sequence[Table], events: DataFrame, load_id: str
    ) -> list[str]:
        """Write events by ``destination`` to tables that share a schema, and return the completed table names.

        If any event is malformed, nothing is written and ``append`` must be used to isolate it.
        """
        rows = self._typer.rows(
            events, tables[0].fields, f"destination AS {quoted(OWNER_COLUMN)}"
        )
        try:
            return append_together(tables, rows, load_id)
        except Exception as error:
            if not _is_malformed_record_error(error):
                raise
            return []


def _is_malformed_record_error(error: Exception) -> bool:
    return any(
        "MALFORMED_RECORD_IN_PARSING" in cause.toString()
        for cause in java_causes(error)
    )


class EventDispatcher:
    """Appends a load's events to event tables as typed rows, or to the fallback table as six string columns.

    Events that fail with a transient error are retried. Events that never succeed, and events whose table cannot be
    written at all, are diverted to the fallback table. If that write also fails, the load fails and can be rerun;
    completed writes are then skipped.

    Tables with the same schema share one job. If it fails, each table is written separately to isolate the failure.
    """

    def __init__(
        self,
        dataset: Dataset,
        load_id: str,
        retry: RetryPolicy,
        writer: TypedWriter,
        scratch: ScratchSpace,
    ):
        self._dataset = dataset
        self._load_id = load_id
        self._retry = retry
        self._writer = writer
        self._scratch = scratch
        self._diversions = dataset.side_output("diversions")
        self._diversion_prefix = f"{load_id}{PART_SEPARATOR}diverted."
        self._diversion_ids: list[str] = []

    def run(
        self,
        names: Collection[str],
        get_events: Callable[..., DataFrame],
        marked: Column | bool = False,
    ) -> None:
        """Write each named table's events. ``marked`` selects which events routed to the fallback table get markers.

        ``get_events`` takes either the fallback table's name or one or more event table names.
        """
        fallback = self._dataset.fallback_table

        def write_table(tables: dict[str, Table], name: str) -> None:
            if name == fallback:
                self._fall_back(
                    tables[name],
                    with_fallback_columns(get_events(name), marked),
                    self._load_id,
                )
            else:
                self._serve(tables[name], get_events(name), tables[fallback])

        def write_group(tables: dict[str, Table], group: list[str]) -> set[str]:
            if len(group) == 1:
                write_table(tables, *group)
                return set()
            group_tables = [tables[name] for name in group]
            write = partial(
                self._writer.append_together,
                group_tables,
                get_events(*group),
                self._load_id,
            )
            return set(group).difference(
                RetryPolicy(1).run(write, f"write {len(group)} tables").result or ()
            )

        for batch in batched(names, TABLES_PER_STEP):
            tables = self._dataset.tables({fallback, *batch})
            if missing := {fallback, *batch} - set(tables):
                raise TableNotFoundError(
                    f"tables {sorted(missing)} don't exist; migrate first"
                )
            groups = self._groups([tables[name] for name in batch], tables[fallback])
            pending = run_in_parallel(
                self._dataset.spark,
                [partial(write_group, tables, group) for group in groups],
            )
            run_in_parallel(
                self._dataset.spark,
                [
                    partial(write_table, tables, name)
                    for group in pending
                    for name in group
                ],
            )
            self._diversion_ids = tables[fallback].loads.load_ids(
                self._diversion_prefix
            )
            self._dataset.publish(tables.values())

    def with_diversions(self, df: DataFrame) -> DataFrame:
        """Add ``is_diverted`` to a DataFrame keyed by the ``seq`` of this load's events."""
        if not self._diversion_ids:
            return df.withColumn("is_diverted", lit(False))
        diverted = self._diversions.read_loads(*self._diversion_ids).withColumn(
            "is_diverted", lit(True)
        )
        return df.join(diverted, "seq", "left").fillna({"is_diverted": False})

    def _groups(self, tables: Sequence[Table], fallback: Table) -> list[list[str]]:
        """Group table names by write job. A table that a previous run may have processed gets its own job."""
        has_diverted = bool(fallback.loads.load_ids(self._diversion_prefix))
        groups = defaultdict(list)
        for table in tables:
            is_unprocessed = not has_diverted and not table.loads.has(self._load_id)
            shares_job = (
                is_unprocessed
                and table is not fallback
                and self._writer.can_share_job(table)
            )
            groups[shares_job, repr(table.fields) if shares_job else table.name].append(
                table.name
            )
        return list(groups.values())

    def _serve(self, table: Table, events: DataFrame, fallback: Table) -> None:
        """Write events to a table and divert failures to the fallback table.

        Diversions are recorded in a side output, but only count once the fallback write has committed.
        """
        prefix = self._diversion_prefix + get_destination_key(table.name)
        if fallback.loads.load_ids(prefix) or not (
            failed_seqs := self._store(table, events)
        ):
            return
        diversion_id = f"{prefix}.{uuid4().hex}"
        self._diversions.append(
            reduce(DataFrame.union, failed_seqs).distinct(), diversion_id
        )
        log.error(
            "load %s diverts rows of %s to %s", self._load_id, table.name, fallback.name
        )
        diverted = events.join(
            self._diversions.read_loads(diversion_id), "seq", "left_semi"
        )
        self._fall_back(fallback, with_fallback_columns(diverted), diversion_id)

    def _store(self, table: Table, events: DataFrame) -> list[DataFrame]:
        """Write events, retrying transient failures, and return the ``seq`` of those that were not written."""
        failed_seqs = []
        for attempt in self._retry.attempts():
            write = partial(self._writer.append, table, events, self._load_id, attempt)
            _, error, failed = self._retry.run(write, f"write {table.name}")
            if error:
                break
            if failed is None:
                return failed_seqs
            counts = {
                "n_transient": count_if("is_transient"),
                "n_lasting": count_if(~col("is_transient")),
            }
            failed, metrics = self._scratch.keep_measured(failed, **counts)
            if metrics["n_lasting"]:
                failed_seqs.append(failed.filter("NOT is_transient").select("seq"))
            if not metrics["n_transient"]:
                return failed_seqs
            events = failed.filter("is_transient").drop("is_transient")
        # The final attempt may have committed even though it reported an error.
        if error and attempt == 1 and table.loads.has(self._load_id):
            return failed_seqs
        return [*failed_seqs, events.select("seq")]

    def _fall_back(self, fallback: Table, df: DataFrame, load_id: str) -> None:
        if error := self._retry.run(
            partial(fallback.append, df, load_id), f"write {fallback.name}"
        ).error:
            raise OSError(
                f"load {self._load_id} could not write the fallback table"
            ) from error


def input_checksum() -> Column:
    """Return an aggregate checksum of parsed and routed events, used to detect changed input on a rerun."""
    return checksum("table_name", "event_json")


def quarantine_invalid_messages(
    events: DataFrame, dataset: Dataset, load_id: str
) -> None:
    """Quarantine messages that are not events, with their raw payload, rejection reason and source position."""
    source_columns = [
        name
        for name in events.columns
        if name not in (*_CONTENT_COLUMNS, *_DERIVED_COLUMNS)
    ]
    rejected = events.filter("NOT is_event").select(
        *source_columns, rejection_reason("payload").alias("reason"), "payload"
    )
    dataset.side_output("quarantine").append(rejected.hint("rebalance"), load_id)

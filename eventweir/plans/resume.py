"""Resume consuming a stored Kafka log from a stopped consumer group's committed offsets."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    when,
)

from eventweir.functions import dates
from eventweir.operators.events import ROUTING_FIELDS, parse_events, route
from eventweir.operators.partitioning import repartition_if_small
from eventweir.plans.ingestion import DEFAULT_SETTINGS, LoadSettings, load_messages
from eventweir.sources.kafka import (
    PARTITION_KEY,
    POSITION_COLUMNS,
    get_committed_offsets,
    log_records_to_messages,
)
from eventweir.sources.tables import SCHEMAS
from eventweir.warehouse.append_log import LOAD_ID, AppendLog, load_partition_name
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace


def commit_log(output: Folder) -> AppendLog:
    """Return the log of offset commits written by ``resume``."""
    return AppendLog(output / "commits", SCHEMAS["offset_commits"])


def resume(
    records: DataFrame,
    commits: DataFrame,
    group_id: str,
    output: Folder,
    load_id: str | None = None,
) -> DataFrame:
    """Read each partition from the group's last committed offset, write its events, then commit the new offset.

    Commits from earlier runs on the same ``output`` are included, so later runs read only new records. Returns
    the ``start_offset``, record counts and ``new_offset`` for each partition.
    """

    def write_events(unconsumed: DataFrame, load_id: str) -> DataFrame:
        event_log = AppendLog(output / "events")
        messages = unconsumed.select(
            "record_id", *POSITION_COLUMNS, "create_time", "payload"
        )
        routed = route(
            parse_events(
                messages, "event_json", envelope=ROUTING_FIELDS, keep_rejected=True
            )
        )
        event_log.append(
            routed.drop("envelope", "old_stamp"), load_id, partition_by=["is_event"]
        )
        return event_log.read_loads(load_id)

    return _resume(records, commits, group_id, output, load_id, write_events)


def ingest_unread(
    records: DataFrame,
    commits: DataFrame,
    group_id: str,
    dataset: Dataset,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Like ``resume``, but ingest into the dataset's typed tables as one load and store the commits in the dataset."""

    def load_records(unconsumed: DataFrame, load_id: str) -> DataFrame:
        ledger = load_messages(
            log_records_to_messages(unconsumed), dataset, load_id, settings
        )
        return ledger.withColumn("is_untyped", col("outcome") == "untyped")

    return _resume(records, commits, group_id, dataset.folder, None, load_records)


def _resume(
    records: DataFrame,
    commits: DataFrame,
    group_id: str,
    output: Folder,
    load_id: str | None,
    write_batch: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Write the unconsumed records with ``write_batch``, then commit the new offsets.

    Runs are numbered from the commit log, so an interrupted run is retried up to its original last record id.
    """
    output_commit_log = commit_log(output)
    progress_log = AppendLog(output / "progress")
    load_id = load_id or f"resumed-{len(output_commit_log.load_ids())}"
    max_id_json = (output / "log_ends").remember(
        load_partition_name(load_id),
        json.dumps(records.agg(F.max("record_id")).first()),
    )
    records = records.filter(col("record_id") <= lit(*json.loads(max_id_json)))
    commits = commits.unionByName(
        output_commit_log.read().filter(col(LOAD_ID) != load_id).drop(LOAD_ID)
    )
    with ScratchSpace(output.spark) as scratch:
        start_offsets, unconsumed = _read_unconsumed_records(
            records, scratch.keep(get_committed_offsets(commits, group_id)), scratch
        )
        progress_log.append(
            _progress(start_offsets, write_batch(unconsumed, load_id)), load_id
        )
    output_commit_log.append(
        _build_offset_commits(progress_log.read_loads(load_id), commits, group_id),
        load_id,
    )
    return progress_log.read_loads(load_id)


def _read_unconsumed_records(
    records: DataFrame, offsets: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each partition's ``start_offset`` and the records at or after it.

    A first pass over only ids and offsets finds the first unconsumed record, so the payload scan
    can skip the files and row groups before it.
    """
    is_unconsumed = expr("start_offset IS NULL OR record_offset >= start_offset")
    by_partition = records.join(offsets, PARTITION_KEY, "left").groupBy(
        *PARTITION_KEY, "start_offset"
    )
    start_offsets = by_partition.agg(
        F.min(when(is_unconsumed, col("record_id"))).alias("first_id")
    )
    start_offsets, metrics = scratch.keep_measured(
        start_offsets, first_id=F.min("first_id")
    )
    candidate_records = records.filter(col("record_id") >= lit(metrics["first_id"]))
    return start_offsets.drop("first_id"), repartition_if_small(candidate_records).join(
        offsets, PARTITION_KEY, "left"
    ).filter(is_unconsumed)


def _progress(start_offsets: DataFrame, consumed: DataFrame) -> DataFrame:
    counts = consumed.groupBy(*PARTITION_KEY).agg(
        count("*").alias("n_read"),
        count("table_name").alias("n_events"),
        count_if("is_untyped").alias("n_untyped"),
        (F.max("record_offset") + 1).alias("new_offset"),
    )
    return (
        start_offsets.join(counts, PARTITION_KEY, "left")
        .fillna(0, ["n_read", "n_events", "n_untyped"])
        .withColumn("new_offset", coalesce("new_offset", "start_offset"))
    )


def _build_offset_commits(
    progress: DataFrame, commits: DataFrame, group_id: str
) -> DataFrame:
    """Build offset commits that sort after all existing ones, even if clock skew dated those in the future."""
    max_commit_id, max_committed_at = (
        commits.select(F.max(column)).scalar()
        for column in ("commit_id", "committed_at")
    )
    return progress.filter("n_read > 0").select(
        (coalesce(max_commit_id, lit(0)) + 1 + monotonically_increasing_id()).alias(
            "commit_id"
        ),
        lit(group_id).alias("group_id"),
        *PARTITION_KEY,
        col("new_offset").alias("next_offset"),
        greatest(dates.now(), max_committed_at).alias("committed_at"),
    )

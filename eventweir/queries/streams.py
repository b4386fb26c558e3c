"""Queries that run the streaming jobs over stored tables until all available input is processed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, octet_length, when

from eventweir.operators.events import ENVELOPE_FIELDS, parse_events, typed_events
from eventweir.operators.sessions import SESSION_KEYS
from eventweir.plans.audits import destinations
from eventweir.plans.ingestion import (
    DEFAULT_SETTINGS,
    IN_FALLBACK,
    IN_EVENT_TABLE,
    LoadSettings,
)
from eventweir.queries.inputs import (
    create_declared_dataset,
    read_failed_rows,
    read_kafka_messages,
    kafka_records,
    create_migrated_dataset,
    resolve_output_folder,
)
from eventweir.sources.kafka import POSITION_COLUMNS
from eventweir.sources.pubsub import deliveries_to_messages, drop_redeliveries
from eventweir.sources.replay import ReplaySource
from eventweir.sources.tables import read_table, stream_table
from eventweir.streaming.closed_sessions import SessionDedup
from eventweir.streaming.counters import TableCounters
from eventweir.streaming.first_copies import FirstSeenDedup
from eventweir.streaming.ingestion import IngestionJob
from eventweir.streaming.lateness import LateRecordDetector
from eventweir.streaming.panes import PANE_COLUMNS, EarlyPaneEmitter, PaneSettings
from eventweir.streaming.redeliveries import RedeliveryDedup
from eventweir.streaming.schema_versions import SchemaEvolutionJob
from eventweir.warehouse.append_log import LOAD_ID
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import Folder

HOURLY_REFUSALS_SQL = """
SELECT table_name, date_trunc('hour', failed_at) AS hour_start, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY table_name ORDER BY hour_start))::BIGINT AS running_total
FROM failed_inserts
GROUP BY table_name, hour_start
"""

LATE_RECORDS_SQL = """
SELECT record_id, topic, partition_no, watermark_at,
       (epoch_us(watermark_at) - epoch_us(create_time)) // 1000 AS behind_ms,
       create_time + INTERVAL 10 MINUTE <= watermark_at AS is_expired
FROM (
    SELECT *, max(create_time) OVER (
        PARTITION BY topic, partition_no ORDER BY record_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 1 MINUTE AS watermark_at
    FROM kafka_records
)
WHERE create_time < watermark_at
"""


def _run_ingestion(
    dataset: Dataset, source: ReplaySource, settings: LoadSettings
) -> DataFrame:
    """Run the ingestion job and return routing counts per table, plus field, ID and row counts for event tables."""
    job = IngestionJob(dataset, settings)
    job.execute("migrate")
    job.execute("run", source).awaitTermination()

    table_stats = (
        destinations(dataset)
        .filter("n_routed > 0")
        .withColumnRenamed("n_rows", "n_stored")
    )
    is_fallback = col("table_name") == dataset.fallback_table
    stored_counts = [
        when(is_fallback, 0).otherwise(col(name)).alias(name)
        for name in ("n_fields", "n_ids", "n_stored")
    ]
    return table_stats.select("table_name", "n_routed", "n_fallback", *stored_counts)


def _replay_failed_events(
    spark: SparkSession, data_dir: str, time: str, folder: Folder
) -> ReplaySource:
    def parse(failed_rows: DataFrame) -> DataFrame:
        return parse_events(failed_rows, "event_json", envelope=["Id"], normalize=False)

    return ReplaySource(read_failed_rows(spark, data_dir), time, folder, parse)


def _compute_pane_sizes(job: EarlyPaneEmitter) -> DataFrame:
    return (
        job.emitted.read()
        .groupBy(*PANE_COLUMNS)
        .agg(F.sum("n_copies").alias("n_rows"), count("*").alias("n_emitted"))
    )


def ingest_kafka_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the main job: stream Kafka into one typed table per source and type, with schema evolution, and summarize each."""
    dataset = create_declared_dataset(spark, data_dir, output)
    return _run_ingestion(
        dataset,
        ReplaySource(read_kafka_messages(spark, data_dir), "seq", dataset.folder),
        settings,
    )


def ingest_pubsub_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the ingestion job on a Pub/Sub subscription, dropping redeliveries first."""
    dataset = create_declared_dataset(spark, data_dir, output)
    deliveries = read_table(spark, data_dir, "pubsub_messages")
    # All deliveries of a message are in the same batch, so deduplication needs no state across batches.
    source = ReplaySource(
        deliveries,
        "message_id",
        dataset.folder,
        lambda df: deliveries_to_messages(drop_redeliveries(df)),
    )
    return _run_ingestion(dataset, source, settings)


def update_running_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace a running ingestion job with one that has a longer session gap, and count outcomes per table and job.

    The old job is stopped while it waits for its second batch. The new job resumes from that position and
    deduplicates against the rows already written by the old job.
    """
    dataset = create_migrated_dataset(spark, data_dir, output)
    source = ReplaySource(read_kafka_messages(spark, data_dir), "seq", dataset.folder)

    old_query = IngestionJob(dataset, LoadSettings(dedup_scope="all")).execute(
        "run", source, interval="365 days"
    )
    while not old_query.lastProgress:
        old_query.awaitTermination(0.05)
    old_query.stop()
    old_load_ids = dataset.ledger.load_ids()
    new_job = IngestionJob(
        dataset,
        LoadSettings(timedelta(minutes=30), dedup_scope="all"),
        memory=timedelta(hours=1),
    )
    new_job.execute("update", source).awaitTermination()

    job_version = when(col(LOAD_ID).isin(*old_load_ids), "before").otherwise("after")
    events = dataset.outcomes().filter("table_name IS NOT NULL")
    return events.groupBy("table_name", job_version.alias("job_version")).agg(
        count("*").alias("n_routed"),
        count_if(expr(IN_EVENT_TABLE)).alias("n_stored"),
        count_if(col("outcome") == "duplicate").alias("n_duplicates"),
        count_if(expr(IN_FALLBACK)).alias("n_fallback"),
    )


def schema_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream failed inserts and list each table's schema changes as numbered versions."""
    dataset = create_declared_dataset(spark, data_dir, output)
    SchemaEvolutionJob(dataset).run_to_end(
        ReplaySource(read_failed_rows(spark, data_dir), "seq", dataset.folder)
    )
    return dataset.catalog.history().selectExpr(
        "table_name",
        "version_no",
        "bigint(added_by) AS insert_id",
        "added_at AS failed_at",
        "is_creation",
        "added_paths",
        "n_fields",
    )


def stream_session_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate Pub/Sub messages in session windows per event ID, emitting each session's events when it closes.

    The backlog is read in publish-time order, so no message is late and only the latest sessions stay open.
    """

    def parse(deliveries: DataFrame) -> DataFrame:
        return typed_events(
            deliveries_to_messages(deliveries), "event_json", envelope=ENVELOPE_FIELDS
        )

    folder = resolve_output_folder(spark, output)
    job = SessionDedup(folder, disorder=timedelta(0))
    job.run_to_end(
        ReplaySource(
            read_table(spark, data_dir, "pubsub_messages"),
            "publish_time",
            folder,
            parse,
        )
    )
    return job.emitted.read().selectExpr(
        "seq AS message_id",
        "dedup_key",
        "table_name",
        "session_start",
        "session_end",
        "n_copies",
    )


def stream_early_panes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit long sessions of failed inserts early, in 12-minute event-time panes, and summarize each pane."""
    folder = resolve_output_folder(spark, output)
    settings = PaneSettings(disorder=timedelta(0))
    job = EarlyPaneEmitter(folder, settings)
    job.run_to_end(_replay_failed_events(spark, data_dir, "event_time", folder))
    panes = _compute_pane_sizes(job).withColumn(
        "fired_at", least(col("opened_at") + settings.firing_delay, "session_end")
    )
    return panes.select(
        *SESSION_KEYS,
        "pane_no",
        "opened_at",
        "n_rows",
        "n_emitted",
        "fired_at",
        "is_early"
    )


def early_firing_wall_clock(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a live job that fires session panes 12 minutes after their first row arrives and drops late rows.

    Rows are replayed in order of failure time, which serves as processing time. Returns one row per pane, with
    ``firing`` set to ``early`` or ``on_time``, and one per late row, with ``firing`` set to ``dropped``.
    """
    folder = resolve_output_folder(spark, output)
    job = EarlyPaneEmitter(folder, PaneSettings(clock="arrived_at", drop_late=True))
    job.run_to_end(_replay_failed_events(spark, data_dir, "arrived_at", folder))
    panes = _compute_pane_sizes(job).withColumn(
        "firing", when(col("is_early"), "early").otherwise("on_time")
    )
    fired_panes = panes.select(
        *SESSION_KEYS, "pane_no", "opened_at", "firing", "n_rows", "n_emitted"
    )
    return fired_panes.union(
        job.late.read().selectExpr(
            "dedup_key", "event_time", "NULL", "clock", "'dropped'", "1", "0"
        )
    )


def stream_first_copy_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate failed inserts, emitting the first occurrence immediately and dropping its duplicates for 10 minutes."""
    folder = resolve_output_folder(spark, output)
    job = FirstSeenDedup(folder)
    job.run_to_end(_replay_failed_events(spark, data_dir, "event_time", folder))
    return job.passed.read().selectExpr(
        "seq AS insert_id", "dedup_key", "table_name", "event_time"
    )


def stream_late_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return records that are more than a minute behind the maximum event time seen so far in their partition."""
    folder = resolve_output_folder(spark, output)
    records = kafka_records(spark, data_dir).select(
        "record_id", *POSITION_COLUMNS, "create_time"
    )
    job = LateRecordDetector(folder)
    job.run_to_end(ReplaySource(records, "record_offset", folder))
    return job.late.read().drop(LOAD_ID)


def stream_table_counters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a running count of failed inserts per table and hour."""
    job = TableCounters(resolve_output_folder(spark, output))
    job.run_to_end(stream_table(spark, data_dir, "failed_inserts"))
    return job.read()


def stream_redelivery_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each Pub/Sub message exactly once, with its destination table and size in bytes."""
    job = RedeliveryDedup(resolve_output_folder(spark, output))
    job.run_to_end(stream_table(spark, data_dir, "pubsub_messages"))
    size_bytes = octet_length("raw_text").cast("bigint")
    return job.routed.read().select(
        "message_id", "publish_time", "table_name", size_bytes.alias("n_bytes")
    )

"""Batch backfills of the stored log and reports on their results."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    to_date,
    when,
)

from eventweir.functions import dates
from eventweir.functions.shapes import COLUMN_KEYS, PROCESSING_TIME_FIELD
from eventweir.operators.fallback import to_report_rows
from eventweir.plans.audits import profile_columns, destinations, summarize_tables
from eventweir.plans.fixed_schemas import first_write
from eventweir.plans.ingestion import (
    DEFAULT_SETTINGS,
    IN_FALLBACK,
    IN_EVENT_TABLE,
    LoadSettings,
    load_messages,
    verify_load,
)
from eventweir.plans.recovery import recover
from eventweir.plans.resume import ingest_unread
from eventweir.queries.inputs import (
    CONSUMER_GROUP,
    read_kafka_messages,
    kafka_records,
    create_migrated_dataset,
    pubsub_messages,
)
from eventweir.reports.published import profile_published_fields
from eventweir.sources.refused import refused_messages
from eventweir.sources.tables import read_table
from eventweir.warehouse.dataset import Dataset

BACKFILL_LOAD_ID = "backfill"
SECOND_RUN_FROM = datetime(2018, 11, 4)
_OUTCOMES = ("rejected", "untyped", "stored", "clash", "duplicate", "reinserted")


def backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: LoadSettings = DEFAULT_SETTINGS,
    load_id: str = BACKFILL_LOAD_ID,
) -> tuple[Dataset, DataFrame]:
    """Ingest the Kafka log into the declared tables and return the dataset and the load's ledger."""
    dataset = create_migrated_dataset(spark, data_dir, output)
    return dataset, load_messages(
        read_kafka_messages(spark, data_dir), dataset, load_id, settings
    )


def ingest_kafka_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: str = BACKFILL_LOAD_ID,
) -> DataFrame:
    """Ingest the stored log as one batch and report the outcome of each record.

    Each additional log loaded into the same ``output`` needs its own ``load_id``.
    """
    _, ledger = backfill(spark, data_dir, output, load_id=load_id)
    return ledger.selectExpr("seq AS record_id", "table_name", "outcome", "kept_id")


def reconcile_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile a load's record counts by topic and day. Fails if the tables don't match the ledger."""
    dataset, ledger = backfill(spark, data_dir, output)
    verify_load(dataset, BACKFILL_LOAD_ID)
    return ledger.groupBy("topic", to_date("arrived_at").alias("ingest_day")).agg(
        count("*").alias("n_records"),
        *(
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in _OUTCOMES
        ),
        count_distinct(when(expr(IN_EVENT_TABLE), col("table_name"))).alias("n_tables"),
        (count_if(expr(IN_FALLBACK)) / count("*")).alias("fallback_share"),
    )


def ingest_fallback_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the fallback table after a load: untyped events and events that schema evolution cannot accommodate."""
    dataset, _ = backfill(spark, data_dir, output)
    return to_report_rows(dataset.table(dataset.fallback_table).read())


def ingest_day_partitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize each table's daily partitions after a load and a rerun, which must add no rows."""
    dataset, _ = backfill(spark, data_dir, output)
    load_messages(read_kafka_messages(spark, data_dir), dataset, BACKFILL_LOAD_ID)
    processing_times = dataset.scan(dataset.tables().values(), PROCESSING_TIME_FIELD)
    return processing_times.groupBy("table_name", "ingest_day").agg(
        count("*").alias("n_rows"),
        F.min("value").alias("first_stamp"),
        F.max("value").alias("last_stamp"),
    )


def ingest_stored_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report value counts and ranges for every event table column after a load."""
    dataset, _ = backfill(spark, data_dir, output)
    return profile_columns(dataset)


def ingest_dedup_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the log, deduplicating all events rather than only failed inserts, and report counts per table."""
    dataset, ledger = backfill(spark, data_dir, output, LoadSettings(dedup_scope="all"))
    is_duplicate = col("outcome") == "duplicate"
    event_counts = (
        ledger.filter(expr(IN_EVENT_TABLE) | is_duplicate)
        .groupBy("table_name")
        .agg(count("*").alias("n_events"), count_if(is_duplicate).alias("n_duplicates"))
    )
    return event_counts.join(summarize_tables(dataset), "table_name").selectExpr(
        "table_name",
        "n_events",
        "n_duplicates",
        "n_rows AS n_stored",
        "n_rows - n_with_id AS n_without_id",
    )


def ingest_in_two_passes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the log without schema evolution, then recover the failed inserts in a separate load.

    This suits teams that review schema changes before applying them. Returns the row counts from the
    first write and from the recovery for each non-empty table.
    """
    dataset = create_migrated_dataset(spark, data_dir, output)
    first_load_id = "first_write"
    recovery_load_id = "recovery"
    first_write(read_kafka_messages(spark, data_dir), dataset, first_load_id)
    recover(
        refused_messages(dataset.side_output("retry").read_loads(first_load_id)),
        dataset,
        recovery_load_id,
    )
    by_table = dataset.scan(dataset.tables().values(), PROCESSING_TIME_FIELD).groupBy(
        "table_name"
    )
    return by_table.agg(
        count_if(col("load_id") == first_load_id).alias("n_first_write"),
        count_if(col("load_id") == recovery_load_id).alias("n_recovered"),
    )


def ingest_two_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load Kafka and Pub/Sub messages into shared tables, deduplicating events across both sources."""

    def tag_source(messages: DataFrame, source: str) -> DataFrame:
        seq = struct(lit(source).alias("source"), col("seq").alias("id"))
        return messages.select(seq.alias("seq"), "payload", "event_time", "arrived_at")

    # Sources are ordered by name, so Kafka events take precedence when inferring column types.
    kafka = tag_source(read_kafka_messages(spark, data_dir), "kafka")
    pubsub = tag_source(pubsub_messages(spark, data_dir), "pubsub")
    dataset = create_migrated_dataset(spark, data_dir, output)
    ledger = load_messages(
        kafka.union(pubsub), dataset, BACKFILL_LOAD_ID, LoadSettings(dedup_scope="all")
    )

    count_conditions = {
        "n_kafka": "seq.source = 'kafka'",
        "n_pubsub": "seq.source = 'pubsub'",
        "n_clash": "outcome = 'clash'",
    }
    is_shared = expr("n_kafka > 0 AND n_pubsub > 0")
    table_counts = (
        ledger.filter("outcome NOT IN ('rejected', 'untyped')")
        .groupBy("table_name", "digest")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("table_name")
        .agg(
            count_if(is_shared).alias("n_shared"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
    )
    summary = table_counts.join(summarize_tables(dataset), "table_name", "left").fillna(
        0
    )
    return summary.selectExpr(
        "table_name", *count_conditions, "n_rows AS n_stored", "n_shared", "n_fields"
    )


def ingest_from_committed_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest from the stopped loader's committed offsets until caught up, then summarize each table."""
    dataset = create_migrated_dataset(spark, data_dir, output)
    records = kafka_records(spark, data_dir)
    commits = read_table(spark, data_dir, "offset_commits")
    while (
        not ingest_unread(records, commits, CONSUMER_GROUP, dataset)
        .filter("n_read > 0")
        .isEmpty()
    ):
        pass
    outcome_counts = (
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("clash", "duplicate")
    )
    times_by_table = dataset.scan(
        dataset.tables().values(), PROCESSING_TIME_FIELD
    ).groupBy("table_name")
    return (
        destinations(dataset)
        .join(
            dataset.outcomes().groupBy("table_name").agg(*outcome_counts),
            "table_name",
            "left",
        )
        .join(
            times_by_table.agg(
                F.min("value").alias("first_stamp"), F.max("value").alias("last_stamp")
            ),
            "table_name",
            "left",
        )
        .fillna(0)
        .select(
            "table_name",
            "n_routed",
            "n_clash",
            "n_duplicate",
            "n_rows",
            "n_fields",
            "first_stamp",
            "last_stamp",
        )
    )


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    second_run_from: datetime = SECOND_RUN_FROM,
) -> DataFrame:
    """Load the log into metastore tables in two runs and count the rows visible to other sessions after each."""
    dataset = create_migrated_dataset(
        spark, data_dir, output, database or f"events_{uuid4().hex}"
    )
    is_before_cutoff = col("arrived_at") < dates.timestamp_literal(second_run_from)
    profiles = {}
    for load_id, run_filter in (
        ("before", is_before_cutoff),
        ("after", ~is_before_cutoff.eqNullSafe(True)),
    ):
        load_messages(
            read_kafka_messages(spark, data_dir).filter(run_filter),
            dataset,
            load_id,
            LoadSettings(dedup_scope="none"),
        )
        profiles[load_id] = profile_published_fields(
            spark, dataset.database
        ).withColumnRenamed("n_rows", f"n_{load_id}")
    comparison = profiles["after"].join(
        profiles["before"].select(*COLUMN_KEYS, "n_before"), COLUMN_KEYS, "left"
    )
    return comparison.select(
        *COLUMN_KEYS, "field_type", "field_mode", "n_before", "n_after"
    )

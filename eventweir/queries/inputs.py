"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.columns import checksum
from eventweir.plans.ingestion import migrate
from eventweir.sources.kafka import log_records_to_messages
from eventweir.sources.pubsub import deliveries_to_messages, drop_redeliveries
from eventweir.sources.refused import refused_messages
from eventweir.sources.tables import read_table
from eventweir.warehouse.dataset import Dataset
from eventweir.warehouse.folders import Folder
from eventweir.warehouse.scratch import ScratchSpace

PROJECT_ID = "demo"
DATASET_ID = "events"
CONSUMER_GROUP = "event-loader"


def kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Kafka log."""
    return read_table(spark, data_dir, "kafka_records")


def read_kafka_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Kafka log as messages."""
    return log_records_to_messages(kafka_records(spark, data_dir))


def pubsub_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored Pub/Sub messages, dropping redeliveries."""
    return deliveries_to_messages(
        drop_redeliveries(read_table(spark, data_dir, "pubsub_messages"))
    )


def read_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the failed inserts as messages."""
    return refused_messages(read_table(spark, data_dir, "failed_inserts"))


def read_declared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the column definitions of the tables that exist before any job runs."""
    return read_table(spark, data_dir, "dest_fields")


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the ``output`` folder, defaulting to a temporary one that lasts for the application's lifetime."""
    return Folder(spark, output) if output else ScratchSpace(spark).folder


def check_input_unchanged(output: str | None, name: str, df: DataFrame) -> None:
    """Raise ``InputChangedError`` if ``output`` is set and has a different input checksum recorded for ``name``."""
    if output:
        Folder(df.sparkSession, output).claim(name, _compute_checksum(df))


def open_dataset(
    spark: SparkSession, output: str | None, database: str | None = None
) -> Dataset:
    """Open the dataset in the output folder. It has no tables if the folder is new."""
    return Dataset(
        spark,
        resolve_output_folder(spark, output).path,
        DATASET_ID,
        PROJECT_ID,
        database=database,
    )


def create_declared_dataset(
    spark: SparkSession, data_dir: str, output: str | None, database: str | None = None
) -> Dataset:
    """Create a dataset with the tables declared in ``dest_fields``."""
    dataset = open_dataset(spark, output, database)
    fields = read_declared_fields(spark, data_dir)
    dataset.catalog.declare(
        fields, f"declared-{_compute_checksum(fields)}" if output else "declared"
    )
    return dataset


def create_migrated_dataset(
    spark: SparkSession, data_dir: str, output: str | None, database: str | None = None
) -> Dataset:
    """Create a dataset ready for loading, with the declared tables and the fallback table."""
    dataset = create_declared_dataset(spark, data_dir, output, database)
    migrate(dataset)
    return dataset


def _compute_checksum(df: DataFrame) -> str:
    return df.agg(checksum(*df.columns)).first()[0]

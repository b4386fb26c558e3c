"""Read stored logs and exports from Parquet files, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from eventweir.warehouse.catalog import DECLARED_FIELDS_SCHEMA, FIELD_PAIRS_TYPE

SCHEMAS = {
    "kafka_records": """
        record_id bigint, topic string, partition_no bigint, record_offset bigint, msg_key string,
        payload string, create_time timestamp_ntz, landed_at timestamp_ntz""",
    "pubsub_messages": "message_id bigint, payload string, publish_time timestamp_ntz",
    "offset_commits": """
        commit_id bigint, group_id string, topic string, partition_no bigint, next_offset bigint,
        committed_at timestamp_ntz""",
    "failed_inserts": """
        insert_id bigint, table_name string, row_json string, event_time timestamp_ntz, failed_at timestamp_ntz""",
    "fallback_events": """
        event_id string, event_source string, event_type string, message_payload string, created_at string,
        processing_time string""",
    "invoice_history": """
        event_id string, event_source string, event_type string, schema_version decimal(38,9),
        data_version decimal(38,9), created_at timestamp_ntz,
        event_data struct<
            account_id: bigint, invoice_id: bigint, total: decimal(38,9), currency: string, due_date: date,
            issued_at: timestamp_ntz, paid: boolean, tags: array<string>,
            invoice_lines: array<struct<product_id: bigint, quantity: decimal(38,9), unit_price: decimal(38,9)>>>,
        processing_time timestamp_ntz""",
    "dest_tables": """
        table_name string, project_id string, dataset_id string, description string, is_partitioned boolean,
        partition_field string, clustering_fields array<string>, created_at timestamp_ntz""",
    "dest_fields": DECLARED_FIELDS_SCHEMA,
    "schema_proposals": "proposal_id bigint, table_name string, schema_json string, proposed_at timestamp_ntz",
    "migration_requests": f"""
        request_id bigint, project_id string, dataset_id string, table_name string, field_pairs {FIELD_PAIRS_TYPE},
        description string, is_partitioned boolean, partition_field string, clustering_fields array<string>,
        requested_at timestamp_ntz""",
}

# Target input size per core for one micro-batch.
MEGABYTES_PER_CORE = 256


def read_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<table_name>.parquet``."""
    return read_files(spark, f"{data_dir}/{table_name}.parquet", table_name)


def stream_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream a folder's files in arrival order."""
    max_bytes = f"{MEGABYTES_PER_CORE * spark.sparkContext.defaultParallelism << 20}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a stored table, for jobs that don't depend on row order."""
    # The file source accepts a single file only if its path is a glob pattern.
    return stream_files(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)

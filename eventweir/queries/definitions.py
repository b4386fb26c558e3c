"""User-supplied schemas and table definitions, as opposed to those inferred from events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    explode,
    inline,
    isnotnull,
    size,
    split,
    transform,
    when,
)

from eventweir.functions.shapes import COLUMN_KEYS, same_type
from eventweir.operators import schema_documents
from eventweir.plans.migrations import (
    apply_requests,
    validate_requests,
    build_existing_definitions,
    to_schema_string,
)
from eventweir.plans.schema_changes import evolve_catalog
from eventweir.queries.event_schemas import build_evolved_catalog, read_catalog_columns
from eventweir.queries.inputs import (
    create_declared_dataset,
    read_declared_fields,
    open_dataset,
)
from eventweir.sources.tables import read_table
from eventweir.warehouse.scratch import ScratchSpace

_CHECKED_REQUESTS_SQL = """
SELECT *, coalesce(project_id || ':', '') || dataset_id || '.' || table_name AS table_address,
       coalesce(
           len(field_pairs) > 0
           AND len(list_distinct([lower(f.field_name) FOR f IN field_pairs])) = len(field_pairs)
           AND len(field_pairs) = len([
               f FOR f IN field_pairs
               IF regexp_full_match(f.field_name, '[A-Za-z_][A-Za-z0-9_]*') AND f.field_type IN
                   ('STRING', 'BYTES', 'INTEGER', 'FLOAT', 'NUMERIC', 'BOOLEAN', 'DATE', 'DATETIME', 'TIMESTAMP')
           ]),
           false
       ) AS is_valid
FROM migration_requests
"""

REQUEST_SCHEMAS_SQL = f"""
SELECT request_id, table_address, is_valid,
       if(is_valid, 'struct<' || array_to_string([
           f.field_name || ':' || CASE f.field_type
               WHEN 'BYTES' THEN 'binary' WHEN 'INTEGER' THEN 'bigint' WHEN 'FLOAT' THEN 'double'
               WHEN 'NUMERIC' THEN 'decimal(38,9)' WHEN 'DATETIME' THEN 'timestamp_ntz' ELSE lower(f.field_type) END
           FOR f IN field_pairs
       ], ',') || '>', NULL) AS schema_text,
       if(is_valid, len(field_pairs), NULL) AS n_fields
FROM ({_CHECKED_REQUESTS_SQL})
"""

MIGRATED_TABLES_SQL = f"""
WITH versions AS (
    SELECT table_address, request_id, requested_at, description, [f.field_name FOR f IN field_pairs] AS field_names,
           is_partitioned, partition_field, clustering_fields
    FROM ({_CHECKED_REQUESTS_SQL}) WHERE is_valid
    UNION ALL
    SELECT project_id || ':' || dataset_id || '.' || table_name, NULL, NULL, description,
           (SELECT coalesce(list(field_path ORDER BY field_no, field_path), []) FROM dest_fields f
            WHERE f.table_name = t.table_name AND NOT contains(field_path, '.')),
           is_partitioned, partition_field, clustering_fields
    FROM dest_tables t
)
SELECT table_address,
       CASE WHEN count(*) OVER w = count(request_id) OVER w THEN 'created'
            WHEN request_id IS NULL THEN 'untouched' ELSE 'updated' END AS action,
       count(request_id) OVER w AS n_applied, request_id AS last_request_id, description, field_names,
       CASE WHEN NOT is_partitioned THEN 'none'
            WHEN v.partition_field IS NULL THEN 'ingest_day' ELSE 'by_field' END AS partitioning,
       if(partitioning = 'by_field', v.partition_field, NULL) AS partition_field,
       if(partitioning = 'by_field', coalesce(v.clustering_fields, []), []) AS clustering_fields
FROM versions v
WINDOW w AS (PARTITION BY table_address)
QUALIFY row_number() OVER (PARTITION BY table_address ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1
"""


def _read_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_documents.parse_schema_documents(
        read_table(spark, data_dir, "schema_proposals")
    )


def _read_valid_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_proposals(spark, data_dir).filter("fields IS NOT NULL")


def validate_schema_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each proposed schema and report the field count and nesting depth of the valid ones."""
    depths = transform("fields.field_path", lambda path: size(split(path, r"\.")))
    return _read_proposals(spark, data_dir).select(
        "proposal_id",
        "table_name",
        isnotnull("fields").alias("is_valid"),
        array_size("fields").cast("bigint").alias("n_fields"),
        array_max(depths).alias("depth"),
    )


def convert_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, Spark type, nullability and description of each field in the valid proposals."""
    typed_fields = schema_documents.with_column_types(col("fields"))
    fields = _read_valid_proposals(spark, data_dir).select(
        "proposal_id", inline(typed_fields)
    )
    return fields.selectExpr(
        "proposal_id",
        "field_path",
        "field_no",
        "column_type",
        "field_mode != 'REQUIRED' AS is_nullable",
        "description",
    )


def merge_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each valid proposal into its table's schema, appending new fields and flagging conflicts."""
    return schema_documents.merge(
        _read_valid_proposals(spark, data_dir),
        read_declared_fields(spark, data_dir),
        ScratchSpace(spark),
    )


def compare_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each valid proposal matches its table's schema, ignoring field order, to skip no-op updates."""
    return schema_documents.compare(
        _read_valid_proposals(spark, data_dir), read_declared_fields(spark, data_dir)
    )


def fold_schema_proposals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply valid proposals to the catalog chronologically, fully rejecting any that conflict with earlier ones."""
    catalog = create_declared_dataset(spark, data_dir, output).catalog
    scratch = ScratchSpace(spark)
    schemas = scratch.keep(
        schema_documents.distinct_schemas(_read_valid_proposals(spark, data_dir))
    )
    evolution = evolve_catalog(
        catalog,
        schemas,
        "proposals",
        scratch,
        fits=same_type,
        label="added_by.proposal_id",
    )

    applied_fields = (
        evolution.judge(schemas)
        .filter("NOT clashes")
        .withColumn("field_path", explode("fields.field_path"))
    )
    proposal_counts = applied_fields.groupBy(*COLUMN_KEYS).agg(
        F.sum("n_proposals").alias("n_proposals")
    )
    return (
        read_catalog_columns(catalog)
        .join(proposal_counts, COLUMN_KEYS, "left")
        .fillna({"n_proposals": 0})
    )


def export_table_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each table's schema, evolved from the log, as a document for creating it in another warehouse."""
    return schema_documents.serialize_schema_documents(
        build_evolved_catalog(spark, data_dir, output).fields()
    )


def schemas_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each migration request's qualified table name and, if its name/type pairs are valid, its flat schema."""
    valid_pairs = when(col("is_valid"), col("field_pairs"))
    return validate_requests(read_table(spark, data_dir, "migration_requests")).select(
        "request_id",
        "table_address",
        "is_valid",
        to_schema_string(valid_pairs).alias("schema_text"),
        array_size(valid_pairs).cast("bigint").alias("n_fields"),
    )


def migrate_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the existing table definitions, apply the migration requests, and report the result."""
    tables, requests = (
        read_table(spark, data_dir, name)
        for name in ("dest_tables", "migration_requests")
    )
    definitions = open_dataset(spark, output).definitions
    definitions.upsert(
        build_existing_definitions(tables, read_declared_fields(spark, data_dir))
    )
    return apply_requests(requests, definitions, ScratchSpace(spark)).selectExpr(
        "table_address",
        "action",
        "n_applied",
        "last_request_id",
        "description",
        "field_pairs.field_name AS field_names",
        "partitioning",
        "partition_field",
        "clustering_fields",
    )

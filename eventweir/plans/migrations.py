"""Create and update table definitions in bulk from requests that list fields as (name, type) pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    forall,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
)

from eventweir.functions.names import qualified_table_name
from eventweir.functions.shapes import has_case_collision
from eventweir.operators.schema_documents import is_valid_field_name, scalar_type
from eventweir.warehouse.catalog import TableDefinitionStore, resolve_layout
from eventweir.warehouse.schema import SCALAR_TYPES
from eventweir.warehouse.scratch import ScratchSpace

_DEFINITION_COLUMNS = (
    "description",
    "field_pairs",
    "is_partitioned",
    "partition_field",
    "clustering_fields",
)


def _with_table_address(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "table_address", qualified_table_name("project_id", "dataset_id", "table_name")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``table_address`` and ``is_valid``.

    A request is valid if it has at least one field and every field has a valid, unique name and a scalar type.
    """

    def is_valid_field(pair: Column) -> Column:
        return is_valid_field_name(pair["field_name"]) & pair["field_type"].isin(
            *SCALAR_TYPES
        )

    has_fields = size("field_pairs") > 0
    is_valid = (
        has_fields
        & forall("field_pairs", is_valid_field)
        & ~has_case_collision("field_pairs.field_name")
    )
    return _with_table_address(requests).withColumn(
        "is_valid", coalesce(is_valid, lit(False))
    )


def to_schema_string(field_pairs: Column) -> Column:
    """Valid pairs as a Spark type, like ``struct<Id:string,Amount:decimal(38,9)>``."""

    def format_field(pair: Column) -> Column:
        return concat_ws(":", pair["field_name"], scalar_type(pair["field_type"]))

    return concat(
        lit("struct<"), array_join(transform(field_pairs, format_field), ","), lit(">")
    )


def build_existing_definitions(tables: DataFrame, fields: DataFrame) -> DataFrame:
    """Build definitions for externally created tables from their table and column metadata."""
    numbered_pair = struct(
        "field_no", col("field_path").alias("field_name"), "field_type"
    )
    pairs = transform(
        sort_array(collect_list(numbered_pair)),
        lambda pair: pair.dropFields("field_no"),
    )
    top_level = (
        fields.filter(~col("field_path").contains("."))
        .groupBy("table_name")
        .agg(pairs.alias("field_pairs"))
    )
    joined = tables.join(top_level, "table_name", "left")
    return resolve_layout(
        _with_table_address(
            joined.withColumn("field_pairs", coalesce("field_pairs", array()))
        )
    )


def apply_requests(
    requests: DataFrame, definitions: TableDefinitionStore, scratch: ScratchSpace
) -> DataFrame:
    """Upsert the latest valid request for each table, ordered by request time and id.

    Each request replaces the whole definition, so earlier ones are not written. Returns all definitions after the
    upsert, with ``action`` (``created``, ``updated`` or ``untouched``), ``n_applied`` and ``last_request_id``.
    """
    latest_request = max_by(
        struct("request_id", *_DEFINITION_COLUMNS), struct("requested_at", "request_id")
    )
    latest_per_table = (
        validate_requests(requests)
        .filter("is_valid")
        .groupBy("table_address")
        .agg(count("*").alias("n_applied"), latest_request.alias("last"))
        .select("table_address", "n_applied", "last.*")
    )
    existing = definitions.current().selectExpr("table_address", "true AS existed")
    changes = scratch.keep(
        resolve_layout(latest_per_table).join(existing, "table_address", "left")
    )
    definitions.upsert(changes)
    applied = changes.selectExpr(
        "table_address",
        "if(existed, 'updated', 'created') AS action",
        "n_applied",
        "request_id AS last_request_id",
    )
    return (
        definitions.current()
        .join(applied, "table_address", "left")
        .fillna({"action": "untouched", "n_applied": 0})
    )

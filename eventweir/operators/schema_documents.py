"""Schema documents, ``{"fields": [{"name", "type", "mode", "description", "fields"}, ...]}``.

Documents are validated, converted to Spark types, and compared with or merged into a catalog. A proposal is a row of
``proposal_id``, ``table_name``, ``proposed_at`` and the ``fields`` of a valid document.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_arrays,
    reverse,
    row_number,
    sort_array,
    startswith,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from eventweir.functions.columns import full_match, evaluate_once
from eventweir.functions.shapes import (
    COLUMN_KEYS,
    FIELD_ATTRIBUTES,
    make_field,
    has_case_collision,
    parent_path,
    same_type,
)
from eventweir.functions.trees import Tree
from eventweir.operators.parsing import extract_message_rows
from eventweir.operators.partitioning import repartition_if_small
from eventweir.warehouse.schema import MODES, RECORD, SCALAR_TYPES
from eventweir.warehouse.scratch import ScratchSpace

_FLAT_FIELD_SCHEMA = """
    field_path string, parent string, name string, field_no int, field_type string, field_mode string,
    description string, has_children boolean"""


def is_valid_field_name(name: Column) -> Column:
    """Check that a declared name is a valid column name: ASCII letters, digits and ``_``, with no leading digit."""
    return full_match(name, r"(?!\d)\w+")


def scalar_type(field_type: Column) -> Column:
    """Map a warehouse type to its Spark type string, or to null for RECORD and unknown types."""
    spark_types = [spark_type.simpleString() for spark_type in SCALAR_TYPES.values()]
    return try_element_at(
        map_from_arrays(lit(list(SCALAR_TYPES)), lit(spark_types)), field_type
    )


def _flatten_fields(holder: Tree, parent: str = "") -> list[tuple] | None:
    """Flatten a document's fields, parents first.

    Return None unless the fields at every level are a non-empty list of named objects with string attributes.
    """
    fields, rows = holder.get("fields"), []
    if type(fields) is not list or not fields:
        return None
    for field_no, field in enumerate(fields, 1):
        if type(field) is not dict:
            return None
        attributes = [field.get(key) for key in ("name", "type", "mode", "description")]
        name, field_type, mode, description = attributes
        if name is None or any(
            value is not None and type(value) is not str for value in attributes
        ):
            return None
        path = f"{parent}.{name}" if parent else name
        children = [] if field.get("fields") is None else _flatten_fields(field, path)
        if children is None:
            return None
        mode = "NULLABLE" if mode is None else mode
        rows += [
            (
                path,
                parent,
                name,
                field_no,
                field_type,
                mode,
                description,
                bool(children),
            ),
            *children,
        ]
    return rows


def parse_schema_documents(
    documents: DataFrame, json_col: str = "schema_json"
) -> DataFrame:
    """Replace a column of documents with their flattened ``fields``, parents first, or null for invalid documents."""

    def is_well_formed(field: Column) -> Column:
        field_type = field["field_type"]
        has_valid_type = when(field["has_children"], field_type == RECORD).otherwise(
            field_type.isin(*SCALAR_TYPES)
        )
        return (
            is_valid_field_name(field["name"])
            & field["field_mode"].isin(*MODES)
            & has_valid_type
        )

    is_valid = forall("listed", is_well_formed) & ~has_case_collision(
        "listed.field_path"
    )
    parsed = repartition_if_small(documents).withColumn(
        "listed", extract_message_rows(json_col, _flatten_fields, _FLAT_FIELD_SCHEMA)
    )
    return parsed.withColumn(
        "fields", evaluate_once(when(is_valid, col("listed")))
    ).drop(json_col, "listed")


def with_column_types(fields: Column) -> Column:
    """Add ``column_type``, the Spark type string, to each of a document's ``fields``."""

    def prepend_type(acc: Column, field: Column) -> Column:
        children = F.filter(acc, lambda other: other["parent"] == field["field_path"])
        struct_fields = transform(
            children, lambda child: concat_ws(":", child["name"], child["column_type"])
        )
        struct_type = concat(lit("struct<"), array_join(struct_fields, ","), lit(">"))
        element_type = coalesce(scalar_type(field["field_type"]), struct_type)
        array_type = concat(lit("array<"), element_type, lit(">"))
        column_type = when(field["field_mode"] == "REPEATED", array_type).otherwise(
            element_type
        )
        return array_prepend(
            acc,
            struct(field["parent"], field["name"], column_type.alias("column_type")),
        )

    # Iterate in reverse so that child types are resolved before their parent record.
    empty_array = array().cast(
        "array<struct<parent: string, name: string, column_type: string>>"
    )
    column_types = aggregate(reverse(fields), empty_array, prepend_type)["column_type"]
    return zip_with(
        fields,
        column_types,
        lambda field, column_type: field.withField("column_type", column_type),
    )


def serialize_schema_documents(catalog: DataFrame) -> DataFrame:
    """Return ``n_fields`` and ``schema_json`` for each ``table_name``. The inverse of ``parse_schema_documents``.

    Sibling fields are sorted by ``version_no`` and ``field_no``, which matches the table's column order.
    """

    def serialize_batch(tables: pa.Array) -> pa.Array:
        return pa.array(
            [_build_schema_json(fields.as_py()) for fields in tables], pa.string()
        )

    name = substring_index("field_path", ".", -1).alias("name")
    attributes = struct(
        name,
        col("field_type").alias("type"),
        col("field_mode").alias("mode"),
        "description",
    )
    fields = catalog.withColumns(
        {"parent": parent_path("field_path"), "json": to_json(attributes)}
    )
    # Longer parent paths sort first, so children are serialized before their parent record.
    entry = struct(
        -length("parent"),
        "version_no",
        "field_no",
        "field_path",
        "field_type",
        "parent",
        "json",
    )
    tables = fields.groupBy("table_name").agg(
        count("*").alias("n_fields"), collect_list(entry).alias("fields")
    )
    document = arrow_udf(serialize_batch, "string")(sort_array("fields"))
    return tables.select("table_name", "n_fields", document.alias("schema_json"))


def _build_schema_json(fields: list[dict]) -> str:
    """Nest each field's ``json`` in a single pass, regardless of table width. Fields must precede their ``parent``."""
    json_by_parent = defaultdict(list)

    def serialize_children(parent: str) -> str:
        return '"fields":[' + ",".join(json_by_parent[parent]) + "]}"

    for field in fields:
        field_json = field["json"]
        if field["field_type"] == RECORD:
            field_json = (
                field_json.removesuffix("}")
                + ","
                + serialize_children(field["field_path"])
            )
        json_by_parent[field["parent"]].append(field_json)
    return "{" + serialize_children("")


def _join_catalog_columns(proposals: DataFrame, catalog: DataFrame) -> GroupedData:
    """Left join each proposed ``field`` to the catalog ``column`` at the same path, and group by proposal."""
    fields = proposals.withColumn("field", explode("fields")).withColumn(
        "field_path", col("field.field_path")
    )
    columns = catalog.select(
        *COLUMN_KEYS, struct("field_type", "field_mode", "description").alias("column")
    )
    return fields.join(columns, COLUMN_KEYS, "left").groupBy(
        "proposal_id", "table_name"
    )


def compare(proposals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Diff each proposal against its table, counting missing paths, extra paths, and type and description changes."""
    field, column = col("field"), col("column")
    description_changed = isnotnull(column) & ~field["description"].eqNullSafe(
        column["description"]
    )
    diff_counts = _join_catalog_columns(proposals, catalog).agg(
        count(column).alias("n_shared"),
        count_if(isnull(column)).alias("n_extra"),
        count_if(~same_type(field, column)).alias("n_retyped"),
        count_if(description_changed).alias("n_redescribed"),
    )
    column_counts = catalog.groupBy("table_name").agg(count("*").alias("n_columns"))
    return (
        diff_counts.join(column_counts, "table_name", "left")
        .withColumn("n_missing", zeroifnull("n_columns") - col("n_shared"))
        .select(
            "proposal_id",
            "table_name",
            "n_missing",
            "n_extra",
            "n_retyped",
            "n_redescribed",
        )
        .withColumn(
            "is_equal", expr("n_missing + n_extra + n_retyped + n_redescribed = 0")
        )
    )


def merge(proposals: DataFrame, catalog: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Merge each proposal independently into its table's schema.

    Return one row per field, with status ``kept``, ``conflict`` or ``added``. Existing columns keep their types
    and positions. Only a proposal's changes are shuffled, not the whole merged schema.
    """
    field, column = col("field"), col("column")
    existing_parent = struct(
        concat("field_path", lit(".")).alias("prefix"), column["field_type"]
    )
    changes = scratch.keep(
        _join_catalog_columns(proposals, catalog).agg(
            collect_list(when(~same_type(field, column), col("field_path"))).alias(
                "conflicts"
            ),
            collect_list(when(isnull(column), field)).alias("new_fields"),
            collect_list(
                when(field["has_children"] & isnotnull(column), existing_parent)
            ).alias("held_parents"),
        )
    )
    status = when(array_contains("conflicts", col("field_path")), "conflict").otherwise(
        "kept"
    )
    existing_fields = changes.join(catalog, "table_name").select(
        "proposal_id", *FIELD_ATTRIBUTES, "field_no", status.alias("status")
    )
    return existing_fields.union(_added_fields(changes, catalog))


def _added_fields(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number new fields after their existing siblings, dropping any whose nearest existing ancestor is not a record."""
    nearest_ancestor = array_max(
        F.filter(
            "held_parents", lambda parent: startswith("field_path", parent["prefix"])
        )
    )
    siblings = catalog.groupBy("table_name", parent_path("field_path").alias("parent"))
    position_offset = row_number().over(
        Window.partitionBy("proposal_id", "parent").orderBy("field_no")
    )
    return (
        changes.select(
            "proposal_id", "table_name", "held_parents", inline("new_fields")
        )
        .filter(coalesce(nearest_ancestor["field_type"], lit(RECORD)) == RECORD)
        .join(
            siblings.agg(F.max("field_no").alias("last_held")),
            ["table_name", "parent"],
            "left",
        )
        .select(
            "proposal_id",
            *FIELD_ATTRIBUTES,
            zeroifnull("last_held") + position_offset,
            lit("added"),
        )
    )


def distinct_schemas(proposals: DataFrame) -> DataFrame:
    """Deduplicate proposals into one shape per table and set of fields, counted in ``n_proposals``.

    Each shape takes its ``seq`` and ``arrived_at`` from its earliest proposal.
    """
    fields = sort_array(
        transform(
            "fields",
            lambda field: make_field(*(field[attr] for attr in FIELD_ATTRIBUTES)),
        )
    )
    schemas = proposals.groupBy("table_name", fields.alias("fields")).agg(
        F.min(struct("proposed_at", "proposal_id")).alias("seq"),
        count("*").alias("n_proposals"),
    )
    return schemas.withColumns(
        {"arrived_at": col("seq.proposed_at"), "flaw": lit(None).cast("string")}
    )

"""Helpers for computing per-document decisions on narrow rows, so text is shuffled only once, in the final join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from eventweir.functions.columns import ColumnOrName, quoted
from eventweir.runtime import repartition_by_salted_range
from eventweir.warehouse.scratch import ScratchSpace


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a compact key that distinguishes rows even with duplicate or null ids. Identical rows share a key."""
    string_cols = [F.col(quoted(name)).cast("string") for name in docs.columns]
    return struct(
        "doc_id",
        xxhash64(*string_cols, *(col.isNull() for col in string_cols)).alias("content"),
    )


def apply_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to its document on ``row_key``, adding the decision's other columns.

    These replace document columns of the same name. A document appears once per decision, and is dropped if it has none.
    """
    decision_cols = [name for name in decisions.columns if name != "row_key"]
    doc_cols = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in decision_cols
    ]
    # Cast up front: an implicit nullability cast in the join would shuffle the text a second time.
    join_key = row_key(docs).cast(decisions.schema["row_key"].dataType)
    distinct_docs = docs.select(
        join_key.alias("row_key"), struct("*").alias("document")
    ).dropDuplicates(["row_key"])
    return distinct_docs.join(decisions, "row_key").select(*doc_cols, *decision_cols)


def with_row_index(
    df: DataFrame,
    index_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``index_col``, a zero-based row number partitioned by ``keys`` and ordered by ``order_by``.

    A key's rows, however many, are split into ranges that are sorted in parallel, then offset by cumulative row counts.
    Null is a regular key, and ties get distinct indices. ``df`` is read twice, so it should be cheap to compute.
    """
    sort_cols = [*keys, *order_by]
    sorted_df = repartition_by_salted_range(df, sort_cols).sortWithinPartitions(
        *sort_cols
    )
    run_key = struct(spark_partition_id().alias("~range"), *keys)
    numbered = scratch.keep(
        sorted_df.withColumns(
            {"~run": run_key, "~number": monotonically_increasing_id()}
        )
    )

    runs = numbered.groupBy("~run").agg(
        F.min("~number").alias("first"), count("*").alias("n_rows")
    )
    cumulative_window = Window.partitionBy(
        *(F.col("~run")[key] for key in keys)
    ).orderBy("~run")
    offset = F.sum("n_rows").over(cumulative_window) - F.col("n_rows") - F.col("first")
    with_offsets = numbered.join(
        scratch.keep(runs.select("~run", offset.alias("~shift"))), "~run"
    )
    return with_offsets.withColumn(index_col, F.col("~number") + F.col("~shift")).drop(
        "~run", "~number", "~shift"
    )

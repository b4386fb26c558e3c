"""Running sums and maxima for skewed keys with too many rows to sort in a single task.

Rows are ordered by an integer position, which is bucketed into blocks. Rows are sorted only within their block,
and the block totals are then accumulated per key. The input is scanned twice.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, zeroifnull

BLOCK_SIZE = 8192


def with_running_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum of ``value_col`` over the key's earlier positions, or null if there are none."""
    partial_aggs = _aggregate_blocks(df, F.max, col(value_col), keys, (), position_col)
    return partial_aggs.withColumn(
        output_col, greatest("before_block", "in_block")
    ).drop("before_block", "in_block")


def with_rank(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_cols: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Add ``output_col``: each row's 1-based rank within its key, ordered by ``order_cols`` and then by position."""
    partial_aggs = _aggregate_blocks(df, F.sum, lit(1), keys, order_cols, position_col)
    rank = zeroifnull("before_block") + zeroifnull("in_block") + 1
    return partial_aggs.withColumn(output_col, rank).drop("before_block", "in_block")


def _aggregate_blocks(
    df: DataFrame,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    keys: Sequence[str],
    order_cols: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Aggregate all preceding blocks into ``before_block``, and the block's preceding rows into ``in_block``."""
    block_keys = [*keys, *order_cols, "block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols, "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    bucketed = df.withColumn("block", floor(col(position_col) / BLOCK_SIZE))
    block_totals = bucketed.groupBy(*block_keys).agg(agg_func(value).alias("total"))
    running_totals = block_totals.withColumn(
        "before_block", agg_func("total").over(preceding_blocks)
    ).drop("total")
    return (
        bucketed.withColumn("in_block", agg_func(value).over(preceding_rows))
        .join(running_totals, block_keys)
        .drop("block")
    )

"""Mix sources to target weights, meeting each source's exact token budget with whole documents.

Each source is first repeated in full as many times as its budget allows. Filling the remaining budget is a subset-sum
problem over the histogram of document lengths, which stays small regardless of source size. The solution gives the
number of extra documents to sample at each length, and a seeded ordering determines which ones.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventweir.functions.columns import ColumnOrName
from eventweir.llm.rows import apply_decisions, row_key, with_row_index
from eventweir.warehouse.scratch import ScratchSpace

# Approximate token budget left to the knapsack solver. The rest is allocated proportionally across all lengths.
KNAPSACK_TOKENS = 1 << 16


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in a text, delimited by ASCII whitespace. Return 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+")))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    scratch = ScratchSpace(docs.sparkSession)
    sources = scratch.keep(
        docs.select("source", col("source").isNull().alias("is_null")).distinct()
    )
    indexed = with_row_index(sources, "place", [], ["is_null", "source"], scratch)
    weight = get(
        lit(np.array(pattern, float)), (col("place") % len(pattern)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix, given its token count ``size``.

    The budget is ``total_share`` of all tokens, split across sources by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight to the
    other sources, up to their own caps. Returns ``row_key``, ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``repeats`` and ``taken`` (the token count including repeats). If no set of documents sums exactly to
    a target, the nearest sum is used.

    Null is treated as a regular source. Sources without a positive weight and documents without tokens are never
    sampled. Duplicate rows count as separate documents. The plan depends on the rows and the seed, not on
    partitioning or row order.
    """
    scratch = ScratchSpace(docs.sparkSession)
    # Wrap the source in a struct to get a null-safe join key.
    stratum = struct("source").alias("stratum")
    size = greatest(size, lit(0)).cast("long").alias("size")
    doc_sizes = scratch.keep(docs.select(row_key(docs).alias("row_key"), stratum, size))
    histogram = scratch.keep(
        doc_sizes.groupBy("stratum", "size").agg(F.count("*").alias("n_docs"))
    )

    source_sizes = histogram.groupBy("stratum").agg(
        F.sum(col("size") * col("n_docs")).alias("source_size")
    )
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(stratum)
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    targets = _with_targets(
        scratch.keep(source_sizes.join(source_weights, "stratum", "left")),
        total_share,
        max_repeats,
    )
    lengths = histogram.join(targets, "stratum").withColumns(
        dict.fromkeys(["n_passes", "n_extra"], lit(0).cast("long"))
    )
    quotas = scratch.keep(
        lengths.groupBy("stratum").applyInArrow(
            lambda group: _fit_source(group, seed), lengths.schema
        )
    )

    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "row_key"))
    ranked = with_row_index(
        hashed, "place", ["stratum", "size"], ["draw"], scratch
    ).join(quotas, ["stratum", "size"])
    repeats = col("n_passes") + (col("place") < col("n_extra")).cast("long")
    sampled_tokens = (repeats * col("size")).alias("taken")
    return ranked.select(
        "row_key",
        "row_key.doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        repeats.alias("repeats"),
        sampled_tokens,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs``, with all its columns, as ``plan_mix`` specifies."""
    copies = explode(array_repeat("row_key", col("repeats").cast("int")))
    return apply_decisions(docs, plan.select(copies.alias("row_key")))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each length to select so that they sum to ``budget``.

    ``lengths`` must be positive and ascending. Sampling the same fraction of every length preserves the source's
    length distribution and bounds the size of the knapsack table. Any allocation that a length cannot use carries
    over to the next shorter one.
    """
    fraction = max(0, budget - KNAPSACK_TOKENS) / max(1, lengths @ counts)
    selected, carry = np.zeros_like(counts), 0.0
    for i in reversed(range(len(lengths))):
        carry += fraction * counts[i] * lengths[i]
        selected[i] = min(counts[i], carry // lengths[i])
        carry -= selected[i] * lengths[i]
    return selected + nearest_subset_sum(
        lengths, counts - selected, budget - lengths @ selected, seed
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the count per length whose total is nearest to ``budget`` (bounded knapsack by dynamic programming)."""
    # A sum above twice the budget is never closer than selecting nothing.
    is_reachable = np.zeros(2 * budget + 1, bool)
    is_reachable[0] = True
    backpointers = np.zeros(len(is_reachable), np.int32)
    items = [
        (length_index, n_docs)
        for length_index, count in enumerate(counts)
        for n_docs in _binary_split(count)
    ]
    np.random.default_rng(seed).shuffle(items)
    for item_index, (length_index, n_docs) in enumerate(items):
        if is_reachable[budget]:
            break
        item_size = lengths[length_index] * n_docs
        new_sums = item_size + np.flatnonzero(
            is_reachable[:-item_size] & ~is_reachable[item_size:]
        )
        is_reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(is_reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        length_index, n_docs = items[backpointers[remaining]]
        selected[length_index] += n_docs
        remaining -= lengths[length_index] * n_docs
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, so that every integer up to ``count`` is a subset sum of the parts."""
    part = 1
    while count > 0:
        yield min(part, count)
        count, part = count - part, 2 * part


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the tokens per unit weight until uncapped sources absorb the excess."""
    budget = total_share * sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    weight = zeroifnull("weight")
    cap = max_repeats * col("source_size")
    rate = 0.0
    while True:
        is_capped = rate * weight >= cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_rate = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.select(
                "stratum", "source_size", least(rate * weight, cap).alias("target")
            )
        rate = next_rate


def _fit_source(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute ``n_passes`` (full passes) and ``n_extra`` (additional documents) for each length in one source."""
    histogram = histogram.sort_by("size")
    lengths = histogram["size"].to_numpy()
    counts = histogram["n_docs"].to_numpy()
    n_passes, budget = divmod(
        math.floor(histogram["target"][0].as_py() + 0.5), max(1, lengths @ counts)
    )
    has_tokens = lengths > 0
    n_extra = np.zeros_like(counts)
    n_extra[has_tokens] = fit_budget(
        lengths[has_tokens], counts[has_tokens], budget, seed
    )
    columns = dict(zip(histogram.column_names, histogram.columns, strict=True))
    return pa.table(columns | {"n_passes": n_passes * has_tokens, "n_extra": n_extra})

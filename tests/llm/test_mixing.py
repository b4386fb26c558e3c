"""Tests for source mixing, checking targets against exact fractions and the subset-sum solver against brute force."""

import itertools
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventweir.llm import queries
from eventweir.llm.mixing import (
    fit_budget,
    nearest_subset_sum,
    plan_mix,
    apply_mix,
    assign_cyclic_weights,
    word_count,
)
from eventweir.runtime import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    records,
    read_corpus_table,
)
from tests.rows import assert_rows_equal, collect_rows


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, itertools.cycle((3, 1, 2)))), {}
    while weights:
        scale = (Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_valid_plan(plan, rows):
    """Assert that sizes and targets are correct and that no other subset of extra documents is closer to a target."""
    sizes = Counter()
    sampled_sizes = Counter()
    subset_sums = defaultdict(lambda: {0})
    for _, text, source in rows:
        size = count_words(text)
        sizes[source] += size
        subset_sums[source] |= {total + size for total in subset_sums[source]}
    targets = reference_targets(sizes)
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in rows
    )
    for row in plan:
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        remainder = round(target) % max(1, sizes[source])
        assert (
            abs(sampled_sizes[source] - target)
            <= min(abs(total - remainder) for total in subset_sums[source]) + 0.5
        )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 300),
    st.integers(0, 9),
)
def test_nearest_subset_sum_matches_brute_force(histogram, budget, seed):
    lengths, counts = (
        np.array(list(values), int) for values in (histogram, histogram.values())
    )
    selected_counts = nearest_subset_sum(lengths, counts, budget, seed)
    candidates = itertools.product(*(range(count + 1) for count in counts))
    assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5001)
    counts = 10**9 // lengths + 7
    selected_counts = fit_budget(lengths, counts, 1_500_000_000_001, seed=0)
    assert lengths @ selected_counts == 1_500_000_000_001
    assert selected_counts / counts == pytest.approx(0.3, abs=0.01)


def test_apply_mix_repeats_edge_case_rows_as_planned(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    plan_df = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), word_count(), 1.5
    )
    plan_rows = records(plan_df)
    mixed_df = apply_mix(docs_df, plan_df)
    assert_valid_plan(plan_rows, make_edge_case_rows())
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (row["doc_id"], row["size"]) for row in plan_rows for _ in range(row["repeats"])
    ]
    assert all(size for _, size in expected)
    assert_rows_equal(mixed_df.select("doc_id", word_count()), expected)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, "w " * (1 + n % 7), "ab"[n % 3 == 0]) for n in range(300)]
    )
    weights_df = create_local_dataframe(
        spark, [("a", 1.0), ("unknown", 9.0)], "source string, weight double"
    )
    baseline_df = plan_mix(docs_df, weights_df, word_count(), 0.5)
    assert_rows_equal(
        baseline_df.groupBy("source").sum("taken"), [("a", 599), ("b", 0)]
    )
    assert_rows_equal(
        plan_mix(docs_df.repartition(5), weights_df, word_count(), 0.5),
        collect_rows(baseline_df),
    )
    assert (
        plan_mix(docs_df, weights_df, word_count(), 0.5, seed=1)
        .exceptAll(baseline_df)
        .count()
    )


def test_source_mix_query_minimizes_deviation_from_targets(spark, corpus_dir):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_corpus_table(corpus_dir, "documents")
    ]
    assert_valid_plan(records(queries.source_mix(spark, corpus_dir)), rows)

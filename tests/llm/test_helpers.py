"""Tests for connected components, row indexing and joining decisions back to rows."""

import itertools
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from eventweir.llm.components import UnionFind, connected_components
from eventweir.llm.rows import apply_decisions, row_key, with_row_index
from eventweir.runtime import create_local_dataframe
from tests.llm.corpora import (
    find_reachable_nodes,
    make_documents_df,
    make_edge_case_rows,
)
from tests.rows import assert_rows_equal, configured


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_root_is_min_node_in_component(edges):
    union_find = UnionFind(30)
    for batch in np.array_split(np.array(edges), 2):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == [
        min(component) for component in find_reachable_nodes(30, edges)
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, scratch):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(400, 999)),
        (350, 350),
        (400, 999),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, [*edges, (None, 5)], "node long, other long"),
        scratch,
    )
    assert_rows_equal(
        components_df,
        [(node, 0) for node in chain] + [(node, 400) for node in range(400, 1000)],
    )


def test_row_index_is_contiguous_when_key_spans_partitions(spark, scratch):
    rows = [
        (key, i // 3)
        for key, size in (("hot", 900), (None, 50), ("rare", 1))
        for i in range(size)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_row_index(
            create_local_dataframe(spark, rows[::-1], "key string, value int"),
            "n",
            ["key"],
            ["value"],
            scratch,
        )
    assert_rows_equal(
        indexed_df,
        [
            (*row, n)
            for _, group in itertools.groupby(rows, lambda r: r[0])
            for n, row in enumerate(group)
        ],
    )


def test_apply_decisions_distinguishes_rows_with_same_id(spark):
    rows = [
        (1, None, "x"),
        (1, "x", None),
        (None, "x", "y"),
        (None, "x", "y"),
        (2, "gone", None),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, note string"
    )
    decisions_df = docs_df.filter("text IS DISTINCT FROM 'gone'").select(
        row_key(docs_df).alias("row_key"), lit(5).alias("n")
    )
    assert_rows_equal(
        apply_decisions(docs_df, decisions_df), [(*row, 5) for row in rows[:-1]]
    )


def test_apply_decisions_shuffles_each_side_once(spark, scratch):
    docs_df = scratch.keep(make_documents_df(spark, make_edge_case_rows()))
    decisions_df = scratch.keep(docs_df.select(row_key(docs_df).alias("row_key")))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            apply_decisions(docs_df, decisions_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Exchange hashpartitioning") == 2

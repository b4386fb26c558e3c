"""Tests that sharding balances shard sizes, limits cross-shard links and assigns each row exactly once."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from eventweir.llm import queries
from eventweir.llm.sharding import link_exact_duplicates, shard_documents, write_shards
from eventweir.runtime import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    records,
    read_corpus_table,
)
from tests.rows import assert_rows_equal


def validate_and_group_shards(rows):
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["slot"]):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return shards


def test_label_propagation_finds_communities(spark):
    rng = random.Random(8)
    links = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(800) for _ in range(6)
    ]
    links += [(rng.randrange(800), rng.randrange(800)) for _ in range(100)]
    links_df = create_local_dataframe(
        spark, [*links, (1, None), (2, 5000)], "doc_id long, linked_id long"
    )
    rows = records(
        shard_documents(
            make_documents_df(spark, [(n, "text") for n in range(800)]),
            links_df,
            4,
            0.05,
            max_passes=4,
        )
    )
    shard_by_doc_id = {row["doc_id"]: row["shard"] for row in rows}
    # With random shard assignment, 75% of links would cross shards.
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links
    ) < 0.25 * len(links)
    assert (
        len(rows) == 800
        and max(map(len, validate_and_group_shards(rows).values())) <= 200 * 1.08
    )


def test_shards_stay_balanced_with_oversized_duplicate_group(spark):
    texts = (
        ["hot!"] * 400
        + [f"{n // 2:04}" for n in range(200)]
        + [f"{n:04}" for n in range(1000, 1600)]
    )
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    rows = records(shard_documents(docs_df, link_exact_duplicates(docs_df), 8))
    assert all(
        147 <= len(shard_rows) <= 153
        for shard_rows in validate_and_group_shards(rows).values()
    )
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert (
        len([text for text, n_shards in shards_per_text.items() if n_shards > 1]) <= 3
    )
    assert (
        max(Counter(row["shard"] for row in rows if row["text"] == "hot!").values())
        > 100
    )


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    write_shards(
        shard_documents(docs_df, link_exact_duplicates(docs_df), 3),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(validate_and_group_shards(records(written_df))) == {0, 1, 2}
    assert_rows_equal(
        written_df.select("doc_id", "text", "source", "size"),
        [(*row, "extra") for row in make_edge_case_rows()],
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    docs_df = make_documents_df(spark, [])
    links_df = link_exact_duplicates(docs_df)
    assert_rows_equal(shard_documents(docs_df, links_df, 8), [])
    with pytest.raises(ValueError, match="number of shards"):
        shard_documents(docs_df, links_df, 0)


def test_document_shards_query_balances_bytes_and_colocates_duplicates(
    spark, corpus_dir
):
    sharded_df = queries.document_shards(spark, corpus_dir)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_corpus_table(corpus_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    rows = records(sharded_df)
    sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in validate_and_group_shards(rows).values()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.001 * min(sizes)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )

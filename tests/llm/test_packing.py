"""Tests for bin packing and the round trip between documents and packed sequences."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from eventweir.llm import queries
from eventweir.llm.bins import best_fit_decreasing, improve_packing
from eventweir.llm.packing import pack_documents, build_sequences
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    records,
    read_corpus_table,
)
from tests.rows import assert_rows_equal


def reference_pieces(doc_id, token_ids, capacity):
    bounds = [
        0,
        *range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity),
    ]
    spans = enumerate(itertools.pairwise(bounds))
    return [
        (doc_id, n, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for n, (start, end) in spans
    ]


def validate_sequence_lengths(pieces):
    """Assert that the pieces of each sequence are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


@given(st.lists(st.integers(1, 30), max_size=40))
def test_improve_packing_preserves_items_and_reaches_local_optimum(lengths):
    n_initial_bins = len(best_fit_decreasing(lengths, 30))
    bins = improve_packing(best_fit_decreasing(lengths, 30), 30)
    assert Counter(itertools.chain(*bins)) == Counter(lengths)
    assert len(bins) <= n_initial_bins and all(0 < sum(items) <= 30 for items in bins)
    for receiver, donor in itertools.permutations(bins, 2):
        outgoing_sums = {
            sum(subset)
            for size in (0, 1, 2)
            for subset in itertools.combinations(receiver, size)
        }
        incoming_sums = {
            sum(subset)
            for size in (1, 2)
            for subset in itertools.combinations(donor, size)
        }
        gains = {
            incoming - outgoing
            for incoming in incoming_sums
            for outgoing in outgoing_sums
            if incoming > outgoing
        }
        assert not any(sum(donor) < sum(receiver) + gain <= 30 for gain in gains)


def test_improve_packing_uses_fewer_bins_than_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert [
        sorted(items)
        for items in improve_packing(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10)
    ] == [[3, 3, 4], [3, 3, 4]]
    lengths = random.Random(2).choices(range(200, 500), k=3000)
    assert len(improve_packing(best_fit_decreasing(lengths, 1024), 1024)) < 0.98 * len(
        best_fit_decreasing(lengths, 1024)
    )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer, library_ids):
    rows = make_edge_case_rows() + [(100 + n, " a" * n) for n in range(200)]
    packed_df = pack_documents(
        make_documents_df(spark, rows), tokenizer, end_id=2, capacity=64, pool_size=50
    )
    expected = [
        piece
        for row in rows
        for piece in reference_pieces(row[0], [*library_ids(row[1]), 2], 64)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    pieces = records(packed_df)
    sequences_by_id = {
        row["sequence_id"]: row for row in records(build_sequences(packed_df))
    }
    assert max(validate_sequence_lengths(pieces)) == 64
    for piece in pieces:
        sequence = sequences_by_id[piece["sequence_id"]]
        assert sequence["token_ids"][4 * piece["offset"] :].startswith(
            piece["token_ids"]
        )
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_handles_empty_input(spark, tokenizer):
    assert_rows_equal(
        build_sequences(
            pack_documents(make_documents_df(spark, []), tokenizer, end_id=2)
        ),
        [],
    )


def test_packed_pieces_query_wastes_under_one_percent_of_capacity(
    spark, corpus_dir, library_ids
):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    docs = read_corpus_table(corpus_dir, "documents")
    pieces = [
        piece
        for doc in docs
        for piece in reference_pieces(
            doc["doc_id"], [*library_ids(doc["text"]), 2], 1024
        )
    ]
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lengths = validate_sequence_lengths(records(packed_df))
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)

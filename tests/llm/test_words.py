"""Tests for vectorized word tokenization, checked against a reference regular expression."""

import re

import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from eventweir.llm.words import SLICE_BYTES, TokenizedTexts, iter_slices


@given(st.lists(st.text()))
@example(["", " ", "İstanbul ΟΔΟΣ a_b 3½ x\x00y", "Long words. " * (SLICE_BYTES // 10)])
def test_tokenization_matches_regex(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    actual = zip(
        tokenized.owners,
        tokenized.positions(),
        tokenized.vocabulary.take(tokenized.numbers).to_pylist(),
        strict=True,
    )
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert list(actual) == [
        (text_idx, *indexed_word)
        for text_idx, words in enumerate(expected)
        for indexed_word in enumerate(words)
    ]
    assert tokenized.counts.tolist() == list(map(len, expected))


def test_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["a", "b" * 3 * SLICE_BYTES, "", "c" * SLICE_BYTES, "d"])
    assert list(iter_slices(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert not list(iter_slices(texts[:0]))

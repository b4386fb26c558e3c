"""Tests for encoding and cached token counts, checked against the upstream tokenizer libraries."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from eventweir.llm import queries, tokenizing
from eventweir.llm.token_counts import count_tokens
from eventweir.llm.tokenizing import TOKEN_ID_DTYPE, Tokenizer, iter_text_slices
from tests.llm.corpora import make_documents_df, make_edge_case_rows, read_corpus_table
from tests.rows import assert_rows_equal

SPACES = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    " ",
    " ",
    "᠎",
    " ",
    " ",
    "　",
]
FRAGMENTS = [
    *SPACES,
    "a",
    "the",
    "'s",
    "'",
    "é",
    "1",
    "!",
    "😀",
    "中",
    "\x00",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    min_size=1,
)


def encode_texts(encode, texts):
    return [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in encode(pa.array(texts, pa.large_string())).to_pylist()
    ]


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encode, library_ids, texts):
    assert encode_texts(encode, texts) == list(map(library_ids, texts))


def test_words_evicted_from_cache_are_reencoded(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "KNOWN_WORDS", 5)
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 100)
    texts = [row[1] or "" for row in make_edge_case_rows()]
    encode = tokenizer.encoder()
    slices = [
        text_slice.to_pylist()
        for _, text_slice in iter_text_slices([pa.record_batch({"text": texts})])
    ]
    assert len(slices) > 3
    assert [
        ids for text_slice in slices for ids in encode_texts(encode, text_slice)
    ] == list(map(library_ids, texts))


def test_loads_huggingface_and_sentencepiece_tokenizers_and_rejects_other_formats():
    texts = ["", "Hello,  wide\nWorld é😀"]
    hf_tokenizer = Tokenizer.read("word_bpe_49k.json")
    sp_tokenizer = Tokenizer.read("piece_bpe_32k.model")
    expected = tokenizers.Tokenizer.from_buffer(hf_tokenizer.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(hf_tokenizer.encoder(), texts) == [
        encoding.ids for encoding in expected
    ]
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_proto=sp_tokenizer.definition
    )
    assert encode_texts(sp_tokenizer.encoder(), texts) == sp_processor.encode(texts)
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.read("byte_bpe_50k.tiktoken")


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tokenizer, library_ids, tmp_path
):
    def check_token_counts(rows, cached):
        texts = [(row[0], row[1] or "") for row in rows]
        expected = [
            (doc_id, len(text.encode()), len(library_ids(text)), text in cached)
            for doc_id, text in texts
        ]
        assert_rows_equal(
            count_tokens(make_documents_df(spark, rows), tokenizer, str(tmp_path)),
            expected,
        )
        return cached | {text for _, text in texts}

    cached_texts = check_token_counts(make_edge_case_rows(), set())
    cached_texts = check_token_counts(
        [*make_edge_case_rows()[4:], (70, "new text"), (71, "new text")], cached_texts
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(cached_texts)
    check_token_counts(make_edge_case_rows(), cached_texts)
    assert len(list(tmp_path.iterdir())) == 2


def test_cache_is_keyed_by_tokenizer_and_normalized_text(spark, tokenizer, tmp_path):
    count_tokens(make_documents_df(spark, [(1, "a b c")]), tokenizer, str(tmp_path))
    uppercase_df = make_documents_df(spark, [(2, "A B C")])
    assert_rows_equal(
        count_tokens(uppercase_df, tokenizer, str(tmp_path), lower), [(2, 5, 3, True)]
    )
    assert_rows_equal(
        count_tokens(
            uppercase_df, Tokenizer.read("word_bpe_49k.json"), str(tmp_path), lower
        ),
        [(2, 5, 3, False)],
    )


def test_handles_empty_input(spark, tokenizer, tmp_path):
    assert_rows_equal(
        count_tokens(make_documents_df(spark, []), tokenizer, str(tmp_path / "cache")),
        [],
    )


def test_token_counts_query_matches_tokenizer_library(spark, corpus_dir, library_ids):
    doc_token_counts = [
        (doc, len(library_ids(doc["text"])))
        for doc in read_corpus_table(corpus_dir, "documents")
    ]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 1024)
        for doc, n_tokens in doc_token_counts
    ]
    assert_rows_equal(queries.token_counts(spark, corpus_dir), expected)

"""Encode full texts as token ids, using a ``tokenizers`` or ``sentencepiece`` file."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

# Token ids are stored as little-endian uint32 bytes, the layout that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Approximate number of bytes of text to encode at a time.
SLICE_BYTES = 8 << 20
# Maximum number of words in a task's token id cache. Uncached words are re-encoded when they recur.
KNOWN_WORDS = 1 << 20
# Maximum number of uncached words to concatenate for one tokenizer call.
WORDS_PER_CALL = 512
# The second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

EncodeFn = Callable[[pa.LargeStringArray], pa.LargeBinaryArray]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition. It is serialized with the job, so executors need no local copy of the file."""

    library: str
    definition: bytes = field(repr=False)

    @staticmethod
    def read(name: str, directory: str | None = None) -> Tokenizer:
        """Load a ``.json`` or ``.model`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"a tokenizer file must end in .json or .model: {name}")
        return Tokenizer(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file, the library and its version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.definition).hexdigest()[:32]

    def encoder(self) -> EncodeFn:
        """Return a function that encodes texts without special tokens, truncation or padding. Create one per task."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            return lambda texts: _pack_token_ids(
                processor.encode(texts.to_pylist(), num_threads=1)
            )
        # Each task has one core; Spark runs other tasks on the rest.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _encodes_words_independently(json.loads(self.definition)):
            return _WordEncoder(tokenizer)
        return lambda texts: _pack_token_ids(
            [_encode_text(tokenizer, text) for text in texts.to_pylist()]
        )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield batch slices of about ``SLICE_BYTES`` of ``text``, each with its text column. Texts are never split."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_string())
        starts = np.flatnonzero(
            np.diff(flatten_bytes(texts)[1][:-1] // SLICE_BYTES, prepend=-1)
        )
        for start, end in itertools.pairwise([*starts, len(texts)]):
            yield batch[start:end], texts[start:end]


def flatten_bytes(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets, from 0 to the total byte length."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the zero-copy inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _WordEncoder:
    """Encodes each distinct word once and assembles each text's token ids from those of its words.

    Byte-level tokens never span the end of a word and the following whitespace, so the result is the same as
    encoding the full text. Since most words recur, this is several times faster.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self.words)
        dict_array = pa.concat_arrays(
            [self.words, unflatten_bytes(data, word_offsets, texts.type)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self.ids, self._encode_words(dict_array.dictionary[n_cached:])]
        )
        self.words, self.ids = (
            dict_array.dictionary[:KNOWN_WORDS],
            ids_by_word[:KNOWN_WORDS],
        )

        ids, id_offsets = flatten_bytes(ids_by_word.take(dict_array.indices[n_cached:]))
        return unflatten_bytes(
            ids,
            id_offsets[np.searchsorted(word_offsets, text_offsets)],
            ids_by_word.type,
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Encode words in concatenated chunks that preserve word boundaries, then split the ids by byte length."""
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~_word_ends(data)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = unflatten_bytes(data, offsets[is_chunk_start], words.type).to_pylist()
        ids = np.fromiter(
            itertools.chain.from_iterable(
                _encode_text(self.tokenizer, chunk) for chunk in chunks
            ),
            TOKEN_ID_DTYPE,
        )
        id_offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), offsets, side="right"
        )
        return unflatten_bytes(
            ids, id_offsets * TOKEN_ID_DTYPE.itemsize, pa.large_binary()
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 offsets where a space or line feed follows a character known not to be whitespace."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    non_ascii_offsets = np.flatnonzero(is_end[1:] & (data >= 0x80))
    is_end[non_ascii_offsets + 1] = ~np.isin(
        data[non_ascii_offsets - 1], WHITESPACE_PENULTIMATE_BYTES
    )
    return is_end


def _encodes_words_independently(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, with no step that spans words or changes their bytes."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            byte in model["vocab"]
            for byte in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(added_token: dict) -> bool:
    is_visible_ascii = all("!" <= char <= "~" for char in added_token["content"])
    return is_visible_ascii and not any(
        map(added_token.get, ("single_word", "lstrip", "rstrip"))
    )


def _encode_text(tokenizer: tokenizers.Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _pack_token_ids(id_lists: list[list[int]]) -> pa.LargeBinaryArray:
    return pa.array(
        [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in id_lists], pa.large_binary()
    )

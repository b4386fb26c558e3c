"""Vectorized word tokenization. Most words in a corpus are rare, so a Python object per word would dominate the cost."""

import functools
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventweir.llm.batches import iter_values

# Approximate number of bytes of text to process at a time. Longer texts are still read in full.
SLICE_BYTES = 1 << 21


class TokenizedTexts:
    """Non-null texts tokenized into lowercase runs of letters, digits and underscores.

    For each word in order, ``numbers`` holds its index in ``vocabulary`` and ``owners`` the index of its text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(
            pa.array(
                [_replace_non_word_chars(text.lower()) for text in iter_values(texts)],
                pa.string(),
            )
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.owners)) - start_offsets(self.counts)[self.owners]


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    slice_idx = start_offsets(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    bounds = [*np.flatnonzero(np.diff(slice_idx, prepend=-1)), len(texts)]
    return itertools.starmap(slice, itertools.pairwise(bounds))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def sorted_pairs(
    left: np.ndarray, right: np.ndarray, distinct: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs of integers in [0, 2**31) by ``left``, then ``right``, and deduplicate them if ``distinct``."""
    keys = np.sort(left.astype(np.int64) << 32 | right)
    if distinct:
        keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def group_into_lists(
    group_idx: np.ndarray, values: np.ndarray | pa.Array, n_groups: int
) -> pa.ListArray:
    """Group ``values`` into ``n_groups`` lists. The input must already be sorted by ``group_idx``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_idx, np.arange(n_groups + 1)).astype(np.int32), values
    )


def _replace_non_word_chars(text: str) -> str:
    """Replace every non-word character with a space."""
    chunks = (
        text[start : start + SLICE_BYTES].encode("utf-32-le")
        for start in range(0, len(text), SLICE_BYTES)
    )
    return "".join(
        _replacement_table()
        .take(np.frombuffer(chunk, "<u4"))
        .tobytes()
        .decode("utf-32-le")
        for chunk in chunks
    )


@functools.cache
def _replacement_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(
        np.strings.isalnum(codes.view("<U1")) | (codes == ord("_")), codes, ord(" ")
    ).astype("<u4")

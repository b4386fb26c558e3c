"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` must point to the directory of tokenizer files."""

import pytest
import tokenizers

from eventweir.llm.queries import TOKENIZER_FILE
from eventweir.llm.tokenizing import Tokenizer


@pytest.fixture(scope="session")
def corpus_dir(larger_tables):
    return larger_tables.path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.read(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a full text to reference token IDs with the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids

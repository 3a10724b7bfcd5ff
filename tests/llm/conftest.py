"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from opslens.llm.queries import BYTE_BPE
from opslens.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path():
    return resolve_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a function that encodes text to reference token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

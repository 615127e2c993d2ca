"""Shared vocabulary fixtures for the tokenizer tests."""

import pytest

from gaugeline.llm.byte_bpe import vocabulary_from_ranks
from gaugeline.llm.queries import COUNTING_VOCABULARY, ENCODING_RANKS
from gaugeline.llm.vocabularies import tokenizer_file


@pytest.fixture(scope="session")
def encoding_vocabulary() -> str:
    return vocabulary_from_ranks(tokenizer_file(ENCODING_RANKS))


@pytest.fixture(scope="session")
def counting_vocabulary() -> str:
    return tokenizer_file(COUNTING_VOCABULARY).read_text(encoding="utf-8")

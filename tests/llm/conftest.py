"""Fixtures for the paths of the tokenizer files in TOKENIZER_DIR."""

import pytest

from tillcast.llm import jobs
from tillcast.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def byte_file():
    return tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_file():
    return tokenizer_path(jobs.WORD_TOKENIZER)

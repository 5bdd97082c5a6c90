"""Fixtures for the corpus operators."""

import os

import pytest
import tokenizers

from fraudlens.llm.bpe import DEFAULT_VOCABULARY, Tokenizer, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

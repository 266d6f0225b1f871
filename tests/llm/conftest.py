"""Shared corpus and tokenizer fixtures for the training-data operator tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from newsieve.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    """Return the ``(doc_id, text)`` rows of the smallest sample corpus."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def documents(stored):
    """Return a factory for Parquet-backed ``(doc_id, text)`` DataFrames, with extra columns to test name collisions."""

    def create_df(rows, *extra_columns):
        schema = ", ".join(
            [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
        )
        return stored(
            [(*row, *("theirs" for _ in extra_columns)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def byte_library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))

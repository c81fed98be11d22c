"""Fixtures for the stored documents as Python rows, the reference tokenizer and the broadcast BPE vocabulary."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe


@pytest.fixture(scope="session")
def stored_documents(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def stored_texts(stored_documents) -> list[tuple]:
    return [(doc["doc_id"], doc["text"]) for doc in stored_documents]


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(bpe.default_vocabulary_path())


@pytest.fixture(scope="session")
def vocabulary(spark):
    return bpe.broadcast_vocabulary(spark)

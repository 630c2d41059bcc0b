"""Shared fixtures for the sample corpus and tokenizer vocabularies."""

import os

import pyarrow.parquet as pq
import pytest

from flowlake.llm.tokenizing import load_vocabulary


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample texts, keyed and sorted by ``doc_id``."""
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"])))


@pytest.fixture(scope="session")
def sample_labels(sample):
    """Return the sample label rows, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabularies(spark):
    files = {"bytes": ("byte_bpe_50k.json", 0), "words": ("word_bpe_49k.json", 2)}
    return {
        kind: load_vocabulary(
            spark, f"{os.environ['TOKENIZER_DIR']}/{filename}", eos_id
        )
        for kind, (filename, eos_id) in files.items()
    }

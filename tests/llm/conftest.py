"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    """Return the directory containing the documents, pages, benchmark and labels tables."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    ]

"""Shared fixtures for the LLM training data tests."""

from __future__ import annotations

import pytest

from tests.llm.support import read_column_by_id


@pytest.fixture(scope="session")
def sample_texts(sample_data) -> dict[int, str]:
    """Return the texts of the 1,000 sample documents, keyed by `doc_id`."""
    return read_column_by_id(sample_data, "documents", "doc_id", "text")

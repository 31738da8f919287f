"""Fixtures for the corpus tests."""

import random

import pytest

from tests.llm.corpora import read_column_by_key


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def small_texts(small_dir) -> dict[int, str]:
    return read_column_by_key(small_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def medium_texts(medium_dir) -> dict[int, str]:
    return read_column_by_key(medium_dir, "documents", "doc_id", "text")

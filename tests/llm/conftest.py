"""Shared data directory fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def small_corpus() -> str:
    """Data directory with 200 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_corpus() -> str:
    """Data directory with 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Data directory with 10,000 documents, enough to fill the language dictionaries."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")

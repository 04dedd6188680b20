"""Shared sample corpus fixture for the text operator tests."""

import pytest


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """A directory containing 1,000 documents, their labels and some pages."""
    return str(data_dir / "sf0.01")

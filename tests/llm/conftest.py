"""Dataset fixtures shared by the corpus operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_corpus(samples: Path) -> str:
    return str(samples / "sf0.01")

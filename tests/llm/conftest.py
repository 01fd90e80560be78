"""Fixtures for the text operators."""

from __future__ import annotations

import pytest

from basketlift.llm.queries import load_corpus_vocabulary


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return load_corpus_vocabulary()

"""Fixtures for the corpus operator tests."""

import pytest

from daybook.operators import joins


@pytest.fixture(scope="session")
def sample_corpus(sample_recording: str) -> str:
    """Return the path to a sample corpus of realistic documents, labels and embeddings."""
    return sample_recording


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test once with broadcast joins and once with the shuffle joins used at scale."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)

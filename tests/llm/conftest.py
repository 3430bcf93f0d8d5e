from __future__ import annotations

import pytest

from ledgerlens.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def sample_corpus(sample_bank) -> str:
    """Return the sample corpus folder, which is shared with the sample bank tables."""
    return sample_bank


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()

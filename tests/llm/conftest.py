"""Fixtures for building small test corpora."""

import pytest

from tests.llm.support import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a single-source corpus from texts, with zero-based IDs and three partitions."""

    def build_corpus(*texts):
        return table(
            DOCUMENT_SCHEMA,
            *((doc_id, "site", text) for doc_id, text in enumerate(texts))
        ).repartition(3, "doc_id")

    return build_corpus

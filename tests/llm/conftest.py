"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Corpus directory with edge-case texts in the documents table and all other tables empty."""
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), documents=enumerate(EDGE_CASE_TEXTS * 2)
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Corpus directory in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Corpus directory, parametrized over the provided, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)

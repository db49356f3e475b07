"""Fixtures that provide directories of corpus tables."""

from __future__ import annotations

import pytest

from tests.llm.corpora import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward corpus"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(f"{request.param}_corpus")

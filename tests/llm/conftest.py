"""Shared corpus fixtures."""

import pytest

from ludomart.runtime.scratch import materialize
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return corpora.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return materialize(
        corpora.with_clashing_columns(corpora.documents(spark, odd_rows)), "odd"
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(corpora.documents(spark, []), "none")

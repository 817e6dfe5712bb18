from __future__ import annotations

import pytest

from lanewise.llm.corpus import read_documents
from tests.llm.corpora import make_edge_case_rows, table, with_conflicting_columns


@pytest.fixture(scope="session")
def samples(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def documents(spark, samples):
    return read_documents(spark, samples)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(table(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return table(spark, [])

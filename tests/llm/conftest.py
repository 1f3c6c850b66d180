from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge-case documents with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])

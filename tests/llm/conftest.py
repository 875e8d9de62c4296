"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import settings
from tests.llm.corpora import with_clashing_columns


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def documents(frame: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``documents(rows)`` builds a ``(doc_id, text)`` corpus with extra columns that must not affect results."""
    return lambda rows: with_clashing_columns(
        frame("doc_id bigint, text string", list(rows))
    )


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"

"""Shared fixtures for the local SparkSession and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.naming.lookup import TableLookup
from laketrail.session import build_session
from tests.helpers import LARGE_SCALE_SETTINGS, make_frame, settings
from tests.odd_tables import TABLE_SCHEMAS, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "laketrail-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """``frame(schema, rows)`` builds a DataFrame from a DDL schema and a list of tuples or dicts."""
    return partial(make_frame, spark)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """``table(name, rows)`` builds the named source table from dicts; missing fields are null."""
    return lambda name, rows: make_frame(spark, TABLE_SCHEMAS[name], rows)


@pytest.fixture(scope="session")
def lookup(table: Callable[..., DataFrame]) -> TableLookup:
    """Return a lookup that maps ``/w/sales`` to ``sales.orders``."""
    row = {
        "seq": 1,
        "table_path": "/w/sales/",
        "db_name": "sales",
        "table_name": "orders",
    }
    return TableLookup(table("table_mapping", [row]))


@pytest.fixture(params=[{}, LARGE_SCALE_SETTINGS], ids=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default config and with the large-scale code paths forced."""
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small dataset with nulls, ties, duplicates and hot keys, and return its directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset of empty tables and return its directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, with_rows=False)
    return str(data_dir)

"""Holding a query's result against what its SQL statement gives in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from laketrail.sources.tables import TABLES, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """The statement's result over the tables of a data folder."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, min_rows: int = 0
) -> None:
    """Same columns, types and rows, in any order of rows and up to floating-point error."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows >= min_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def exact_values_first(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=exact_values_first
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

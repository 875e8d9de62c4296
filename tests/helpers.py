"""Helpers for building test input and checking results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laketrail.session import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY

# Disable broadcast joins and trigger skew handling for keys with only a few rows.
LARGE_SCALE_SETTINGS = {
    ROWS_PER_TASK_KEY: "9",
    MAX_BROADCAST_BYTES_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

START = datetime(2025, 5, 5)


def at(minutes: float = 0, *, days: int = 0, microseconds: int = 0) -> datetime:
    """Return a timestamp offset from ``START``, which is midnight on a Monday."""
    return START + timedelta(days=days, minutes=minutes, microseconds=microseconds)


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_frame(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from ``rows`` and a DDL ``schema``."""
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and selecting only ``columns`` if given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

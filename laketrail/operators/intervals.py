"""Operators on half-open time intervals ``[start, end)``, where a null end means open-ended."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from laketrail.functions.times import time_bucket
from laketrail.operators.joins import lookup_join
from laketrail.operators.series import Series

# Cell widths of the time grids. An interval is indexed in the finest grid whose cell width is at
# least its duration; open-ended and longer intervals share a catch-all cell that spans all time.
GRID_WIDTHS = (timedelta(hours=1), timedelta(days=1), timedelta(days=30))


def is_non_empty_interval(start_col: str, end_col: str) -> Column:
    """Return whether the interval is open-ended or ends after it starts."""
    return col(end_col).isNull() | (col(end_col) > col(start_col))


def explode_boundaries(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Emit one row per start (``change`` +1) and end (-1) of each non-empty interval, with its time in ``time_col``."""
    boundaries = array(
        struct(col(start_col).alias(time_col), lit(1).alias("change")),
        struct(col(end_col).alias(time_col), lit(-1).alias("change")),
    )
    non_empty = intervals.filter(is_non_empty_interval(start_col, end_col))
    return non_empty.select(*keys, inline(boundaries)).filter(col(time_col).isNotNull())


def compute_concurrency(
    changes: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Sweep ``explode_boundaries`` output into one row per key and timestamp, valid until the key's next row.

    ``running`` is the number of intervals active at the timestamp, ``started`` the number that
    start at it, and ``last_start`` the latest start time so far.
    """
    series = Series.over_time(keys, time_col)
    net_changes = series.points(
        changes,
        F.sum("change").alias("change"),
        count_if(col("change") > 0).alias("started"),
    )
    return series.running(
        net_changes,
        running=(F.sum, col("change")),
        last_start=(F.max, when(col("started") > 0, col(time_col))),
    ).drop("change")


def overlap_join(
    left: DataFrame,
    left_span: tuple[str, str],
    right: DataFrame,
    right_span: tuple[str, str],
) -> DataFrame:
    """Join rows whose intervals overlap. Each span names the start and end columns.

    In an overlapping pair, the later start lies inside the other interval. Each side's starts are
    matched to the other's intervals by an equi-join on grid cells. An interval covers at most
    two cells regardless of duration, and a start probes one cell per grid. Skewed cells are salted
    on ``left``, which should be the larger side.
    """
    left = left.filter(is_non_empty_interval(*left_span))
    right = right.filter(is_non_empty_interval(*right_span))
    (left_start, left_end), (right_start, right_end) = left_span, right_span

    def explode_cells(
        df: DataFrame, left_later_cells: Column, right_later_cells: Column
    ) -> DataFrame:
        cases = posexplode(array(right_later_cells, left_later_cells)).alias(
            "_left_later", "_cell"
        )
        return df.select("*", cases).withColumn("_cell", explode("_cell"))

    left = explode_cells(
        left, _get_probe_cells(left_start), _get_covered_cells(*left_span)
    )
    right = explode_cells(
        right, _get_covered_cells(*right_span), _get_probe_cells(right_start)
    )
    return (
        lookup_join(left, right, ["_left_later", "_cell"], "inner")
        .filter(
            col("_left_later").cast("boolean") == (col(left_start) >= col(right_start))
        )
        .filter(
            is_non_empty_interval(left_start, right_end)
            & is_non_empty_interval(right_start, left_end)
        )
        .drop("_left_later", "_cell")
    )


def _get_grid_cell(time_col: str, level: int) -> Column:
    """Return the timestamp's cell at a grid level. Level ``len(GRID_WIDTHS)`` has a single catch-all cell."""
    bucket = (
        time_bucket(col(time_col), GRID_WIDTHS[level])
        if level < len(GRID_WIDTHS)
        else lit(0)
    )
    return struct(lit(level).alias("grid"), bucket.cast("bigint").alias("number"))


def _get_probe_cells(time_col: str) -> Column:
    return array(
        *(_get_grid_cell(time_col, level) for level in range(len(GRID_WIDTHS) + 1))
    )


def _get_covered_cells(start_col: str, end_col: str) -> Column:
    cells = array(_get_grid_cell(start_col, len(GRID_WIDTHS)))
    for level, width in reversed(list(enumerate(GRID_WIDTHS))):
        endpoint_cells = array_distinct(
            array(_get_grid_cell(start_col, level), _get_grid_cell(end_col, level))
        )
        cells = when(
            col(end_col) - col(start_col) <= lit(width), endpoint_cells
        ).otherwise(cells)
    return cells

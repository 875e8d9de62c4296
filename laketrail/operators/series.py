"""Skew-tolerant running aggregates, lagged values and as-of joins.

A window partitioned by key sorts all of a key's rows in one task. Here, hot keys are split into
buckets, such as minutes, that are sorted independently. State from earlier buckets is computed
from one summary row per bucket and carried forward as a seed row that sorts first.
Other keys are not bucketed, so without hot keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct, when

from laketrail.functions.statistics import log_scale_bucket
from laketrail.functions.times import MINUTE, time_bucket
from laketrail.operators.skew import HotKeySalter
from laketrail.session import checkpoint_with_metrics, rows_per_task

BUCKET_COLUMN = "_stretch"

# An aggregate function that can merge its own partial results (sum, min, max), and its input expression.
Measure = tuple[Callable[[Column], Column], Column]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and ordered by the ``position`` column.

    ``stretch`` is the bucketing expression, which must be monotonically non-decreasing in the position.
    """

    keys: Sequence[str]
    position: str
    stretch: Column

    @classmethod
    def over_time(cls, keys: Sequence[str], time_col: str) -> Series:
        """Create a time series that splits hot keys into one-minute buckets."""
        return cls(keys, time_col, time_bucket(col(time_col), MINUTE))

    @classmethod
    def over_numbers(cls, keys: Sequence[str], value_col: str) -> Series:
        """Create a numerically ordered series that splits hot keys into log-scale buckets."""
        return cls(keys, value_col, log_scale_bucket(col(value_col)))

    def points(
        self, df: DataFrame, *aggregates: Column, count: int | None = None
    ) -> DataFrame:
        """Aggregate ``df`` to one row per key and position. Positions must not be null.

        Duplicates are combined map-side before the shuffle, so a bucket never has more rows than
        distinct positions. The result is the input to ``running`` and ``previous``. Hot key
        detection is skipped if the row ``count`` is given and fits in one task.
        """
        bucketed = self._cut(df, self._long_series(df, count))
        group_cols = [*self.keys, BUCKET_COLUMN, self.position]
        return (
            bucketed.groupBy(group_cols).agg(*aggregates)
            if aggregates
            else bucketed.select(group_cols).distinct()
        )

    def running(self, points: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure as a running aggregate per key, up to and including the current row."""
        return self._accumulate(points, measures, Window.currentRow)

    def previous(self, points: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the position and ``columns`` of the key's preceding point."""
        return self._accumulate(
            points, {"previous": (F.max, struct(self.position, *columns))}, -1
        )

    def as_of(
        self,
        df: DataFrame,
        points: DataFrame,
        value_col: str,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``value_col`` to each row of ``df`` from its key's latest point at or before its position.

        ``points`` must have one row per key and position. Key matching is null-safe; rows with a
        null position get null. Skewed buckets are salted, and their points are replicated for
        each salt value. Pass ``like`` to detect skew on a DataFrame that has the same keys and
        positions as ``df`` but is cheaper to compute.
        """
        points, point_count = checkpoint_with_metrics(
            points.select(*self.keys, self.position, value_col), F.count("*")
        )
        hot_keys = self._long_series(points, point_count)
        df = self._cut(df, hot_keys)
        points = self._cut(points, hot_keys)
        like = df if like is None else self._cut(like, hot_keys)

        bucket_keys = [*self.keys, BUCKET_COLUMN]
        ordered_values = points.select(
            *bucket_keys, struct(self.position, value_col).alias(value_col)
        )
        seed_input = ordered_values.unionByName(
            like.select(bucket_keys), allowMissingColumns=True
        )
        seeds = self._seeds(seed_input, {value_col: F.max}).withColumn(
            value_col, col(value_col)[value_col]
        )

        salter = HotKeySalter.find(like, bucket_keys, copied=points)
        salted_rows = salter.scatter(df, "_salt", by=[self.position]).withColumn(
            "_asks", lit(True)
        )
        replicated_points = salter.replicate(
            points.unionByName(seeds, allowMissingColumns=True), "_salt"
        )
        window = _cumulative_frame(
            Window.partitionBy(*bucket_keys, "_salt").orderBy(self.position, "_asks"), 0
        )
        return (
            salted_rows.unionByName(replicated_points, allowMissingColumns=True)
            .withColumn(value_col, last(value_col, ignorenulls=True).over(window))
            .filter("_asks")
            .drop(BUCKET_COLUMN, "_salt", "_asks")
        )

    def _long_series(self, df: DataFrame, count: int | None) -> HotKeySalter:
        fits_in_one_task = count is not None and count <= rows_per_task(df.sparkSession)
        return (
            HotKeySalter.none()
            if fits_in_one_task
            else HotKeySalter.find(df, self.keys)
        )

    def _cut(self, df: DataFrame, hot_keys: HotKeySalter) -> DataFrame:
        return df.withColumn(BUCKET_COLUMN, when(hot_keys.is_hot, self.stretch))

    def _seeds(self, df: DataFrame, combiners: dict[str, Callable]) -> DataFrame:
        """Build one seed row per hot key bucket by aggregating each column over the preceding buckets."""
        window = _cumulative_frame(
            Window.partitionBy(*self.keys).orderBy(BUCKET_COLUMN), -1
        )
        return (
            df.filter(col(BUCKET_COLUMN).isNotNull())
            .groupBy(*self.keys, BUCKET_COLUMN)
            .agg(*(agg_fn(col(name)).alias(name) for name, agg_fn in combiners.items()))
            .withColumns(
                {
                    name: agg_fn(col(name)).over(window)
                    for name, agg_fn in combiners.items()
                }
            )
        )

    def _accumulate(
        self, points: DataFrame, measures: dict[str, Measure], frame_end: int
    ) -> DataFrame:
        combiners = {name: agg_fn for name, (agg_fn, _) in measures.items()}
        points = points.withColumns(
            {name: value for name, (_, value) in measures.items()}
        )
        window = _cumulative_frame(
            Window.partitionBy(*self.keys, BUCKET_COLUMN).orderBy(self.position),
            frame_end,
        )
        return (
            points.unionByName(self._seeds(points, combiners), allowMissingColumns=True)
            .withColumns(
                {
                    name: agg_fn(col(name)).over(window)
                    for name, agg_fn in combiners.items()
                }
            )
            .filter(col(self.position).isNotNull())
            .drop(BUCKET_COLUMN)
        )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)

"""Deduplication, top-N, ranking and exact percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from laketrail.functions.schema import quoted
from laketrail.functions.statistics import log_scale_bucket
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.operators.series import Series
from laketrail.session import checkpoint_rows


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with ``aggregates`` computed over all of the key's rows.

    Uses an aggregation rather than a window, so duplicates are combined map-side before the shuffle.
    """
    return _row_per_key(max_by, df, keys, order_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``."""
    return _row_per_key(min_by, df, keys, order_by, ())


def deduplicate_keep_latest(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the latest row by ``order_by`` and adding the row count as ``copies``.

    Rows with a null key are never treated as duplicates. Optimized for wide rows with few duplicates:
    a key-only scan finds the duplicate keys and, if there are few, only their rows are shuffled.
    """
    has_key = col(key).isNotNull()
    unique_rows = df.filter(~has_key)
    candidates = df.filter(has_key)
    duplicate_keys = Lookup.store(
        candidates.groupBy(key).count().filter(col("count") > 1).select(key), [key]
    )
    if duplicate_keys.is_small:
        unique_rows = duplicate_keys.join(df, "left_anti")
        candidates = duplicate_keys.join(df, "left_semi")
    deduplicated = latest_per_key(
        candidates, [key], order_by, count("*").alias("copies")
    )
    return unique_rows.withColumn("copies", lit(1)).unionByName(deduplicated)


def _row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    selected_row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_picked")
    grouped = df.groupBy(*keys).agg(selected_row, *aggregates)
    return grouped.select(*keys, "_picked.*", *grouped.columns[len(keys) + 1 :])


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark also applies limits of up to 1,000 map-side, so hot keys are trimmed before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def with_descending_ranks(df: DataFrame, **ranks: str) -> DataFrame:
    """Add descending rank columns, where a rank is 1 plus the number of rows with a greater value.

    Each keyword maps an output column to the non-null integer column to rank by. Ranks are computed
    from running totals over a histogram of the values, which avoids a global sort.
    """
    # The bitwise complement reverses the order of integers and, unlike negation, cannot overflow.
    sort_keys = {
        f"_{rank_col}_order": bitwise_not(value_col)
        for rank_col, value_col in ranks.items()
    }
    ranked = df = checkpoint_rows(df.withColumns(sort_keys))
    for rank_col, sort_col in zip(ranks, sort_keys):
        series = Series.over_numbers([], sort_col)
        histogram = series.points(df, count("*").alias("_tied"))
        rank_lookup = series.running(histogram, _reached=(F.sum, col("_tied"))).select(
            sort_col, (col("_reached") - col("_tied") + 1).alias(rank_col)
        )
        ranked = lookup_join(ranked, rank_lookup, [sort_col], like=df)
    return ranked.drop(*sort_keys)


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return nearest-rank percentiles per key: the value at ascending rank ``ceil(n * percentile / 100)``.

    ``histogram`` holds a ``count`` per key and non-null value. Each keyword maps an output column
    to its percentile. Counts over narrow value buckets identify the bucket containing each target
    rank, and only those buckets are sorted.
    """
    histogram = histogram.select(
        struct(*keys).alias("_key"),
        log_scale_bucket(col(value_col)).alias("_range"),
        value_col,
        col("count").alias("_tied"),
    )
    key_window = Window.partitionBy("_key")
    buckets = (
        histogram.groupBy("_key", "_range")
        .agg(F.sum("_tied").alias("_size"))
        .withColumn("_total", F.sum("_size").over(key_window))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_range")) - col("_size")
        )
    )

    def reaches_percentile(rank: Column, percentile: int) -> Column:
        return rank * 100 >= col("_total") * percentile

    offset = col("_below")
    is_target_bucket = lit(False)
    for pct in percentiles.values():
        is_target_bucket |= ~reaches_percentile(offset, pct) & reaches_percentile(
            offset + col("_size"), pct
        )
    bucket_window = Window.partitionBy("_key", "_range").orderBy(value_col)
    percentile_aggs = [
        F.min(when(reaches_percentile(col("_place"), pct), col(value_col))).alias(name)
        for name, pct in percentiles.items()
    ]
    return (
        histogram.join(buckets.filter(is_target_bucket), ["_key", "_range"])
        .withColumn("_place", offset + F.sum("_tied").over(bucket_window))
        .groupBy("_key")
        .agg(*percentile_aggs)
        .select("_key.*", *percentiles)
    )

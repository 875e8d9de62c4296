"""Distinct counts and heavy hitters from sketches of bounded size, regardless of user or path cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
)

from laketrail.functions.events import PATH_FIELD, event_date
from laketrail.functions.paths import strip_trailing_slashes
from laketrail.session import checkpoint_with_metrics

# 2**13 HyperLogLog registers: at most 8 KB per sketch and a standard error of about 1.2%.
SKETCH_BITS = 13
PATH_BUCKETS = 2**14


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact event count and mergeable user and path sketches per database and date."""

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, which are valid values here, so add a prefix.
        return hll_sketch_agg(concat(lit("="), column), SKETCH_BITS)

    return (
        events.filter(col("event_time").isNotNull())
        .groupBy("db_name", event_date())
        .agg(
            count("*").alias("event_count"),
            build_sketch("user_name").alias("users"),
            build_sketch(PATH_FIELD).alias("paths"),
        )
    )


def combined(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_sketches`` rows into one row per database and date."""
    return sketches.groupBy("db_name", "event_date").agg(
        F.sum("event_count").alias("event_count"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("paths").alias("paths"),
    )


def rolling_distinct(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Count events and estimate distinct users and paths over the ``window_days`` ending on each sketch date."""
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy("db_name", date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("paths")).alias("approx_paths"),
            F.min("days_later").alias("days_since_events"),
        )
        .filter(col("days_since_events") == 0)
        .drop("days_since_events")
    )


def hot_paths(events: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Find paths with at least ``1 / share_denominator`` of all accesses, without shuffling every path.

    The first pass counts accesses in a fixed number of hash buckets. A hot path must be in a hot
    bucket, so the second pass counts only the paths in those buckets. The resulting counts are exact.
    """
    paths = (
        events.select(strip_trailing_slashes(col(PATH_FIELD)).alias("hot_path"))
        .filter(col("hot_path") != "")
        .withColumn("bucket", pmod(F.hash("hot_path"), lit(PATH_BUCKETS)))
    )
    access_count = count("*").alias("approx_count")
    bucket_counts, total = checkpoint_with_metrics(
        paths.groupBy("bucket").agg(access_count), F.sum("approx_count")
    )
    total_count = lit(total).cast("bigint")
    is_hot = col("approx_count") * share_denominator >= total_count
    # Safe to broadcast: at most ``share_denominator`` buckets can be hot.
    return (
        paths.join(broadcast(bucket_counts.filter(is_hot)), "bucket", "left_semi")
        .groupBy("hot_path")
        .agg(access_count)
        .filter(is_hot)
        .withColumn("total_count", total_count)
    )

"""Patterns in each user's audit trail over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    median,
    min_by,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    all_not_null,
    event_date,
    has_table,
    is_allowed,
    is_denied,
)
from laketrail.functions.times import HOUR, MINUTE, time_bucket
from laketrail.operators.intervals import explode_boundaries, compute_concurrency
from laketrail.operators.joins import lookup_join
from laketrail.operators.skew import HotKeySalter


def user_sessions(events: DataFrame, max_gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Sessionise each user's events, starting a new session after a gap longer than ``max_gap``.

    Events in the same time bucket of length ``max_gap`` always share a session. They are pre-aggregated
    per bucket, so the window processes only one row per bucket even for the busiest account.
    """
    bucket_keys = ["user_name", "slot"]
    bucketed_events = events.filter(all_not_null("user_name", "event_time")).withColumn(
        "slot", time_bucket(col("event_time"), max_gap)
    )
    user_window = Window.partitionBy("user_name").orderBy("slot")
    continues_session = col("first") - lag("last").over(user_window) <= lit(max_gap)
    sessions = (
        bucketed_events.groupBy(bucket_keys)
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("opens_at", when(continues_session, None).otherwise(col("first")))
        .select(
            *bucket_keys, F.max("opens_at").over(user_window).alias("session_start")
        )
    )
    partial_aggs = bucketed_events.groupBy(
        *bucket_keys, *(nullif(name, lit("")).alias(name) for name in TABLE_KEY_COLUMNS)
    ).agg(
        F.max("event_time").alias("last"),
        count("*").alias("events"),
        count_if(is_denied()).alias("denials"),
    )
    return (
        lookup_join(partial_aggs, sessions, bucket_keys, "inner")
        .groupBy("user_name", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("events").alias("event_count"),
            F.sum("denials").alias("denied_count"),
            count_distinct(*TABLE_KEY_COLUMNS).alias("table_count"),
        )
    )


def denial_bursts(
    events: DataFrame, window_duration: timedelta = 10 * MINUTE, min_denials: int = 5
) -> DataFrame:
    """Return each user's daily peak of distinct denials in a sliding window, if at least ``min_denials``.

    Each denial starts an interval of length ``window_duration``, so the peak is the maximum number
    of overlapping intervals.
    """
    denial_keys = ["user_name", "event_id", "event_time"]
    denials = (
        events.filter(is_denied() & all_not_null(*denial_keys))
        .select(denial_keys)
        .distinct()
    )
    intervals = denials.withColumn("expires", col("event_time") + lit(window_duration))
    return (
        compute_concurrency(
            explode_boundaries(intervals, ["user_name"], "event_time", "expires", "at"),
            ["user_name"],
            "at",
        )
        .filter(col("started") > 0)
        .groupBy("user_name", col("at").cast("date").alias("event_date"))
        .agg(
            F.max("running").alias("peak_denials"),
            min_by("at", struct(-col("running"), "at")).alias("peak_at"),
            F.sum("started").alias("day_denials"),
        )
        .filter(col("peak_denials") >= min_denials)
    )


def denied_then_allowed(events: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find allowed accesses that directly follow a denial for the same user and table, with the streak length.

    Events for a hot (user, table) key are range-partitioned evenly, even if all their timestamps
    are equal. Each partition aggregates its rows into runs, and only the runs at partition
    boundaries are merged with those of adjacent partitions.
    """
    keys = ["user_name", *TABLE_KEY_COLUMNS]
    order_by = ["event_time", "doc_id"]
    accesses = events.filter(
        has_table()
        & all_not_null("user_name", "event_time")
        & col("allowed").isin(0, 1)
    )
    accesses = accesses.select(*keys, *order_by, "allowed")
    is_hot = HotKeySalter.find(accesses, keys).is_hot
    hot_accesses = (
        accesses.filter(is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn("slice", spark_partition_id())
    )
    denied_at = when(is_denied(), col("event_time"))
    partial_runs = hot_accesses.unionByName(
        accesses.filter(~is_hot), allowMissingColumns=True
    ).withColumns(
        {
            "denial_streak": 1 - col("allowed"),
            "first_denied_at": denied_at,
            "last_denied_at": denied_at,
            "grant_id": when(is_allowed(), col("doc_id")),
            "granted_at": when(is_allowed(), col("event_time")),
        }
    )
    starts_in_partition = col("slice").isNull() | (col("run") > 0)
    runs = (
        _merge_denial_runs(partial_runs, [*keys, "slice"], order_by)
        .withColumn("complete_as", when(starts_in_partition, col("grant_id")))
        .filter(col("complete_as").isNull() | (col("denial_streak") > 0))
    )
    return (
        _merge_denial_runs(runs, [*keys, "complete_as"], ["slice", "run"])
        .filter(col("granted_at") - col("last_denied_at") <= lit(max_gap))
        .withColumnsRenamed({"grant_id": "doc_id", "granted_at": "event_time"})
        .select("doc_id", *keys, "event_time", "denial_streak", "first_denied_at")
    )


def user_volume_anomalies(
    events: DataFrame, mad_threshold: float = 5, min_days: int = 5
) -> DataFrame:
    """Find days when a user's distinct event count is a high outlier by median absolute deviation (MAD)."""
    user_window = Window.partitionBy("user_name")
    deviation = col("event_count") - col("median_count")
    return (
        events.filter(all_not_null("user_name", "event_id", "event_time"))
        .groupBy("user_name", event_date())
        .agg(count_distinct("event_id").alias("event_count"))
        .withColumns(
            {
                "days": count("*").over(user_window),
                "median_count": median("event_count").over(user_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("median_deviation", median(F.abs(deviation)).over(user_window))
        .filter(deviation > mad_threshold * greatest("median_deviation", lit(1)))
        .drop("days")
    )


def _merge_denial_runs(
    partial_runs: DataFrame, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive partial runs; a run is zero or more denials and the allowed access that ends them."""
    preceding_window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_runs.withColumn("run", count("grant_id").over(preceding_window))
        .groupBy(*partition_by, "run")
        .agg(
            F.sum("denial_streak").alias("denial_streak"),
            F.min("first_denied_at").alias("first_denied_at"),
            *(
                F.max(name).alias(name)
                for name in ("last_denied_at", "grant_id", "granted_at")
            ),
        )
    )

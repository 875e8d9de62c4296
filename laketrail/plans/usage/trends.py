"""Week-over-week usage trends and day-ahead forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lit,
    make_dt_interval,
    sequence,
    try_divide,
    when,
)

from laketrail.functions.events import TABLE_KEY_COLUMNS, all_not_null, has_table
from laketrail.functions.times import WEEK, day_start
from laketrail.operators.ranking import with_descending_ranks
from laketrail.session import checkpoint_with_metrics

# Accesses are bursty, so a database's hourly pattern is unreliable until the sample is large.
# At this access count it has the same weight as the pattern pooled across all databases.
HOURLY_PATTERN_PRIOR_WEIGHT = 5_000


def table_weekly_trend(events: DataFrame) -> DataFrame:
    """Compare each table's access count and rank in the latest seven days with the previous seven."""
    latest_date = events.agg(F.max("event_time").cast("date")).scalar()
    days_ago = col("days_ago")
    weekly_counts = (
        events.filter(has_table())
        .withColumn("days_ago", datediff(latest_date, col("event_time").cast("date")))
        .filter(days_ago < 14)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            count_if(days_ago < 7).alias("week_count"),
            count_if(days_ago >= 7).alias("prior_count"),
        )
        .withColumn(
            "growth", try_divide(col("week_count") - col("prior_count"), "prior_count")
        )
    )
    return with_descending_ranks(
        weekly_counts, week_rank="week_count", prior_rank="prior_count"
    )


def access_rate_forecast(events: DataFrame) -> DataFrame:
    """Return actual, prior-week and forecast counts per database for each hour of the latest date.

    The forecast uses earlier dates only and multiplies a daily volume by an hourly pattern. Both are
    estimated from days of the same type (weekday or weekend) and shrunk toward the pooled estimate
    across all databases on those days, which reduces variance for low-volume databases.
    """
    counts = (
        events.filter(all_not_null("db_name", "event_time"))
        .groupBy(
            "db_name",
            col("event_time").cast("date").alias("day"),
            F.hour("event_time").alias("hour"),
        )
        .agg(count("*").alias("accesses"))
    )
    counts, days = checkpoint_with_metrics(counts, collect_set("day"))
    *training_days, test_day = sorted(days) or [date.max]
    similar_days = [
        day for day in training_days if _is_weekend(day) == _is_weekend(test_day)
    ] or training_days

    def sum_accesses(dates: list[date]) -> Column:
        return F.sum(when(col("day").isin(dates), col("accesses")).otherwise(0))

    db_hourly_counts = counts.groupBy("db_name", "hour").agg(
        sum_accesses([test_day]).alias("actual_count"),
        sum_accesses([test_day - WEEK]).alias("naive_count"),
        sum_accesses(similar_days).alias("own_hour"),
    )
    db_totals = (
        counts.groupBy("db_name")
        .agg(
            sum_accesses(training_days).alias("own_past"),
            sum_accesses(similar_days).alias("own_like"),
        )
        .filter(col("own_past") > 0)
    )
    # Safe to collect: at most one row per hour of the day.
    pooled_counts = (
        counts.groupBy("hour")
        .agg(sum_accesses(training_days), sum_accesses(similar_days))
        .collect()
    )
    training_total, similar_total = (
        max(1, sum(row[index] for row in pooled_counts)) for index in (1, 2)
    )
    hourly_shares = {
        hour: accesses / similar_total for hour, _, accesses in pooled_counts
    }
    pooled_share = lit([hourly_shares.get(hour, 0.0) for hour in range(24)])[
        col("hour")
    ]

    volume = (
        (col("own_like") + col("own_past") * (similar_total / training_total))
        / 2
        / max(1, len(similar_days))
    )
    hourly_pattern = (col("own_hour") + HOURLY_PATTERN_PRIOR_WEIGHT * pooled_share) / (
        col("own_like") + HOURLY_PATTERN_PRIOR_WEIGHT
    )
    return (
        db_totals.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(db_hourly_counts, ["db_name", "hour"], "left")
        .fillna(0, ["actual_count", "naive_count", "own_hour"])
        .select(
            "db_name",
            (day_start(lit(test_day)) + make_dt_interval(lit(0), "hour")).alias(
                "hour_start"
            ),
            "actual_count",
            "naive_count",
            (volume * hourly_pattern).alias("forecast_count"),
        )
    )


def _is_weekend(day: date) -> bool:
    return day.isoweekday() > 5

"""Time series analyses over consecutive metric polls.

Documents for the same poll are deduplicated by keeping the one with the highest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, max_by, when

from laketrail.functions.events import all_not_null
from laketrail.functions.times import hour_start, micros_between
from laketrail.operators.joins import lookup_join
from laketrail.operators.ranking import exact_percentiles
from laketrail.operators.series import Series
from laketrail.plans.telemetry.hosts import ALLOCATED_MB_FIELD, host_column
from laketrail.session import checkpoint_rows

HEAVY_LOAD_PCT = 80
COUNTERS = ("bytes_read", "bytes_written")


def cpu_readings(metrics: DataFrame, component: str | None = "datanode") -> DataFrame:
    """Return readings with a host, timestamp and CPU load for ``component``, or for all components if None."""
    if component is not None:
        metrics = metrics.filter(col("component") == component)
    readings = metrics.select(
        host_column(metrics), "ts", "cpu_pct", "memory_pct", "doc_id"
    )
    return readings.filter(all_not_null("host", "ts", "cpu_pct"))


def app_allocation_profile(metrics: DataFrame) -> DataFrame:
    """Compute each application's peak, last and time-weighted average memory allocation.

    Each polled value is carried forward until the next poll.
    """
    polls = metrics.select(
        col("hadoop.application.id").alias("app_id"),
        "ts",
        col(ALLOCATED_MB_FIELD).alias("mb"),
        "doc_id",
    ).filter(all_not_null("app_id", "ts") & (col("mb") >= 0))
    series = Series.over_time(["app_id"], "ts")
    return (
        series.previous(series.points(polls, _latest_by_doc_id("mb")), "mb")
        .withColumn(
            "held", micros_between(col("previous.ts"), col("ts")).cast("double")
        )
        .groupBy("app_id")
        .agg(
            count("*").alias("poll_count"),
            F.min("ts").alias("first_poll"),
            F.max("ts").alias("last_poll"),
            F.max("mb").alias("peak_mb"),
            max_by("mb", "ts").alias("last_mb"),
            (F.sum(col("previous.mb") * col("held")) / F.sum("held")).alias(
                "weighted_avg_mb"
            ),
        )
    )


def counter_deltas(metrics: DataFrame, host: Column) -> DataFrame:
    """Compute the bytes each DataNode read and wrote between consecutive polls, from ``since`` to ``ts``.

    A decrease in either counter is treated as a reset of both to zero and flagged as ``restarted``.
    """
    readings = metrics.select(
        host.alias("host"),
        "ts",
        "doc_id",
        *(f"hadoop.datanode.{name}" for name in COUNTERS),
    ).filter(all_not_null("host", "ts", *COUNTERS))
    series = Series.over_time(["host"], "ts")
    with_previous = series.previous(
        series.points(readings, *map(_latest_by_doc_id, COUNTERS)), *COUNTERS
    )

    read_reset, written_reset = (col(name) < col("previous")[name] for name in COUNTERS)
    restarted = read_reset | written_reset

    def compute_delta(name: str) -> Column:
        return (col(name) - when(restarted, 0).otherwise(col("previous")[name])).alias(
            name
        )

    return with_previous.filter(col("previous").isNotNull()).select(
        "host",
        col("previous.ts").alias("since"),
        "ts",
        *map(compute_delta, COUNTERS),
        restarted.alias("restarted"),
    )


def datanode_throughput(metrics: DataFrame) -> DataFrame:
    """Sum bytes read and written per DataNode and hour, assigning each delta to the hour of its later poll."""
    return (
        counter_deltas(metrics, host_column(metrics))
        .groupBy("host", hour_start(col("ts")).alias("hour_start"))
        .agg(
            *(F.sum(name).alias(name) for name in COUNTERS),
            count("*").alias("step_count"),
            count_if("restarted").alias("restart_count"),
        )
    )


def metric_gaps(metrics: DataFrame, gap_factor: int = 3) -> DataFrame:
    """Find polling gaps per host and component longer than ``gap_factor`` times the median poll interval."""
    keys = ["host", "component"]
    polls = metrics.select(host_column(metrics), "component", "ts").filter(
        all_not_null("host", "ts") & (col("component") != "application")
    )
    series = Series.over_time(keys, "ts")
    intervals = checkpoint_rows(
        series.previous(series.points(polls))
        .filter(col("previous").isNotNull())
        .select(
            *keys, col("previous.ts").alias("gap_start"), col("ts").alias("gap_end")
        )
        .withColumn("length", micros_between(col("gap_start"), col("gap_end")))
    )
    medians = exact_percentiles(
        intervals.groupBy(*keys, "length").count(), keys, "length", usual=50
    )
    return (
        lookup_join(intervals, medians, keys, "inner")
        .filter(col("length") > gap_factor * col("usual"))
        .select(
            *keys,
            "gap_start",
            "gap_end",
            expr("length DIV usual - 1").alias("missed_polls"),
        )
    )


def host_overload_episodes(
    metrics: DataFrame, cpu_threshold_pct: int = HEAVY_LOAD_PCT
) -> DataFrame:
    """Find runs of two or more consecutive DataNode readings at or above ``cpu_threshold_pct``.

    Only a reading below the threshold ends a run; a polling gap does not.
    """
    series = Series.over_time(["host"], "ts")
    readings = series.points(cpu_readings(metrics), _latest_by_doc_id("cpu_pct"))
    is_overloaded = col("cpu_pct") >= cpu_threshold_pct
    return (
        series.running(readings, last_calm=(F.max, when(~is_overloaded, col("ts"))))
        .filter(is_overloaded)
        .groupBy("host", "last_calm")
        .agg(
            F.min("ts").alias("episode_start"),
            F.max("ts").alias("episode_end"),
            count("*").alias("reading_count"),
            avg("cpu_pct").alias("avg_cpu_pct"),
            F.max("cpu_pct").alias("max_cpu_pct"),
        )
        .filter(col("reading_count") >= 2)
        .drop("last_calm")
    )


def _latest_by_doc_id(column: str) -> Column:
    return max_by(column, "doc_id").alias(column)

"""Host load during data access, and its attribution to users and databases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from laketrail.functions.events import TABLE_KEY_COLUMNS, has_table, is_denied
from laketrail.functions.times import HOUR, hour_start
from laketrail.operators.joins import lookup_join
from laketrail.operators.series import Series
from laketrail.plans.load.hourly import HOST_HOUR_KEYS, hourly_load, with_host_hour
from laketrail.plans.telemetry.hosts import (
    ALLOCATED_MB_FIELD,
    host_column,
    metric_column,
)
from laketrail.plans.telemetry.polls import (
    COUNTERS,
    HEAVY_LOAD_PCT,
    counter_deltas,
    cpu_readings,
)
from laketrail.session import checkpoint_rows


def activity_by_host(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return access, denial and user counts with average CPU and allocated memory per host in either input."""
    activity = events.groupBy("host").agg(
        count("*").alias("access_count"),
        count_if(is_denied()).alias("denied_count"),
        count_distinct("user_name").alias("user_count"),
    )
    usage = metrics.groupBy(host_column(metrics)).agg(
        count("*").alias("metric_count"),
        avg("cpu_pct").alias("avg_cpu_pct"),
        avg(ALLOCATED_MB_FIELD).alias("avg_allocated_mb"),
    )
    return (
        activity.join(usage, "host", "full")
        .filter(col("host").isNotNull())
        .fillna(0, ["access_count", "denied_count", "user_count", "metric_count"])
    )


def load_during_access(
    events: DataFrame,
    metrics: DataFrame,
    busy_factor: float = 1.5,
    cpu_threshold_pct: int = HEAVY_LOAD_PCT,
) -> DataFrame:
    """Find overloaded data node hours with at least ``busy_factor`` times the node's average table accesses."""
    host_window = Window.partitionBy("host")
    access_count = col("access_count")
    is_busy = access_count * count("*").over(host_window) >= busy_factor * F.sum(
        access_count
    ).over(host_window)
    busy_hours = (
        with_host_hour(events.filter(has_table()))
        .groupBy(HOST_HOUR_KEYS)
        .agg(
            count("*").alias("access_count"),
            count_distinct(*TABLE_KEY_COLUMNS).alias("table_count"),
        )
        .withColumn("is_busy", is_busy)
        .filter("is_busy")
    )
    return busy_hours.join(
        _overloaded_hours(metrics, cpu_threshold_pct), HOST_HOUR_KEYS
    ).select(
        *HOST_HOUR_KEYS, "access_count", "table_count", col("cpu").alias("avg_cpu_pct")
    )


def user_load_attribution(
    events: DataFrame, metrics: DataFrame, cpu_threshold_pct: int = HEAVY_LOAD_PCT
) -> DataFrame:
    """Attribute each overloaded host-hour to its users in proportion to their access counts."""
    overloaded = _overloaded_hours(metrics, cpu_threshold_pct).select(HOST_HOUR_KEYS)
    per_user = checkpoint_rows(
        lookup_join(with_host_hour(events), overloaded, HOST_HOUR_KEYS, "left_semi")
        .groupBy(*HOST_HOUR_KEYS, "user_name")
        .agg(count("*").alias("own"))
    )
    per_hour = per_user.groupBy(HOST_HOUR_KEYS).agg(F.sum("own").alias("everyone"))
    shares = lookup_join(per_user, per_hour, HOST_HOUR_KEYS, "inner")
    totals = events.groupBy("user_name").agg(count("*").alias("all_events"))
    return (
        shares.unionByName(totals, allowMissingColumns=True)
        .groupBy("user_name")
        .agg(
            F.sum("all_events").alias("event_count"),
            F.sum("own").alias("overloaded_events"),
            count("own").alias("overloaded_hours"),
            F.sum(col("own") / col("everyone")).alias("attributed_hours"),
        )
        .filter(col("overloaded_hours") > 0)
    )


def load_at_access(
    events: DataFrame, metrics: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """As-of join each event to its host's latest data node reading, or null if older than ``max_age``."""
    reading = struct(col("ts").alias("reading_ts"), "cpu_pct", "memory_pct")
    readings = (
        cpu_readings(metrics)
        .groupBy("host", col("ts").alias("event_time"))
        .agg(max_by(reading, "doc_id").alias("reading"))
    )
    is_fresh = col("event_time") - col("reading.reading_ts") <= lit(max_age)
    return (
        Series.over_time(["host"], "event_time")
        .as_of(events, readings, "reading")
        .withColumn("reading", when(is_fresh, col("reading")))
        .select(*events.columns, "reading.*")
    )


def unaudited_host_hours(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Sum the bytes each data node transferred in poll intervals with no audit event for that host.

    Intervals are grouped by the hour of the later poll; ``silent_from`` is the earliest interval start.
    Host names are lowercased for both the join and the output.
    """
    deltas = counter_deltas(metrics, lower(host_column(metrics))).filter(
        greatest(*COUNTERS) > 0
    )
    audits = (
        events.select(lower("host").alias("host"), col("event_time").alias("ts"))
        .dropna()
        .distinct()
    )
    return (
        Series.over_time(["host"], "ts")
        .as_of(
            checkpoint_rows(deltas),
            audits.withColumn("last_audit", col("ts")),
            "last_audit",
        )
        .filter(col("last_audit").isNull() | (col("last_audit") < col("since")))
        .groupBy("host", hour_start(col("ts")).alias("hour_start"))
        .agg(
            *(F.sum(name).alias(name) for name in COUNTERS),
            F.min("since").alias("silent_from"),
        )
    )


def database_load_by_host(
    events: DataFrame, metrics: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return each database's access count and share per host, with the host's average CPU and log count."""
    accesses = checkpoint_rows(
        events.groupBy("host", "db_name").agg(count("*").alias("access_count"))
    )
    cpu = metrics.groupBy(host_column(metrics)).agg(
        avg(metric_column(metrics, "cpu_pct")).alias("avg_cpu_pct")
    )
    host_stats = (
        accesses.groupBy("host")
        .agg(F.sum("access_count").alias("host_accesses"))
        .join(cpu, "host", "left")
        .join(
            logs.groupBy(host_column(logs)).agg(count("*").alias("log_count")),
            "host",
            "left",
        )
    )
    # Wrap the join key in a struct for a null-safe join, so a null host also matches its total.
    accesses, host_stats = (
        df.withColumn("host", struct("host")) for df in (accesses, host_stats)
    )
    share = (col("access_count") / col("host_accesses")).alias("host_share")
    return lookup_join(accesses, host_stats, ["host"]).select(
        "host.host", "db_name", "access_count", share, "avg_cpu_pct", "log_count"
    )


def _overloaded_hours(metrics: DataFrame, cpu_threshold_pct: int) -> DataFrame:
    return hourly_load(cpu_readings(metrics)).filter(col("cpu") >= cpu_threshold_pct)

"""Correlation and regression analysis of hourly activity and load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    all_not_null,
    has_table,
    is_denied,
    is_error,
    is_read,
    is_write,
)
from laketrail.functions.statistics import (
    to_wide_integer,
    pearson_correlation,
    has_multiple_values,
    zero_if_negligible,
)
from laketrail.functions.times import HOUR, hour_start, time_bucket
from laketrail.operators.joins import lookup_join
from laketrail.plans.load.hourly import HOST_HOUR_KEYS, hourly_load, with_host_hour
from laketrail.plans.telemetry.hosts import host_column
from laketrail.plans.telemetry.polls import cpu_readings
from laketrail.session import checkpoint_rows

GC_PAUSE_FIELD = "hadoop.namenode.gc_pause_ms"


def gc_denial_correlation(
    events: DataFrame, metrics: DataFrame, max_lag_hours: int = 3
) -> DataFrame:
    """Cross-correlate hourly name node GC pauses with denials up to ``max_lag_hours`` earlier or later."""
    pauses = metrics.filter(all_not_null("ts", GC_PAUSE_FIELD)).select(
        "ts", GC_PAUSE_FIELD, lit(False)
    )
    accesses = events.filter(all_not_null("event_time")).select(
        "event_time", lit(0), is_denied()
    )
    hourly_totals = checkpoint_rows(
        pauses.union(accesses)
        .toDF("time", "pause", "denied")
        .groupBy(time_bucket(col("time"), HOUR).alias("hour"))
        .agg(F.sum("pause").alias("pause"), count_if("denied").alias("denials"))
    )
    lag_hours = explode(sequence(lit(-max_lag_hours), lit(max_lag_hours))).alias(
        "lag_hours"
    )
    coefficients = (
        hourly_totals.select("hour", "pause", lag_hours)
        .withColumn("hour", col("hour") + col("lag_hours"))
        .join(hourly_totals.select("hour", "denials"), "hour")
        .groupBy("lag_hours")
        .agg(
            count("*").alias("hour_count"),
            pearson_correlation("pause", "denials").alias("correlation"),
        )
    )
    lags = events.sparkSession.range(1).select(lag_hours)
    return lags.join(coefficients, "lag_hours", "left").fillna(0, ["hour_count"])


def table_pressure_correlation(
    events: DataFrame, metrics: DataFrame, min_accesses: int = 20
) -> DataFrame:
    """Correlate each table's hourly accesses on a data node with that node's CPU and memory usage.

    The series cover every hour with metrics for the node. Hours with no accesses contribute zero to
    the sum of access count times centred load, so they are never materialised.
    """
    resources = ("cpu", "memory")
    host_window = Window.partitionBy("host")
    load = hourly_load(cpu_readings(metrics).filter(all_not_null("memory_pct")))

    def standardise(name: str) -> Column:
        z_score = try_divide(
            col(name) - avg(name).over(host_window), stddev_pop(name).over(host_window)
        )
        return when(
            F.min(name).over(host_window) < F.max(name).over(host_window), z_score
        ).alias(name)

    load = load.select(
        *HOST_HOUR_KEYS,
        count("*").over(host_window).alias("hours"),
        *map(standardise, resources),
    )
    accesses = (
        with_host_hour(events.filter(has_table()))
        .groupBy(*HOST_HOUR_KEYS, *TABLE_KEY_COLUMNS)
        .count()
    )
    scaled_stddev = sqrt(_scaled_covariance("count", "count", F.max("hours")))

    def compute_correlation(name: str) -> Column:
        return zero_if_negligible(
            try_divide(F.sum(col("count") * col(name)), scaled_stddev)
        )

    return (
        lookup_join(accesses, load, HOST_HOUR_KEYS, "inner")
        .groupBy(*TABLE_KEY_COLUMNS, "host")
        .agg(
            F.sum("count").alias("access_count"),
            F.max("hours").alias("hour_count"),
            *(
                compute_correlation(name).alias(f"{name}_correlation")
                for name in resources
            ),
        )
        .filter(col("access_count") >= min_accesses)
    )


def log_load_correlation(logs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Correlate each host's hourly log volume and error count with its CPU load."""
    hourly_logs = logs.groupBy(
        host_column(logs), hour_start(col("ts")).alias("hour_start")
    ).agg(count("*").alias("logs"), count_if(is_error()).alias("errors"))
    return (
        hourly_load(cpu_readings(metrics, component=None))
        .join(hourly_logs, HOST_HOUR_KEYS, "left")
        .fillna(0, ["logs", "errors"])
        .groupBy("host")
        .agg(
            count("*").alias("hour_count"),
            F.sum("logs").alias("log_count"),
            F.sum("errors").alias("error_count"),
            pearson_correlation("logs", "cpu").alias("volume_correlation"),
            pearson_correlation("errors", "cpu").alias("error_correlation"),
        )
    )


def host_load_model(
    events: DataFrame, metrics: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Fit a least-squares regression of hourly CPU load on hourly reads and writes for each data node.

    All nodes are fitted in one aggregation by solving the normal equations in closed form. The
    fit is null if it is not unique, the load is constant, or there are fewer than ``min_hours`` hours.
    """
    traffic = (
        with_host_hour(events)
        .groupBy(HOST_HOUR_KEYS)
        .agg(count_if(is_read()).alias("reads"), count_if(is_write()).alias("writes"))
    )
    hour_count = count("*")
    # Variances and covariances of reads (r), writes (w) and load (y), scaled by hour_count squared.
    moments = (
        hourly_load(cpu_readings(metrics))
        .join(traffic, HOST_HOUR_KEYS, "left")
        .fillna(0, ["reads", "writes"])
        .groupBy("host")
        .agg(
            hour_count.alias("hour_count"),
            has_multiple_values("cpu").alias("load_varies"),
            *(avg(name).alias(f"mean_{name}") for name in ("reads", "writes", "cpu")),
            _scaled_covariance("reads", "reads", hour_count).alias("rr"),
            _scaled_covariance("reads", "writes", hour_count).alias("rw"),
            _scaled_covariance("writes", "writes", hour_count).alias("ww"),
            (covar_pop("reads", "cpu") * hour_count * hour_count).alias("ry"),
            (covar_pop("writes", "cpu") * hour_count * hour_count).alias("wy"),
            (var_pop("cpu") * hour_count * hour_count).alias("yy"),
        )
    )
    rr, rw, ww, ry, wy, yy = map(col, ("rr", "rw", "ww", "ry", "wy", "yy"))
    determinant = rr * ww - rw * rw
    can_fit = (
        (col("hour_count") >= min_hours)
        & col("load_varies")
        & (determinant > 1e-14 * rr * ww)
    )
    slopes = moments.withColumns(
        {
            "per_read": when(can_fit, (ww * ry - rw * wy) / determinant),
            "per_write": when(can_fit, (rr * wy - rw * ry) / determinant),
        }
    )
    per_read = col("per_read")
    per_write = col("per_write")
    fit = {
        "intercept": col("mean_cpu")
        - per_read * col("mean_reads")
        - per_write * col("mean_writes"),
        "per_read": per_read,
        "per_write": per_write,
        "r_squared": try_divide(per_read * ry + per_write * wy, yy),
    }
    return slopes.select(
        "host", "hour_count", *(zero_if_negligible(v).alias(n) for n, v in fit.items())
    )


def _scaled_covariance(x: str, y: str, sample_size: Column) -> Column:
    """Aggregate the covariance of two count columns, scaled by ``sample_size`` squared.

    Missing rows count as 0. Integer arithmetic makes the result exactly 0 for a constant series.
    """
    return (
        to_wide_integer(sample_size) * F.sum(to_wide_integer(x) * to_wide_integer(y))
        - to_wide_integer(F.sum(x)) * to_wide_integer(F.sum(y))
    ).cast("double")

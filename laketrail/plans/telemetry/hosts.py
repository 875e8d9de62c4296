"""Resource usage per host, computed from polled metric documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, percentile_approx, try_divide

from laketrail.functions.schema import get_column_or_null

# Nested field paths in metric and log documents.
HOST_FIELD = "host.name"
ALLOCATED_MB_FIELD = "hadoop.application.allocated.mb"
ALLOCATED_VCORES_FIELD = "hadoop.application.allocated.v_cores"

AVERAGED_METRICS = {
    "allocated_mb": ALLOCATED_MB_FIELD,
    "allocated_vcores": ALLOCATED_VCORES_FIELD,
    "cpu_pct": "cpu_pct",
}


def host_column(documents: DataFrame) -> Column:
    """Return the host name aliased as ``host``, or null if the field is not in the schema."""
    return get_column_or_null(documents.schema, HOST_FIELD, "string").alias("host")


def metric_column(documents: DataFrame, field_path: str) -> Column:
    """Return a numeric field, or null if it is not in the schema."""
    return get_column_or_null(documents.schema, field_path, "bigint")


def host_summary(metrics: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    """Compute the mean allocated memory and vcores and the log document count per host.

    The ``log_count`` column is always present, and is null for hosts without logs.
    """
    summary = metrics.groupBy(host_column(metrics)).agg(
        avg(metric_column(metrics, ALLOCATED_MB_FIELD)).alias("avg_allocated_mb"),
        avg(metric_column(metrics, ALLOCATED_VCORES_FIELD)).alias(
            "avg_allocated_vcores"
        ),
    )
    if logs is None:
        return summary.withColumn("log_count", lit(None).cast("bigint"))
    log_counts = logs.groupBy(host_column(logs)).agg(count("*").alias("log_count"))
    return summary.join(log_counts, "host", "left")


def load_sums(metrics: DataFrame) -> list[Column]:
    """Return additive partial aggregates (sums and counts) of the metrics, for use with ``load_means``."""
    aggregates = [count("*").alias("doc_count")]
    for name, field_path in AVERAGED_METRICS.items():
        value = metric_column(metrics, field_path).cast("double")
        aggregates += [
            F.sum(value).alias(f"sum_{name}"),
            count(value).alias(f"count_{name}"),
        ]
    return aggregates


def load_means() -> list[Column]:
    """Return the document count and the mean allocation and CPU load, derived from ``load_sums``."""
    means = [
        try_divide(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
        for name in AVERAGED_METRICS
    ]
    return [col("doc_count"), *means]


def rolling_host_metrics(
    metrics: DataFrame, window_minutes: int = 60, step_minutes: int = 15
) -> DataFrame:
    """Aggregate allocation and CPU load per host and component over sliding windows.

    Documents are pre-aggregated per step, so only the partial aggregates are replicated across windows.
    """
    if window_minutes % step_minutes:
        raise ValueError("The window must be a whole number of steps")
    slide_duration = f"{step_minutes} minutes"
    partial_aggs = metrics.groupBy(
        host_column(metrics), "component", F.window("ts", slide_duration).alias("step")
    ).agg(F.max("cpu_pct").alias("max_cpu_pct"), *load_sums(metrics))
    sum_columns = partial_aggs.drop("host", "component", "step", "max_cpu_pct").columns
    window = F.window("step.start", f"{window_minutes} minutes", slide_duration)
    return (
        partial_aggs.groupBy("host", "component", window)
        .agg(
            F.max("max_cpu_pct").alias("max_cpu_pct"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(
            "host",
            "component",
            "window_start",
            "window_end",
            *load_means(),
            "max_cpu_pct",
        )
    )


def allocation_percentiles(metrics: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 of valid memory allocations per host, with relative rank error ``1 / accuracy``."""
    allocations = metrics.select(
        host_column(metrics), col(ALLOCATED_MB_FIELD).alias("mb")
    ).filter(col("mb") >= 0)
    percentiles = (50, 95, 99)
    return (
        allocations.groupBy("host")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("mb", [p / 100 for p in percentiles], accuracy).alias(
                "estimates"
            ),
            F.max("mb").alias("max_mb"),
        )
        .select(
            "host",
            "value_count",
            *(
                col("estimates")[index].alias(f"p{p}_mb")
                for index, p in enumerate(percentiles)
            ),
            "max_mb",
        )
    )

"""Resource accounting and reconciliation, joining audit events to applications on ``app_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    has_table,
    is_allowed,
    is_denied,
)
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.operators.ranking import with_descending_ranks
from laketrail.session import checkpoint_rows

USAGE_COLUMNS = ("memory_seconds", "vcore_seconds")
FAILED_STATUSES = ("FAILED", "KILLED")


def heavy_consumers(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Aggregate application counts and resource usage per user, ranked by memory usage.

    An application's full usage is attributed once to each of its users, regardless of event count.
    """
    app_events = events.filter(col("app_id").isNotNull())
    user_apps = app_events.groupBy("user_name", "app_id").agg(
        count("*").alias("accesses")
    )
    totals = (
        lookup_join(
            user_apps, _select_usage(apps), ["app_id"], "inner", like=app_events
        )
        .groupBy("user_name")
        .agg(
            F.sum("accesses").alias("access_count"),
            count("*").alias("app_count"),
            *(F.sum(name).alias(name) for name in USAGE_COLUMNS),
        )
    )
    return with_descending_ranks(totals, memory_rank="memory_seconds")


def table_compute_cost(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Allocate each application's resource usage to tables in proportion to its granted accesses.

    Applications with no granted table access go to one row with null table keys, so totals reconcile.
    """
    accesses = events.filter(has_table() & is_allowed() & col("app_id").isNotNull())
    table_counts = checkpoint_rows(
        accesses.groupBy("app_id", *TABLE_KEY_COLUMNS).agg(count("*").alias("accesses"))
    )
    app_totals = table_counts.groupBy("app_id").agg(
        F.sum("accesses").alias("app_accesses")
    )
    usage_lookup = Lookup.store(
        _select_usage(apps).join(app_totals, "app_id", "left"), ["app_id"]
    )
    allocated = usage_lookup.join(table_counts, "inner")
    unallocated = usage_lookup.rows.filter(col("app_accesses").isNull())
    share = coalesce(col("accesses") / col("app_accesses"), lit(1.0))
    return (
        allocated.unionByName(unallocated, allowMissingColumns=True)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            count("*").alias("app_count"),
            *(F.sum(col(name) * share).alias(name) for name in USAGE_COLUMNS),
        )
    )


def reconcile(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Count events per application and reconciliation finding, including applications with no events."""
    app_events = events.filter(col("app_id").isNotNull()).select(
        "app_id", "doc_id", "event_time", "user_name"
    )
    runs = apps.select(
        "app_id", "started_at", "finished_at", col("user_name").alias("owner")
    )
    event_time = col("event_time")
    finding = (
        when(col("started_at").isNull(), "unknown_app")
        .when(event_time.isNull(), "no_time")
        .when(
            (event_time < col("started_at")) | (event_time >= col("finished_at")),
            "outside_run",
        )
        .when(col("user_name") != col("owner"), "other_user")
        .otherwise("ok")
    )
    classified = lookup_join(app_events, runs, ["app_id"]).select(
        "app_id", finding.alias("finding"), "doc_id"
    )
    no_event_placeholders = apps.select("app_id", lit("no_events").alias("finding"))
    return (
        classified.unionByName(no_event_placeholders, allowMissingColumns=True)
        .groupBy("app_id", "finding")
        .agg(
            count("doc_id").alias("event_count"), F.min("doc_id").alias("first_doc_id")
        )
        .withColumn("findings", count("*").over(Window.partitionBy("app_id")))
        .filter((col("event_count") > 0) | (col("findings") == 1))
        .drop("findings")
    )


def failures_by_denial(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute per-queue failure rates for finished applications with and without an access denial."""
    denied_apps = (
        events.filter(is_denied())
        .select("app_id", lit(True).alias("was_denied"))
        .distinct()
    )
    is_failed = col("final_status").isin(*FAILED_STATUSES)
    return (
        apps.filter(col("finished_at").isNotNull())
        .join(denied_apps, "app_id", "left")
        .fillna({"was_denied": False, "memory_seconds": 0})
        .groupBy("queue_name", "was_denied")
        .agg(
            count("*").alias("app_count"),
            count_if(is_failed).alias("failed_count"),
            (count_if(is_failed) / count("*")).alias("failure_rate"),
            F.sum(when(is_failed, col("memory_seconds")).otherwise(0)).alias(
                "lost_memory_seconds"
            ),
        )
    )


def _select_usage(apps: DataFrame) -> DataFrame:
    return apps.select("app_id", *USAGE_COLUMNS).fillna(0, list(USAGE_COLUMNS))

"""Application concurrency and incident overlap over time.

An application runs over the half-open interval ``[started_at, finished_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, struct

from laketrail.functions.events import TABLE_KEY_COLUMNS, all_not_null
from laketrail.functions.times import day_start
from laketrail.operators.intervals import (
    explode_boundaries,
    compute_concurrency,
    overlap_join,
)
from laketrail.operators.series import Series

RUN_INTERVAL_COLUMNS = ("started_at", "finished_at")


def apps_running_at_access(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Count the applications running at each database or table access, in total and for the accessing user.

    To avoid a range join between accesses and applications, a sweep line over start and end times
    computes concurrency, which each access then looks up with an as-of join.
    """
    is_valid_access = (
        col("event_time").isNotNull() & coalesce(*TABLE_KEY_COLUMNS).isNotNull()
    )
    enriched = accesses = events.filter(is_valid_access).select(
        "doc_id", *TABLE_KEY_COLUMNS, "event_time", "user_name"
    )
    for count_col, keys in (("running_apps", []), ("own_apps", ["user_name"])):
        deltas = explode_boundaries(
            apps.filter(all_not_null(*keys)), keys, *RUN_INTERVAL_COLUMNS, "event_time"
        )
        concurrency = compute_concurrency(deltas, keys, "event_time").withColumnRenamed(
            "running", count_col
        )
        enriched = Series.over_time(keys, "event_time").as_of(
            enriched, concurrency, count_col, like=accesses
        )
    return enriched.fillna(0, ["running_apps", "own_apps"]).drop("user_name")


def apps_during_incident(incidents: DataFrame, apps: DataFrame) -> DataFrame:
    """Join each incident to the applications that ran during it, with their overlap interval."""
    return overlap_join(
        apps, RUN_INTERVAL_COLUMNS, incidents, ("opened_at", "closed_at")
    ).select(
        "incident_id",
        "app_id",
        "user_name",
        "queue_name",
        greatest("started_at", "opened_at").alias("overlap_start"),
        least("finished_at", "closed_at").alias("overlap_end"),
    )


def peak_concurrent_apps(apps: DataFrame) -> DataFrame:
    """Return peak concurrency and when it was first reached, for each queue and date with an application start."""
    deltas = explode_boundaries(apps, ["queue_name"], *RUN_INTERVAL_COLUMNS, "at")
    # The peak may come from applications carried over from the previous day, so evaluate midnight too.
    day_starts = apps.select("queue_name", day_start(col("started_at")), lit(0))
    return (
        compute_concurrency(deltas.union(day_starts), ["queue_name"], "at")
        .groupBy("queue_name", col("at").cast("date").alias("run_date"))
        .agg(
            F.sum("started").alias("started_count"),
            F.max("running").alias("peak_running"),
            min_by("at", struct(-col("running"), "at")).alias("peak_at"),
        )
        .filter(col("started_count") > 0)
    )

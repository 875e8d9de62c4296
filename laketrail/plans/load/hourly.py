"""Helpers for aggregating events and metrics by host and hour to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from laketrail.functions.events import all_not_null
from laketrail.functions.times import hour_start

HOST_HOUR_KEYS = ["host", "hour_start"]


def hourly_load(readings: DataFrame) -> DataFrame:
    """Aggregate CPU readings into average ``cpu`` and ``memory`` usage per host and hour."""
    return readings.groupBy("host", hour_start(col("ts")).alias("hour_start")).agg(
        avg("cpu_pct").alias("cpu"), avg("memory_pct").alias("memory")
    )


def with_host_hour(events: DataFrame) -> DataFrame:
    """Drop audit events with a null host or event time, and add ``hour_start``."""
    valid_events = events.filter(all_not_null("host", "event_time"))
    return valid_events.withColumn("hour_start", hour_start(col("event_time")))

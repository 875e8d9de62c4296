"""Daily summaries that are updated incrementally with each load of events.

A load rewrites only the date partitions it has events for, including late-arriving ones. Events
from earlier loads are never reread, and load numbers that were already applied are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from laketrail.functions.events import TABLE_KEY_COLUMNS, event_date
from laketrail.plans.usage import sketches
from laketrail.plans.usage.summaries import user_resource_summary
from laketrail.sources.snapshots import SnapshotTable


class DailySummary:
    """Access counts per event date, user and table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, partition_by="event_date")

    def merge(self, events: DataFrame, load_no: int) -> None:
        """Aggregate a load of events and merge it into the summary."""
        counts = user_resource_summary(
            events.select("event_time", "user_name", *TABLE_KEY_COLUMNS), [event_date()]
        )
        self._table.merge(
            counts.withColumn("last_load", lit(load_no)), _add_up, f"load-{load_no}"
        )

    def read(self) -> DataFrame:
        """Return the summary of all merged loads."""
        return self._table.read()


class DailySketches:
    """Cardinality sketches of users and paths per database and event date, a few kilobytes each."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, partition_by="event_date")

    def merge(self, events: DataFrame, load_no: int) -> None:
        """Merge a load of events into the stored sketches."""
        self._table.merge(
            sketches.daily_sketches(events), sketches.combined, f"load-{load_no}"
        )

    def rolling_distinct(self, days: int = 7) -> DataFrame:
        """Estimate distinct users and paths over a rolling window of ``days``, using only stored sketches."""
        return sketches.rolling_distinct(self._table.read(), days)


def _add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_date", "user_name", *TABLE_KEY_COLUMNS).agg(
        F.sum("access_count").alias("access_count"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.max("last_load").alias("last_load"),
    )

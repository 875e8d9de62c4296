"""Date-based retention for the audit index, with a daily summary that preserves expired history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from laketrail.functions.events import TABLE_KEY_COLUMNS, event_date
from laketrail.jobs.daily import DailySummary
from laketrail.sources.snapshots import NULL_PARTITION, SnapshotTable


class RetainedIndex:
    """Maintain ``<path>/events``, partitioned by event date, and ``<path>/summary``.

    Events are merged into the summary before they are written, so no partition can expire
    unsummarised. Every step is safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.events = SnapshotTable(spark, f"{path}/events", partition_by="event_date")
        self.summary = DailySummary(spark, f"{path}/summary")

    def add(self, documents: DataFrame, load_no: int) -> None:
        """Summarise a load of events and append it with all columns. Idempotent per ``load_no``."""
        self.summary.merge(documents, load_no)
        self.events.append(
            documents.drop("event_date").select("*", event_date()), f"load-{load_no}"
        )

    def expire(self, retention_days: int, as_of_date: date) -> list[str]:
        """Drop partitions dated ``retention_days`` or more before ``as_of_date``, keeping undated events.

        No rows are read or rewritten. Expired directories written by this instance are deleted. Those from
        earlier runs are also dropped from the index, and their paths are returned for the storage owner to delete.
        """
        cutoff_date = as_of_date - timedelta(days=retention_days)
        date_partitions = self.events.partitions() - {NULL_PARTITION}
        self.events.drop_partitions(
            {
                name
                for name in date_partitions
                if date.fromisoformat(name) <= cutoff_date
            }
        )
        self.events.delete_own_superseded_folders()
        return self.events.superseded_folders()

    def summary_with_stored_counts(self) -> DataFrame:
        """Return the daily summary with each row's count of events still in the index."""
        keys = ["event_date", "user_name", *TABLE_KEY_COLUMNS]
        measures = ["access_count", "first_event", "last_event"]
        stored_counts = (
            self.events.read().groupBy(keys).agg(count("*").alias("stored_count"))
        )
        return (
            self.summary.read()
            .unionByName(stored_counts, allowMissingColumns=True)
            .groupBy(keys)
            .agg(*(F.max(name).alias(name) for name in (*measures, "stored_count")))
            .fillna(0, ["stored_count"])
        )

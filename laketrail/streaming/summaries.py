"""Streaming jobs that incrementally update summary reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from laketrail.functions.events import TABLE_KEY_COLUMNS
from laketrail.functions.times import HOUR, hour_start
from laketrail.plans.telemetry.hosts import host_column, load_means, load_sums
from laketrail.plans.usage.summaries import user_resource_summary
from laketrail.sources.snapshots import KeyedTable, SnapshotTable
from laketrail.streaming.base import StreamingJob


class UserResourceStream(StreamingJob):
    """Upserts per-user resource access statistics into ``summary``. Late events are never dropped."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.summary = KeyedTable(
            spark, f"{output}/summary", ["user_name", *TABLE_KEY_COLUMNS]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return user_resource_summary(
            events.select("event_time", "user_name", *TABLE_KEY_COLUMNS)
        )

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        self.summary.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.summary.read()


class HostSummaryStream(StreamingJob):
    """Aggregates allocation and load per host into ``hourly`` and routes late records to ``set_aside``.

    Lateness is based on each record's event and index timestamps rather than a watermark, so it
    is independent of the rest of the batch. ``hourly`` stores sums and counts partitioned by date:
    a batch rewrites only the affected partitions, and the job needs no other state.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_delay: timedelta = 2 * HOUR
    ) -> None:
        super().__init__(spark, output)
        self._max_delay = max_delay
        self.hourly = SnapshotTable(
            spark, f"{output}/hourly", partition_by="metric_date"
        )
        self.set_aside = SnapshotTable(spark, f"{output}/set_aside")

    def write(self, batch_df: DataFrame, batch_id: str) -> None:
        is_late = col("ts").isNull() | (
            col("indexed_at") - col("ts") > lit(self._max_delay)
        )
        hourly_sums = (
            batch_df.filter(~is_late)
            .groupBy(host_column(batch_df), hour_start(col("ts")).alias("hour_start"))
            .agg(*load_sums(batch_df))
            .withColumn("metric_date", col("hour_start").cast("date"))
        )
        self.hourly.merge(hourly_sums, self._add_up, batch_id)
        self.set_aside.append(batch_df.filter(is_late), batch_id)

    def read(self) -> DataFrame:
        return self.hourly.read().select("host", "hour_start", *load_means())

    @staticmethod
    def _add_up(sums: DataFrame) -> DataFrame:
        keys = ["host", "hour_start", "metric_date"]
        return sums.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in sums.columns if name not in keys)
        )

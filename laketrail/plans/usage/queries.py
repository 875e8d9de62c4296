"""Usage queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.naming.queries import enrich_events
from laketrail.plans.usage import ageing, sketches, summaries, trends
from laketrail.session import write_scratch_table
from laketrail.sources.tables import DataFolder, read_table


def user_resource_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the access count and the first and last access time per user and table."""
    return summaries.user_resource_summary(read_table(spark, data_dir, "audit_index"))


def raw_user_resource_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarize accesses per user and table directly from raw, unindexed events."""
    return summaries.user_resource_summary(enrich_events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: DataFolder, count: int = 10) -> DataFrame:
    """Return the users with the most audit events."""
    return summaries.top_users(read_table(spark, data_dir, "audit_index"), count)


def resource_access_frequency(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count events per database and table, most accessed first."""
    return summaries.resource_access_frequency(
        read_table(spark, data_dir, "audit_index")
    )


def read_write_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count reads and writes per user and table."""
    return summaries.read_write_summary(read_table(spark, data_dir, "audit_index"))


def hourly_access_rate(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count accesses, denials and users per database and hour, with the hour-over-hour change."""
    return summaries.hourly_access_rate(read_table(spark, data_dir, "audit_index"))


def access_rollup(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count events and distinct users per table, per database and overall."""
    return summaries.access_rollup(read_table(spark, data_dir, "audit_index"))


def top_users_per_table(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each table's top three users and their share of its accesses."""
    return summaries.top_users_per_table(read_table(spark, data_dir, "audit_index"))


def folder_heat(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Roll up access counts through the folder hierarchy, including unmapped folders."""
    return summaries.folder_heat(read_table(spark, data_dir, "audit_index"))


def table_weekly_trend(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute the week-over-week change in accesses per table."""
    return trends.table_weekly_trend(read_table(spark, data_dir, "audit_index"))


def access_rate_forecast(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return a day-ahead forecast of each database's hourly accesses alongside the actual counts."""
    return trends.access_rate_forecast(read_table(spark, data_dir, "audit_index"))


def approx_distinct_users(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Estimate distinct users and paths per database over a rolling week from stored daily sketches."""
    daily_sketches = sketches.daily_sketches(read_table(spark, data_dir, "audit_index"))
    return sketches.rolling_distinct(
        write_scratch_table(daily_sketches, "daily-sketches")
    )


def approx_hot_paths(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the files and folders that account for at least 0.1% of all accesses."""
    return sketches.hot_paths(read_table(spark, data_dir, "audit_index"))


def partition_read_age(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Report the age of each table's date partitions at read time to identify cold storage candidates."""
    return ageing.partition_read_age(read_table(spark, data_dir, "audit_index"))

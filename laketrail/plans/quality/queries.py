"""Audit trail data quality queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.quality import index, lines
from laketrail.sources.tables import DataFolder, read_table


def event_time_parse(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Parse each audit line's service-specific time field and format into a UTC timestamp."""
    timestamped = lines.with_event_time(read_table(spark, data_dir, "audit_lines"))
    return timestamped.select("file_path", "line_no", "time_field", "event_time")


def audit_field_census(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Profile the fields in the audit files: their types, counts and the first file containing each."""
    return lines.field_census(read_table(spark, data_dir, "audit_lines"))


def ingest_lag_report(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Report the ingestion lag of audit events per service and day."""
    return index.ingest_lag_report(read_table(spark, data_dir, "audit_index"))


def user_spelling_variants(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find accounts with multiple user name spellings and count the events for each variant."""
    return index.user_spelling_variants(read_table(spark, data_dir, "audit_index"))


def audit_review_sample(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Sample up to 20 allowed and 20 denied accesses per database for manual review."""
    events = read_table(spark, data_dir, "audit_index")
    return index.stratified_sample(
        events.select(
            "doc_id", "db_name", "allowed", "user_name", "table_name", "event_time"
        )
    )

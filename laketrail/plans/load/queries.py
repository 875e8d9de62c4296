"""Queries that compare audit activity with cluster load, using the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.load import activity, correlations
from laketrail.sources.tables import DataFolder, read_tables


def activity_by_host(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarise audit activity and resource usage per host."""
    return activity.activity_by_host(*_events_and_metrics(spark, data_dir))


def datanode_load_during_access(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find data nodes that were under heavy load during hours of frequent table access."""
    return activity.load_during_access(*_events_and_metrics(spark, data_dir))


def user_load_attribution(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Attribute overloaded host-hours to users."""
    return activity.user_load_attribution(*_events_and_metrics(spark, data_dir))


def load_at_access(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each audit event with its host's latest load reading as of the event time."""
    events, metrics = _events_and_metrics(spark, data_dir)
    return activity.load_at_access(
        events.select("doc_id", "host", "event_time"), metrics
    )


def unaudited_host_hours(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find possible audit coverage gaps, where data nodes transferred data without audit events."""
    return activity.unaudited_host_hours(*_events_and_metrics(spark, data_dir))


def gc_denial_correlation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Correlate name node GC pauses with denials, in the same hour and at hourly lags."""
    return correlations.gc_denial_correlation(*_events_and_metrics(spark, data_dir))


def table_pressure_correlation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Correlate table activity with CPU and memory pressure on each data node."""
    return correlations.table_pressure_correlation(
        *_events_and_metrics(spark, data_dir)
    )


def log_load_correlation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Correlate log volume and error counts with CPU load per host."""
    return correlations.log_load_correlation(
        *read_tables(spark, data_dir, "log_docs", "metric_docs")
    )


def host_load_model(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Fit a linear regression of each data node's CPU load on its reads and writes."""
    return correlations.host_load_model(*_events_and_metrics(spark, data_dir))


def _events_and_metrics(spark: SparkSession, data_dir: DataFolder) -> list[DataFrame]:
    return read_tables(spark, data_dir, "audit_index", "metric_docs")

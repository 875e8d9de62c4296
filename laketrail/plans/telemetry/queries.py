"""Metric and log queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.telemetry import hosts, logs, polls, templates
from laketrail.sources.tables import DataFolder, read_table, read_tables


def rolling_host_metrics(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Aggregate metrics by host and component over one-hour windows that slide every 15 minutes."""
    return hosts.rolling_host_metrics(read_table(spark, data_dir, "metric_docs"))


def approx_allocation_percentiles(
    spark: SparkSession, data_dir: DataFolder
) -> DataFrame:
    """Estimate the median and tail percentiles of memory allocation per host, which averages hide."""
    return hosts.allocation_percentiles(read_table(spark, data_dir, "metric_docs"))


def app_allocation_profile(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each application's peak, last and time-weighted memory allocation."""
    return polls.app_allocation_profile(read_table(spark, data_dir, "metric_docs"))


def datanode_throughput(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute bytes read and written per DataNode and hour from counters that reset on restart."""
    return polls.datanode_throughput(read_table(spark, data_dir, "metric_docs"))


def metric_gaps(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the intervals in which a host stopped reporting metrics."""
    return polls.metric_gaps(read_table(spark, data_dir, "metric_docs"))


def host_overload_episodes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the intervals in which a DataNode was under sustained heavy load."""
    return polls.host_overload_episodes(read_table(spark, data_dir, "metric_docs"))


def log_error_signatures(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Group warnings and errors by message signature."""
    return logs.error_signatures(read_table(spark, data_dir, "log_docs"))


def app_log_errors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Join log messages to the applications they reference and report error counts, owner and outcome."""
    return logs.app_log_errors(*read_tables(spark, data_dir, "log_docs", "app_runs"))


def log_template_mining(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Mine message templates and assign one to each log document."""
    return templates.assign_templates(read_table(spark, data_dir, "log_docs"))

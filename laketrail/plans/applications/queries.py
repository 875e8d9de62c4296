"""Application reports over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.applications import accounting, timelines
from laketrail.sources.tables import DataFolder, read_table, read_tables


def apps_running_at_access(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count the applications running at the time of each access."""
    return timelines.apps_running_at_access(
        *read_tables(spark, data_dir, "audit_index", "app_runs")
    )


def apps_during_incident(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """List the applications running during each security incident."""
    return timelines.apps_during_incident(
        *read_tables(spark, data_dir, "incidents", "app_runs")
    )


def peak_concurrent_apps(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute peak application concurrency per queue and day."""
    return timelines.peak_concurrent_apps(read_table(spark, data_dir, "app_runs"))


def heavy_consumers(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Rank users by the memory usage of the applications referenced in their audit events."""
    return accounting.heavy_consumers(
        *read_tables(spark, data_dir, "audit_index", "app_runs")
    )


def table_compute_cost(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Allocate each application's memory and vcore time to the tables it accessed."""
    return accounting.table_compute_cost(
        *read_tables(spark, data_dir, "audit_index", "app_runs")
    )


def app_failures_by_denial(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compare failure rates and wasted memory time for applications with and without an access denial."""
    return accounting.failures_by_denial(
        *read_tables(spark, data_dir, "audit_index", "app_runs")
    )


def audit_app_reconciliation(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Reconcile audit events with application runs, flagging mismatches and applications with no events."""
    return accounting.reconcile(
        *read_tables(spark, data_dir, "audit_index", "app_runs")
    )

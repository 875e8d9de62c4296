"""Lineage reports over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.plans.lineage import flows
from laketrail.sources.tables import DataFolder, read_table, read_tables


def table_lineage_edges(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Infer table lineage edges from each application's reads and writes."""
    return flows.lineage_edges(read_table(spark, data_dir, "audit_index"))


def table_co_access(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find pairs of tables accessed by the same applications."""
    return flows.co_access(read_table(spark, data_dir, "audit_index"))


def incident_downstream_tables(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find potentially affected tables: those directly or transitively downstream of an incident's table."""
    return flows.downstream_tables(
        *read_tables(spark, data_dir, "incidents", "audit_index")
    )


def table_importance_rank(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Score tables by how much downstream data depends on them, to decide which to protect first."""
    return flows.importance_rank(read_table(spark, data_dir, "audit_index"))


def stale_derived_tables(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find tables whose last write is older than that of a direct source."""
    return flows.stale_tables(read_table(spark, data_dir, "audit_index"))


def reads_after_failed_writes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find reads made while the table's latest write came from a failed or killed application."""
    return flows.reads_after_failed_writes(
        *read_tables(spark, data_dir, "audit_index", "app_runs")
    )

"""Jobs that write security review datasets. Each overwrites its table and returns the written rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring,
    xxhash64,
)

from laketrail.plans.security.exposure import incident_timelines
from laketrail.plans.security.grants import access_lists, grant_findings
from laketrail.sources.snapshots import SnapshotTable
from laketrail.sources.tables import DataFolder, read_tables


def store_grant_findings(
    spark: SparkSession, data_dir: DataFolder, output: str
) -> DataFrame:
    """Write the discrepancies between the audit trail and the granted permissions."""
    findings = grant_findings(
        *read_tables(spark, data_dir, "audit_index", "grants", "group_members")
    )
    return _overwrite_table(SnapshotTable(spark, output), findings)


def store_access_lists(
    spark: SparkSession, data_dir: DataFolder, output: str
) -> DataFrame:
    """Write table access lists partitioned by owner team, with a separate partition for unowned tables."""
    permissions = access_lists(
        *read_tables(
            spark, data_dir, "audit_index", "grants", "group_members", "table_mapping"
        )
    )
    # Sanitise team names for use as directory names. The hash suffix disambiguates names that then collide.
    sanitised_team = substring(regexp_replace("owner_team", r"[^\w-]", "_"), 1, 64)
    partition_value = coalesce(
        concat(sanitised_team, lit("-"), F.hex(xxhash64("owner_team"))), lit("none")
    )
    return _overwrite_table(
        SnapshotTable(spark, output, "team"),
        permissions.withColumn("team", partition_value),
    ).drop("team")


def store_incident_timelines(
    spark: SparkSession, data_dir: DataFolder, output: str
) -> DataFrame:
    """Write incident timelines partitioned by ``incident_id``."""
    tables = read_tables(
        spark, data_dir, "incidents", "audit_index", "app_runs", "log_docs"
    )
    return _overwrite_table(
        SnapshotTable(spark, output, "incident_id"), incident_timelines(*tables)
    )


def _overwrite_table(table: SnapshotTable, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()

"""Entry points that run the batch jobs end to end on the tables in a data directory.

Each job writes to a new path in the shared scratch directory and returns the written data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx

from laketrail.functions.events import PATH_FIELD, TABLE_KEY_COLUMNS
from laketrail.jobs import reviews
from laketrail.jobs.catalog import Catalog, load_mapping_files
from laketrail.jobs.index_upkeep import EventIndex, backfill_names, compact_index
from laketrail.jobs.ingest import ingest_new_lines, validate_lines
from laketrail.jobs.reporting import (
    DEFAULT_LOGS_PATTERN,
    DEFAULT_METRICS_PATTERN,
    run_audit_reports,
    run_host_load,
    run_host_metrics,
)
from laketrail.jobs.retention import RetainedIndex
from laketrail.jobs.standardise import append_standard_events
from laketrail.plans.naming.enrichment import NESTED_PATH_FIELD
from laketrail.plans.naming.lookup import TableLookup
from laketrail.plans.naming.queries import table_lookup
from laketrail.plans.telemetry.hosts import host_summary
from laketrail.session import checkpoint_rows, new_scratch_path
from laketrail.sources.indexes import ExportedIndexes, FolderIndexes
from laketrail.sources.reports import read_report
from laketrail.sources.tables import DataFolder, read_table, read_tables

# (metrics, logs) index patterns covering: logs disabled, no matching logs, no matching metrics, all indexes.
PATTERN_RUNS = (
    ("metrics-hadoop.application-*", None),
    ("metrics-*", "logs-archive.*"),
    ("metrics-archive.*", "logs-*"),
    ("metrics-*", "logs-*"),
)


def audit_reports_job(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write the three audit reports as CSV, read them back and return their union."""
    output = new_scratch_path(spark, "audit-reports")
    report_dfs = [
        read_report(spark, f"{output}/{report.name}", report.rows.schema)
        .withColumnsRenamed(
            {"access_count": "event_count", "total_events": "event_count"}
        )
        .select(lit(report.name).alias("report"), "*")
        for report in run_audit_reports(
            read_table(spark, data_dir, "audit_index"), output
        )
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )


def host_metrics_job(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Append the cluster's mean allocation and log count per host to an index, and return it."""
    runs = [(DEFAULT_METRICS_PATTERN, DEFAULT_LOGS_PATTERN)]
    return host_metrics_by_pattern(spark, data_dir, runs).drop("run_no")


def host_metrics_by_pattern(
    spark: SparkSession,
    data_dir: DataFolder,
    runs: Sequence[tuple[str, str | None]] = PATTERN_RUNS,
) -> DataFrame:
    """Append one host summary per pair of metric and log patterns to an index, and return it."""
    metrics, logs = map(
        ExportedIndexes, read_tables(spark, data_dir, "metric_docs", "log_docs")
    )
    store = FolderIndexes(spark, new_scratch_path(spark, "indexes"))
    index = "host-summary"
    write_results = [
        run_host_metrics(
            metrics, *patterns, output=(store, index), log_source=logs, run_no=run_no
        )
        for run_no, patterns in enumerate(runs, start=1)
    ]
    if any(write_results):
        return store.read(index)
    return host_summary(metrics.documents.limit(0)).select(lit(0).alias("run_no"), "*")


def audit_lines_quarantine(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write valid events, quarantine malformed lines, and return reconciliation counts per file."""
    lines = read_table(spark, data_dir, "audit_lines")
    return validate_lines(lines, new_scratch_path(spark, "validated-lines"))


def standard_audit_events(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write audit lines from all services in the common schema used by downstream analyses."""
    lines = read_table(spark, data_dir, "audit_lines")
    lookup = table_lookup(spark, data_dir)
    output = new_scratch_path(spark, "audit-index")
    append_standard_events(
        lines, lookup, output, quarantine=new_scratch_path(spark, "quarantine")
    )
    return spark.read.parquet(output).drop("doc_id", "indexed_at")


def audit_index_upsert(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Upsert enriched raw events into the index by event ID and return each event's outcome."""
    documents, raw_events = read_tables(spark, data_dir, "audit_index", "audit_raw")
    index = EventIndex(spark, new_scratch_path(spark, "event-index"))
    lookup = table_lookup(spark, data_dir)
    index.create_from(documents)
    index.upsert(raw_events, lookup, load="landed")
    return index.read_with_outcome("landed").select(
        "event_id", "event_time", "user_name", PATH_FIELD, *TABLE_KEY_COLUMNS, "outcome"
    )


def index_backfill_names(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Backfill missing database and table names in indexed events from the current mapping."""
    documents = read_table(spark, data_dir, "audit_index")
    lookup = table_lookup(spark, data_dir)
    backfilled = backfill_names(
        documents, lookup, new_scratch_path(spark, "backfilled-index")
    )
    return backfilled.select("doc_id", *TABLE_KEY_COLUMNS, "changed")


def index_compaction(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Remove duplicates appended by reruns and rewrite the index partitioned by event date."""
    compacted = compact_index(
        read_table(spark, data_dir, "audit_index"),
        new_scratch_path(spark, "compacted-index"),
    )
    return compacted.select(
        "doc_id", "event_id", "event_date", "user_name", *TABLE_KEY_COLUMNS, "copies"
    )


def mapping_csv_load(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Load mapping CSVs with varying headers into a single path-to-table mapping."""
    lines = read_table(spark, data_dir, "mapping_files")
    return load_mapping_files(lines, new_scratch_path(spark, "mapping-files"))


def catalog_merge(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Create a catalog table from the mapping and merge its edits in two batches, in edit ID order."""
    mapping, edits = read_tables(spark, data_dir, "table_mapping", "mapping_edits")
    catalog = Catalog(spark, new_scratch_path(spark, "catalog"))
    catalog.create_from(mapping)
    in_first_batch = (
        col("edit_id") <= edits.agg(percentile_approx("edit_id", 0.5)).first()[0]
    )
    catalog.merge(edits.filter(in_first_batch), batch="earlier")
    catalog.merge(edits.filter(~in_first_batch), batch="later")
    return catalog.read()


def prefix_lookup_large_catalog(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Resolve all indexed and raw event paths against the stored catalog without broadcasting it."""
    indexed_events, raw_events, mapping = read_tables(
        spark, data_dir, "audit_index", "audit_raw", "table_mapping"
    )
    catalog = Catalog(spark, new_scratch_path(spark, "catalog"))
    catalog.create_from(mapping)
    path_counts = (
        indexed_events.select(PATH_FIELD)
        .union(raw_events.select(PATH_FIELD))
        .dropna()
        .groupBy(PATH_FIELD)
        .agg(count("*").alias("event_count"))
    )
    return TableLookup(catalog.as_mapping(), may_broadcast=False).resolve(
        checkpoint_rows(path_counts)
    )


def index_retention(
    spark: SparkSession, data_dir: DataFolder, periods: Sequence[int] = (10, 7)
) -> DataFrame:
    """Write the index, expire old date partitions, and return the daily summary with retained event counts."""
    documents = read_table(spark, data_dir, "audit_index")
    index = RetainedIndex(spark, new_scratch_path(spark, "retained-index"))
    index.add(documents, load_no=1)
    (as_of_date,) = documents.agg(F.max("indexed_at").cast("date")).first()
    for retention_days in periods if as_of_date else ():
        index.expire(retention_days, as_of_date)
    return index.summary_with_stored_counts()


def ingest_to_host_load_job(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Ingest each service's files using its path field and report database load per host."""
    lines = read_table(spark, data_dir, "audit_lines")
    lookup = table_lookup(spark, data_dir)
    audits, metrics, logs = (
        FolderIndexes(spark, new_scratch_path(spark, "indexes")) for _ in range(3)
    )
    is_gateway_file = col("file_path").rlike(r"(\A|/)gateway-[^/]*\.json\z")
    ingest_new_lines(
        lines.filter(is_gateway_file),
        lookup,
        audits,
        "audit-gateway",
        NESTED_PATH_FIELD,
    )
    ingest_new_lines(
        lines.filter(~is_gateway_file), lookup, audits, "audit-services", PATH_FIELD
    )
    for store, table in ((metrics, "metric_docs"), (logs, "log_docs")):
        ExportedIndexes(read_table(spark, data_dir, table)).copy_to(store)
    run_host_load(
        [audits.read("audit-gateway"), audits.read("audit-services")],
        metrics.read(DEFAULT_METRICS_PATTERN),
        logs.read(DEFAULT_LOGS_PATTERN),
        output=(audits, "host-load"),
    )
    return audits.read("host-load")


def grant_compliance_job(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write findings for accesses allowed without an active grant or denied despite one."""
    return reviews.store_grant_findings(
        spark, data_dir, new_scratch_path(spark, "grant-findings")
    )


def owner_access_review_job(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write an access list per owner team, showing users with permissions on its tables and their last access."""
    return reviews.store_access_lists(
        spark, data_dir, new_scratch_path(spark, "access-lists")
    )


def incident_timeline_job(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Write a timeline of accesses, application starts and host errors for each incident."""
    return reviews.store_incident_timelines(
        spark, data_dir, new_scratch_path(spark, "timelines")
    )

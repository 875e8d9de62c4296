"""Standardise audit lines from all services to the ``audit_index`` schema used by downstream analyses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from laketrail.functions.events import PATH_FIELD, TABLE_KEY_COLUMNS, TIME_FIELDS
from laketrail.functions.times import moment
from laketrail.jobs.ingest import enrich_parsed_events
from laketrail.plans.naming.enrichment import NESTED_PATH_FIELD
from laketrail.plans.naming.lookup import TableLookup
from laketrail.plans.quality.lines import event_time_of
from laketrail.sources.audit_files import (
    KNOWN_FIELDS,
    malformed_lines,
    extract_line_field,
    parse_lines,
)
from laketrail.sources.storage import Storage


def standardise_events(
    lines: DataFrame, lookup: TableLookup, path_field: str = PATH_FIELD
) -> DataFrame:
    """Parse JSON object lines into a fixed schema with an event timestamp and database and table names.

    The path is read from ``path_field``, falling back to ``resource.path`` when it is null.
    """
    _, event_time = event_time_of(
        col("line_text"), {name: col(name) for name in TIME_FIELDS}
    )
    parsed = parse_lines(lines, KNOWN_FIELDS).filter("is_event")
    path = coalesce(
        *(extract_line_field(parsed, name) for name in (path_field, NESTED_PATH_FIELD))
    )
    return enrich_parsed_events(
        parsed.withColumns({"parsed_time": event_time, PATH_FIELD: path}), lookup
    ).select(
        "event_id",
        col("parsed_time").alias("event_time"),
        col("user").alias("user_name"),
        "service",
        col("access").alias("access_type"),
        col("result").alias("allowed"),
        "host",
        "client_ip",
        "app_id",
        col("request").alias("request_text"),
        PATH_FIELD,
        *TABLE_KEY_COLUMNS,
    )


def append_standard_events(
    lines: DataFrame,
    lookup: TableLookup,
    output: str,
    quarantine: str,
    path_field: str = PATH_FIELD,
) -> None:
    """Append standardised events as Parquet, with a unique ``doc_id`` and the current time as ``indexed_at``.

    Malformed lines are appended to the ``quarantine`` Parquet directory.
    """
    spark, max_doc_id = lines.sparkSession, None
    if Storage(spark).exists(f"{output}/[!_.]*"):
        max_doc_id = spark.read.parquet(output).agg(F.max("doc_id")).first()[0]
    doc_id = monotonically_increasing_id() + (max_doc_id or 0) + 1
    now = moment(datetime.now(timezone.utc).replace(tzinfo=None).isoformat())
    events = standardise_events(lines, lookup, path_field)
    events.select(doc_id.alias("doc_id"), "*", now.alias("indexed_at")).write.mode(
        "append"
    ).parquet(output)
    malformed_lines(lines).write.mode("append").parquet(quarantine)

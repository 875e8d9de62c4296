"""Parse audit lines, enrich them with database and table names, and write the resulting events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from laketrail.functions.events import PATH_FIELD
from laketrail.functions.records import is_blank
from laketrail.functions.schema import find_column, find_field
from laketrail.operators.joins import lookup_join
from laketrail.plans.naming.enrichment import NESTED_PATH_FIELD, enrich
from laketrail.plans.naming.lookup import TableLookup
from laketrail.session import write_scratch_table
from laketrail.sources.audit_files import (
    LINE_COLUMNS,
    malformed_lines,
    extract_line_field,
    parse_lines,
    read_lines,
    source_line,
)
from laketrail.sources.indexes import IndexStore
from laketrail.sources.snapshots import SnapshotTable


def ingest_files(
    spark: SparkSession,
    audit_path: str,
    lookup: TableLookup,
    store: IndexStore,
    index: str,
    path_field: str = PATH_FIELD,
    schema: StructType | str | None = None,
) -> None:
    """Append one document per non-blank line under a directory or glob. Reruns append duplicates.

    A malformed line becomes a document with null fields and its raw text in ``broken_line``.
    Passing ``schema`` skips schema inference. Events that do not match that schema keep their
    raw text in ``source_line``.
    """
    parsed = parse_lines(read_lines(spark, audit_path), schema)
    parsed = parsed.withColumn("broken_line", when(~col("is_event"), col("line_text")))
    if schema is not None:
        parsed = parsed.select("*", source_line(schema))
    if find_column(parsed.schema, path_field) is None and find_field(
        parsed.schema, "resource"
    ):
        parsed = parsed.withColumn(
            path_field, extract_line_field(parsed, NESTED_PATH_FIELD)
        )
    store.append(index, enrich_parsed_events(parsed, lookup, path_field))


def ingest_new_lines(
    lines: DataFrame,
    lookup: TableLookup,
    store: IndexStore,
    index: str,
    path_field: str = PATH_FIELD,
) -> None:
    """Append lines that are JSON objects, skipping files that already have events in the index."""
    existing_events = store.read(index)
    if "file_path" in existing_events.columns:
        lines = lookup_join(
            lines,
            existing_events.select("file_path").distinct(),
            ["file_path"],
            "left_anti",
        )
    store.append(
        index,
        enrich_parsed_events(parse_lines(lines).filter("is_event"), lookup, path_field),
    )


def enrich_parsed_events(
    parsed: DataFrame, lookup: TableLookup, path_field: str = PATH_FIELD
) -> DataFrame:
    """Enrich the output of ``parse_lines`` using its flat or nested ``path_field``, and drop the raw text."""
    if find_column(parsed.schema, path_field) is None:
        parsed = parsed.withColumn(path_field, extract_line_field(parsed, path_field))
    events = parsed.drop(*LINE_COLUMNS)
    if not lookup.is_single_pass:
        # Materialise as Parquet so the lookup's planning passes read only the path and name columns.
        events = write_scratch_table(events, "parsed-events")
    return enrich(events, lookup, path_field)


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write parsed events to ``<output>/events`` and malformed lines to ``<output>/quarantine``.

    Returns reconciliation counts per file. Total and blank lines are counted from the input and the
    rest from the two output tables, so the counts reconcile only if no rows were lost.
    """
    spark = lines.sparkSession
    text = col("line_text")
    events = SnapshotTable(spark, f"{output}/events")
    events.replace(parse_lines(lines).filter("is_event").drop(*LINE_COLUMNS))
    quarantine = SnapshotTable(spark, f"{output}/quarantine")
    quarantine.replace(malformed_lines(lines))

    def label_lines(df: DataFrame, kind: Column) -> DataFrame:
        return df.select("file_path", "line_no", kind.alias("kind"))

    kind = col("kind")
    return (
        label_lines(lines, when(is_blank(text), "blank").otherwise("filled"))
        .union(label_lines(events.read(), lit("accepted")))
        .union(label_lines(quarantine.read(), lit("quarantined")))
        .groupBy("file_path")
        .agg(
            count_if(kind.isin("blank", "filled")).alias("line_count"),
            *(
                count_if(kind == k).alias(f"{k}_count")
                for k in ("blank", "accepted", "quarantined")
            ),
            F.min(when(kind == "quarantined", col("line_no"))).alias("first_bad_line"),
        )
    )

"""Path lookup and mapping validation queries over the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.functions.events import PATH_FIELD
from laketrail.plans.naming import upkeep
from laketrail.plans.naming.enrichment import enrich
from laketrail.plans.naming.history import resolve_as_of
from laketrail.plans.naming.lookup import MatchRule, TableLookup, normalise_mapping
from laketrail.sources.mapping_csv import check_headers
from laketrail.sources.tables import DataFolder, read_table, read_tables


def table_lookup(
    spark: SparkSession, data_dir: DataFolder, rule: MatchRule = MatchRule.FIRST
) -> TableLookup:
    """Build a lookup from the data folder's mapping."""
    return TableLookup(read_table(spark, data_dir, "table_mapping"), rule)


def mapping_header_check(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Check submitted mapping files for the three required columns and report any that are missing."""
    headers = check_headers(read_table(spark, data_dir, "mapping_files"))
    return headers.select("file_path", "accepted", "missing_columns", "data_lines")


def mapping_normalise(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the normalised mapping used by the lookup, with one entry per location."""
    return normalise_mapping(read_table(spark, data_dir, "table_mapping"))


def prefix_lookup_first(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Resolve each raw event's table using the first matching prefix in mapping order."""
    return _resolve_raw_events(spark, data_dir, MatchRule.FIRST)


def prefix_lookup_longest(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Resolve each raw event's table using the longest matching prefix."""
    return _resolve_raw_events(spark, data_dir, MatchRule.LONGEST)


def prefix_lookup_segment(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Resolve each raw event's table using the first prefix that ends at a path segment boundary."""
    return _resolve_raw_events(spark, data_dir, MatchRule.SEGMENT)


def prefix_lookup_as_of(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Resolve each raw event's table using the mapping as of the event time."""
    events, mapping, edits = read_tables(
        spark, data_dir, "audit_raw", "table_mapping", "mapping_edits"
    )
    return resolve_as_of(
        events.select("event_id", "event_time", PATH_FIELD), mapping, edits
    )


def enrich_events(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Enrich raw events with canonical database and table columns, filling missing names from the mapping."""
    return enrich(
        read_table(spark, data_dir, "audit_raw"), table_lookup(spark, data_dir)
    )


def mapping_shadowed_keys(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find unreachable mapping entries that are shadowed by an earlier, shorter prefix."""
    return upkeep.shadowed_keys(read_table(spark, data_dir, "table_mapping"))


def unmapped_locations(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find accessed folders that are missing from the mapping."""
    events = read_table(spark, data_dir, "audit_raw")
    return upkeep.unmapped_locations(events, table_lookup(spark, data_dir))


def mapping_suggestions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Suggest mapping entries for unmapped folders based on the names reported in events."""
    events = read_table(spark, data_dir, "audit_raw")
    return upkeep.mapping_suggestions(events, table_lookup(spark, data_dir))


def name_conflicts(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find conflicts between the names reported in events and the names mapped to their paths."""
    events = read_table(spark, data_dir, "audit_raw")
    return upkeep.name_conflicts(events, table_lookup(spark, data_dir))


def unused_tables(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find mapped tables that have not been used for seven days."""
    return upkeep.unused_tables(
        *read_tables(spark, data_dir, "table_mapping", "audit_index")
    )


def _resolve_raw_events(
    spark: SparkSession, data_dir: DataFolder, rule: MatchRule
) -> DataFrame:
    events = read_table(spark, data_dir, "audit_raw").select("event_id", PATH_FIELD)
    return table_lookup(spark, data_dir, rule).resolve(events)

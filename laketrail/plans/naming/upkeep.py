"""Mapping maintenance reports: shadowed entries, unmapped locations, name conflicts and unused tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
)

from laketrail.functions.events import (
    DATABASE_FIELDS,
    PATH_FIELD,
    TABLE_KEY_COLUMNS,
    TABLE_FIELDS,
    has_table,
    is_allowed,
)
from laketrail.functions.paths import table_folder_of
from laketrail.functions.times import WEEK
from laketrail.plans.naming.enrichment import coalesce_name_fields
from laketrail.plans.naming.lookup import (
    TableLookup,
    character_after,
    normalise_mapping,
)


def shadowed_keys(mapping: DataFrame) -> DataFrame:
    """Find unreachable locations whose own path resolves to an earlier, shorter prefix."""
    locations = normalise_mapping(mapping).withColumnRenamed("path_key", "location")
    same_db = col("db_name").eqNullSafe(col("mapped_db"))
    same_table = col("table_name").eqNullSafe(col("mapped_table"))
    return (
        TableLookup(mapping)
        .resolve(locations, "location")
        .filter(col("path_key") != col("location"))
        .select(
            col("location").alias("path_key"),
            col("path_key").alias("winning_key"),
            (character_after(col("path_key"), col("location")) == "/").alias(
                "at_boundary"
            ),
            (same_db & same_table).alias("same_names"),
        )
    )


def unmapped_locations(events: DataFrame, lookup: TableLookup) -> DataFrame:
    """Summarise accesses to unmatched paths, grouped by the table folder that needs a mapping."""
    accesses = events.filter(col(PATH_FIELD).isNotNull()).select(
        PATH_FIELD, "user_name", "event_time"
    )
    return (
        lookup.resolve(accesses)
        .filter(col("path_key").isNull())
        .groupBy(table_folder_of(col(PATH_FIELD)).alias("folder"))
        .agg(
            count("*").alias("event_count"),
            count_distinct(PATH_FIELD).alias("path_count"),
            count_distinct("user_name").alias("user_count"),
            F.max("event_time").alias("last_event"),
        )
    )


def mapping_suggestions(
    events: DataFrame, lookup: TableLookup, min_events: int = 3
) -> DataFrame:
    """Suggest a mapping entry for each unmapped folder whose events report database and table names.

    The most frequent name pair is suggested if it appears in at least ``min_events`` events.
    Ties are broken by ascending database and table name.
    """
    named_events = events.select(
        PATH_FIELD,
        coalesce_name_fields(events, DATABASE_FIELDS).alias("db_name"),
        coalesce_name_fields(events, TABLE_FIELDS).alias("table_name"),
    ).filter(col(PATH_FIELD).isNotNull() & has_table())
    return (
        lookup.resolve(named_events)
        .filter(col("path_key").isNull())
        .groupBy(
            table_folder_of(col(PATH_FIELD)).alias("table_path"), *TABLE_KEY_COLUMNS
        )
        .count()
        .filter(col("table_path") != "")
        .groupBy("table_path")
        .agg(
            min_by(
                struct(*TABLE_KEY_COLUMNS), struct(-col("count"), *TABLE_KEY_COLUMNS)
            ).alias("names"),
            F.max("count").alias("agreeing_events"),
            F.sum("count").alias("naming_events"),
        )
        .filter(col("agreeing_events") >= min_events)
        .select("table_path", "names.*", "agreeing_events", "naming_events")
    )


def name_conflicts(events: DataFrame, lookup: TableLookup) -> DataFrame:
    """Count events for each conflicting combination of event-reported and mapped names."""
    named_events = events.select(
        PATH_FIELD,
        "event_time",
        coalesce_name_fields(events, DATABASE_FIELDS).alias("own_db"),
        coalesce_name_fields(events, TABLE_FIELDS).alias("own_table"),
    ).filter(col(PATH_FIELD).isNotNull() & coalesce("own_db", "own_table").isNotNull())
    return (
        lookup.resolve(named_events)
        .filter(
            (col("own_db") != col("mapped_db"))
            | (col("own_table") != col("mapped_table"))
        )
        .groupBy("own_db", "own_table", "mapped_db", "mapped_table")
        .agg(count("*").alias("event_count"), F.max("event_time").alias("last_event"))
    )


def unused_tables(
    mapping: DataFrame, events: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Find mapped tables with no allowed access in the ``lookback`` period ending at the latest event."""
    tables = (
        normalise_mapping(mapping)
        .filter(has_table())
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(count("*").alias("location_count"))
    )
    last_accesses = (
        events.filter(is_allowed())
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(F.max("event_time").alias("last_used"))
    )
    cutoff = events.agg(F.max("event_time") - lit(lookback)).scalar()
    return tables.join(last_accesses, list(TABLE_KEY_COLUMNS), "left").filter(
        col("last_used").isNull() | (col("last_used") < cutoff)
    )

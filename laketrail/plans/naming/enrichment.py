"""Enrich events with canonical database and table columns, replacing service-specific aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from laketrail.functions.events import (
    DATABASE_FIELDS,
    PATH_FIELD,
    TABLE_KEY_COLUMNS,
    TABLE_FIELDS,
)
from laketrail.functions.schema import (
    get_column_or_null,
    find_column,
    quoted,
    find_scalar_columns,
)
from laketrail.plans.naming.lookup import TableLookup

NESTED_PATH_FIELD = "resource.path"


def coalesce_name_fields(events: DataFrame, aliases: Sequence[str]) -> Column:
    """Coalesce the ``aliases`` present in the schema as strings. Empty strings count as non-null."""
    columns = [
        col(name).cast("string") for name in find_scalar_columns(events.schema, aliases)
    ]
    return coalesce(*columns, lit(None).cast("string"))


def with_path_column(events: DataFrame, path_field: str = PATH_FIELD) -> DataFrame:
    """Add ``path_field`` if it is missing, using ``resource.path`` if available and null otherwise."""
    if find_column(events.schema, path_field) is not None:
        return events
    return events.withColumn(
        path_field, get_column_or_null(events.schema, NESTED_PATH_FIELD, "string")
    )


def enrich(
    events: DataFrame, lookup: TableLookup, path_field: str = PATH_FIELD
) -> DataFrame:
    """Set ``db_name`` and ``table_name`` from the event's fields, falling back to the mapping.

    The two columns are resolved independently. Their aliases are dropped, and every other column
    passes through. If the mapping is too large to broadcast, only events with a path and a missing
    name are shuffled.
    """
    events = with_path_column(events, path_field)
    aliases = find_scalar_columns(events.schema, (*DATABASE_FIELDS, *TABLE_FIELDS))
    passthrough_columns = [
        quoted(n)
        for n in events.columns
        if n not in aliases and n.lower() not in TABLE_KEY_COLUMNS
    ]
    # Pack the event into a struct to avoid name collisions with the lookup's columns.
    packed = events.select(
        struct(*passthrough_columns).alias("event"),
        find_column(events.schema, path_field).cast("string").alias("path"),
        coalesce_name_fields(events, DATABASE_FIELDS).alias("own_db"),
        coalesce_name_fields(events, TABLE_FIELDS).alias("own_table"),
    )
    event_db = col("own_db")
    event_table = col("own_table")
    needs_lookup = col("path").isNotNull() & (event_db.isNull() | event_table.isNull())
    enriched = lookup.resolve(
        packed if lookup.is_single_pass else packed.filter(needs_lookup), "path"
    ).select(
        "event.*",
        coalesce(event_db, "mapped_db").alias("db_name"),
        coalesce(event_table, "mapped_table").alias("table_name"),
    )
    if lookup.is_single_pass:
        return enriched
    return enriched.union(
        packed.filter(~needs_lookup).select("event.*", event_db, event_table)
    )

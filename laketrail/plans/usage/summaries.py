"""Aggregations of enriched audit events by user, table, hour and folder.

Rows are not deduplicated. Names are matched exactly, and nulls form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    element_at,
    expr,
    grouping_id,
    lag,
    lit,
    posexplode,
    split,
    when,
)

from laketrail.functions.events import (
    PATH_FIELD,
    TABLE_KEY_COLUMNS,
    TIME_FIELDS,
    USER_FIELDS,
    has_table,
    is_allowed,
    is_denied,
    is_read,
    is_write,
)
from laketrail.functions.paths import depth_of, parent_of
from laketrail.functions.schema import find_first_scalar_column
from laketrail.functions.times import HOUR, hour_start
from laketrail.operators.joins import lookup_join
from laketrail.operators.ranking import top_n_per_key


def user_column(events: DataFrame) -> str:
    """Return the name of the user column in ``events``."""
    if name := find_first_scalar_column(events.schema, USER_FIELDS):
        return name
    raise ValueError(
        f"The events have no user column; expected one of {', '.join(USER_FIELDS)}"
    )


def user_resource_summary(
    events: DataFrame, extra_group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Count accesses per user and table, with the first and last event time.

    Uses the first known time field in the schema, regardless of its type. If there is none,
    ``first_event`` and ``last_event`` are omitted.
    """
    agg_exprs = [F.count("*").alias("access_count")]
    if time_col := find_first_scalar_column(events.schema, TIME_FIELDS):
        agg_exprs += [
            F.min(time_col).alias("first_event"),
            F.max(time_col).alias("last_event"),
        ]
    return events.groupBy(
        *extra_group_cols, user_column(events), *TABLE_KEY_COLUMNS
    ).agg(*agg_exprs)


def top_users_order(user_col: str) -> list[Column]:
    """Return the sort order for ``top_users``, breaking ties by user name with nulls last."""
    return [desc("total_events"), asc_nulls_last(user_col)]


def access_frequency_order() -> list[Column]:
    """Return the sort order for ``resource_access_frequency``."""
    return [desc("access_count"), *map(asc_nulls_last, TABLE_KEY_COLUMNS)]


def top_users(
    events: DataFrame, count: int = 10, weight: str | None = None
) -> DataFrame:
    """Return the ``count`` users with the most events, optionally weighted by the ``weight`` column."""
    if count < 0:
        raise ValueError(f"The number of top users must not be negative: {count}")
    user_col = user_column(events)
    totals = events.groupBy(user_col).agg(_count_events(weight).alias("total_events"))
    return totals.orderBy(top_users_order(user_col)).limit(count)


def resource_access_frequency(
    events: DataFrame, weight: str | None = None
) -> DataFrame:
    """Count events per database and table, most accessed first, optionally weighted by the ``weight`` column."""
    totals = events.groupBy(*TABLE_KEY_COLUMNS).agg(
        _count_events(weight).alias("access_count")
    )
    return totals.orderBy(access_frequency_order())


def read_write_summary(events: DataFrame) -> DataFrame:
    """Count reads, writes, other accesses and denials per user and table, with the last allowed write time."""
    read_count = count_if("is_read")
    write_count = count_if("is_write")
    return (
        events.withColumns({"is_read": is_read(), "is_write": is_write()})
        .groupBy("user_name", *TABLE_KEY_COLUMNS)
        .agg(
            read_count.alias("read_count"),
            write_count.alias("write_count"),
            (F.count("*") - read_count - write_count).alias("other_count"),
            count_if(is_denied()).alias("denied_count"),
            F.max(when(col("is_write") & is_allowed(), col("event_time"))).alias(
                "last_write"
            ),
        )
    )


def hourly_access_rate(events: DataFrame) -> DataFrame:
    """Count events, denials and users per database and clock hour, with the hour-over-hour change."""
    window = Window.partitionBy("db_name").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(window) == col("hour_start") - lit(HOUR)
    previous_count = when(is_consecutive, lag("event_count").over(window)).otherwise(0)
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy("db_name", hour_start(col("event_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("event_count"),
            count_if(is_denied()).alias("denied_count"),
            count_distinct("user_name").alias("user_count"),
        )
        .withColumn("count_change", col("event_count") - previous_count)
    )


def access_rollup(events: DataFrame) -> DataFrame:
    """Count rows, denials, distinct events and distinct users per table, per database and overall.

    A single rollup with two distinct counts would expand each event into nine rows. Instead, users
    are rolled up from the much smaller user-table counts. Events are counted as rows with an ID, and
    only rows with duplicate IDs are rolled up separately to subtract the overcount.
    """
    grain = element_at(
        lit(["table", "database", "", "total"]), grouping_id().cast("int") + 1
    )
    base_rollup = (
        events.groupBy(*TABLE_KEY_COLUMNS, "user_name")
        .agg(
            F.count("*").alias("rows"),
            count_if(is_denied()).alias("denied"),
            F.count("event_id").alias("identified"),
        )
        .rollup(*TABLE_KEY_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            F.sum("denied").alias("denied_count"),
            F.sum("identified").alias("event_count"),
            count_distinct("user_name").alias("user_count"),
        )
    )
    events_with_id = events.filter(col("event_id").isNotNull()).select(
        "event_id", *TABLE_KEY_COLUMNS
    )
    duplicate_ids = (
        events_with_id.groupBy("event_id")
        .count()
        .filter(col("count") > 1)
        .select("event_id")
    )
    duplicate_adjustments = (
        lookup_join(events_with_id, duplicate_ids, ["event_id"], "left_semi")
        .rollup(*TABLE_KEY_COLUMNS)
        .agg(
            grain.alias("grain"),
            (count_distinct("event_id") - F.count("*")).alias("event_count"),
        )
    )
    default_total_row = events.sparkSession.range(1).select(lit("total").alias("grain"))
    count_cols = ("row_count", "denied_count", "event_count", "user_count")
    return (
        base_rollup.unionByName(duplicate_adjustments, allowMissingColumns=True)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("grain", *TABLE_KEY_COLUMNS)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
    )


def top_users_per_table(events: DataFrame, count: int = 3) -> DataFrame:
    """Return each table's top ``count`` users and their share of its accesses by non-null users."""
    user_counts = (
        events.filter(has_table() & col("user_name").isNotNull())
        .groupBy(*TABLE_KEY_COLUMNS, "user_name")
        .agg(F.count("*").alias("access_count"))
    )
    ranked = top_n_per_key(
        user_counts,
        TABLE_KEY_COLUMNS,
        [desc("access_count"), "user_name"],
        count,
        "user_rank",
    )
    totals = user_counts.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.sum("access_count").alias("table_total")
    )
    share = (col("access_count") / col("table_total")).alias("access_share")
    return ranked.join(totals, list(TABLE_KEY_COLUMNS)).select(
        *TABLE_KEY_COLUMNS, "user_rank", "user_name", "access_count", share
    )


def folder_heat(events: DataFrame) -> DataFrame:
    """Count accesses, denials and users for every ancestor folder of an accessed path.

    Events are pre-aggregated by user and parent folder before being exploded to all ancestors.
    """
    parent_counts = (
        events.filter(col(PATH_FIELD).isNotNull())
        .groupBy(parent_of(col(PATH_FIELD)).alias("parent"), "user_name")
        .agg(F.count("*").alias("accesses"), count_if(is_denied()).alias("denials"))
    )
    return (
        parent_counts.select(
            "*", posexplode(split("parent", "/")).alias("index", "segment")
        )
        .filter(col("segment") != "")
        .groupBy(expr("substring_index(parent, '/', index + 1)").alias("folder"))
        .agg(
            F.sum("accesses").alias("access_count"),
            F.sum("denials").alias("denied_count"),
            count_distinct("user_name").alias("user_count"),
        )
        .withColumn("depth", depth_of(col("folder")))
        .select("folder", "depth", "access_count", "denied_count", "user_count")
    )


def _count_events(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")

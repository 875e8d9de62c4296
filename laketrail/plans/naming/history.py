"""Point-in-time lookup of database and table names using the mapping's edit history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exists,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from laketrail.functions.events import PATH_FIELD, TABLE_KEY_COLUMNS
from laketrail.operators.joins import Lookup
from laketrail.operators.prefix_join import MATCHES_COLUMN, PrefixIndex
from laketrail.operators.series import Series
from laketrail.plans.naming.lookup import (
    normalise_mapping,
    with_path_key,
    with_match_columns,
)
from laketrail.session import write_scratch_table_with_metrics

MAX_INLINE_EDITS = 64


def resolve_as_of(
    events: DataFrame,
    mapping: DataFrame,
    edits: DataFrame,
    max_inline_edits: int = MAX_INLINE_EDITS,
) -> DataFrame:
    """Add the first matching location and its database and table names as of ``event_time``.

    Locations in ``mapping`` keep their order, followed by those added by edits. Events with a
    null timestamp use the unedited mapping.

    Each location's history is inlined in the lookup, so selecting a match needs no extra shuffle. Only
    events under a hot location (more than ``max_inline_edits`` edits) are shuffled to join its edits.
    """
    edits = with_path_key(edits)
    edit_counts = edits.groupBy("path_key").count()
    hot_locations = Lookup.store(
        edit_counts.filter(col("count") > max_inline_edits), ["path_key"]
    )
    edits = hot_locations.join(edits).withColumn("busy", col("count").isNotNull())
    index = PrefixIndex(_build_location_history(mapping, edits), "path_key", "rank")

    packed = events.select(struct("*").alias("event"), "event_time", PATH_FIELD)
    matched = index.with_matches(packed, col(PATH_FIELD)).drop(PATH_FIELD)
    if not hot_locations.rows.isEmpty():
        has_hot_match = exists(MATCHES_COLUMN, lambda match: match["busy"]).eqNullSafe(
            True
        )
        matched = matched.filter(~has_hot_match).unionByName(
            _join_hot_location_states(
                matched.filter(has_hot_match), edits.filter("busy")
            )
        )
    active_matches = F.filter(
        transform(MATCHES_COLUMN, _match_as_of_event_time),
        lambda location: location["mapped"],
    )
    return with_match_columns(matched, get(active_matches, 0)).select(
        "event.*", "path_key", "mapped_db", "mapped_table"
    )


def _edit_state_struct() -> Column:
    return struct(
        "edited_at", "edit_id", (~col("dropped")).alias("mapped"), *TABLE_KEY_COLUMNS
    )


def _build_location_history(mapping: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each location's initial mapping and its edit ``states``, latest first (empty for hot locations)."""
    histories = edits.groupBy("path_key", "busy").agg(
        F.min("edit_id").alias("first_edit"),
        sort_array(
            collect_list(when(~col("busy"), _edit_state_struct())), asc=False
        ).alias("states"),
    )
    is_mapped = col("first_seq").isNotNull()
    return (
        normalise_mapping(mapping)
        .join(histories, "path_key", "full")
        .select(
            "path_key",
            *TABLE_KEY_COLUMNS,
            is_mapped.alias("mapped"),
            "busy",
            "states",
            struct(~is_mapped, "first_seq", "first_edit").alias("rank"),
        )
    )


def _match_as_of_event_time(match: Column) -> Column:
    state = get(
        F.filter(
            match["states"], lambda state: state["edited_at"] <= col("event_time")
        ),
        0,
    )
    edited, unedited = (
        struct(
            match["path_key"].alias("path_key"),
            *(source[name].alias(name) for name in ("mapped", *TABLE_KEY_COLUMNS)),
        )
        for source in (state, match)
    )
    return when(state.isNull(), unedited).otherwise(edited)


def _join_hot_location_states(matched: DataFrame, edits: DataFrame) -> DataFrame:
    """Attach the state at event time to each hot location match, using one as-of join per nesting level."""
    hot_keys = F.filter(MATCHES_COLUMN, lambda match: match["busy"])["path_key"]
    states = edits.groupBy("path_key", col("edited_at").alias("event_time")).agg(
        F.max(_edit_state_struct()).alias("state")
    )
    materialised, max_depth = write_scratch_table_with_metrics(
        matched, "under-busy-locations", F.max(size(hot_keys))
    )

    def with_state(match: Column) -> Column:
        is_current_key = match["path_key"] == col("path_key")
        return when(
            is_current_key, match.withField("states", array("state"))
        ).otherwise(match)

    matched = materialised
    for level in range(max_depth or 0):
        keyed, keyed_materialised = (
            df.withColumn("path_key", get(hot_keys, level))
            for df in (matched, materialised)
        )
        joined = Series.over_time(["path_key"], "event_time").as_of(
            keyed, states, "state", keyed_materialised
        )
        matched = joined.withColumn(
            MATCHES_COLUMN, transform(MATCHES_COLUMN, with_state)
        ).select(materialised.columns)
    return matched

"""Compare granted permissions with actual access.

A grant applies to its user, and to the members of its group, while both it and the membership are valid:
from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where null is unbounded. ``*`` matches any
database or table. Access types are compared ignoring ASCII case, names are compared exactly, and null
never matches. "Current" means as of the latest ``event_time`` in the audit trail.

When checking events, groups are never expanded to their members, nor ``*`` to all tables. Instead, each
distinct request is joined on the few principals and scopes that could cover it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    all_not_null,
    has_table,
    is_allowed,
    is_denied,
    get_table_scopes,
)
from laketrail.functions.times import moment
from laketrail.operators.joins import Lookup, blocked_join, lookup_join
from laketrail.operators.ranking import latest_per_key
from laketrail.session import checkpoint_rows

ANY = "*"

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def grant_findings(
    events: DataFrame, grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Return events whose outcome contradicts the grants, each with a ``finding`` and a ``grant_id``.

    Only events with a user, access type, table and timestamp are checked. ``grant_id`` is the lowest ID
    of the grants that covered the event for ``denied_despite_grant``, the lowest of those that would
    have covered it at another time for ``outside_period``, and null for ``no_grant``.
    """
    columns = ["doc_id", "event_time", "user_name", "access_type", *TABLE_KEY_COLUMNS]
    has_request_fields = (
        has_table() & (col("user_name") != "") & (col("access_type") != "")
    )
    valid_events = events.filter(
        has_request_fields & all_not_null("event_time")
    ).select(*columns, "allowed", _request_key())
    periods = _covering_periods(valid_events, grants, members)

    wrongly_denied = (
        periods.join(
            valid_events.filter(is_denied()),
            "inner",
            where=_is_valid_at(col("event_time")),
        )
        .groupBy(*columns, lit("denied_despite_grant").alias("finding"))
        .agg(F.min("grant_id").alias("grant_id"))
    )
    allowed_events = valid_events.filter(is_allowed())
    uncovered_events = periods.join(
        allowed_events, "left_anti", where=_is_valid_at(col("event_time"))
    )
    min_grant_ids = periods.rows.groupBy("request").agg(
        F.min("grant_id").alias("grant_id")
    )
    finding = when(col("grant_id").isNull(), "no_grant").otherwise("outside_period")
    wrongly_allowed = lookup_join(
        uncovered_events, min_grant_ids, ["request"], like=allowed_events
    )
    return wrongly_denied.union(wrongly_allowed.select(*columns, finding, "grant_id"))


def unused_permissions(
    events: DataFrame, grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per current grant and access type that no holder has successfully used.

    ``holder_count`` is the number of current holders; ``whole_grant`` is true if all of the grant's
    access types are unused.
    """
    is_current = _is_valid_at(_latest_event_time(events))
    current_grants = grants.filter(is_current)
    accesses = events.filter(is_allowed() & all_not_null("event_time")).select(
        "event_time", _request_key()
    )
    used_types = (
        _covering_periods(accesses, current_grants, members)
        .join(accesses, "inner", where=_is_valid_at(col("event_time")))
        .groupBy("grant_id")
        .agg(collect_set("request.access_type").alias("used"))
    )

    memberships = checkpoint_rows(_memberships(members.filter(is_current)))
    group_sizes = memberships.groupBy("group_name").agg(count("*").alias("members"))
    enriched_grants = lookup_join(
        current_grants.join(used_types, "grant_id", "left"),
        group_sizes,
        ["group_name"],
        like=current_grants,
    )
    membership_flags = memberships.withColumn("is_member", lit(True))
    enriched_grants = lookup_join(
        enriched_grants,
        membership_flags,
        ["group_name", "user_name"],
        like=current_grants,
    )
    has_non_member_user = col("user_name").isNotNull() & col("is_member").isNull()
    return enriched_grants.select(
        "grant_id",
        explode(
            array_except(_normalise_access_types(), coalesce("used", array()))
        ).alias("access_type"),
        "user_name",
        "group_name",
        *TABLE_KEY_COLUMNS,
        (coalesce("members", lit(0)) + has_non_member_user.cast("int")).alias(
            "holder_count"
        ),
        col("used").isNull().alias("whole_grant"),
    )


def access_lists(
    events: DataFrame, grants: DataFrame, members: DataFrame, mapping: DataFrame
) -> DataFrame:
    """List the current grant holders of each mapped table, with their rights and last access time."""
    is_current = _is_valid_at(_latest_event_time(events))
    current_grants = grants.filter(
        is_current
        & all_not_null(*TABLE_KEY_COLUMNS)
        & (size(_normalise_access_types()) > 0)
    ).select(
        "grant_id",
        struct(*TABLE_KEY_COLUMNS).alias("scope"),
        _normalise_access_types().alias("rights"),
        "user_name",
        "group_name",
    )
    memberships = checkpoint_rows(_memberships(members.filter(is_current)))
    inherited_grants = blocked_join(
        current_grants.drop("user_name").dropna(), memberships, ["group_name"]
    )
    all_rights = sort_array(array_distinct(flatten(collect_set("rights")))).alias(
        "rights"
    )
    holders = checkpoint_rows(
        current_grants.unionByName(inherited_grants)
        .drop("group_name")
        .dropna()
        .distinct()
        .groupBy("scope", "user_name")
        .agg(count("*").alias("grant_count"), all_rights)
    )
    tables = latest_per_key(
        mapping.filter(has_table()).select(*TABLE_KEY_COLUMNS, "seq", "owner_team"),
        TABLE_KEY_COLUMNS,
        ["seq"],
    )
    tables = checkpoint_rows(
        tables.select(
            *TABLE_KEY_COLUMNS,
            "owner_team",
            explode(get_table_scopes(ANY)).alias("scope"),
        )
    )
    table_user_keys = [*TABLE_KEY_COLUMNS, "user_name"]
    last_accesses = (
        events.filter(is_allowed())
        .groupBy(table_user_keys)
        .agg(F.max("event_time").alias("last_used"))
    )
    return (
        blocked_join(tables, holders, ["scope"])
        .groupBy(table_user_keys)
        .agg(
            first("owner_team").alias("owner_team"),
            F.sum("grant_count").alias("grant_count"),
            all_rights,
        )
        .withColumn("rights", array_join("rights", ","))
        .join(last_accesses, table_user_keys, "left")
    )


def _covering_periods(
    events: DataFrame, grants: DataFrame, members: DataFrame
) -> Lookup:
    """Map each ``request`` to its matching grants and the (possibly empty) periods its user holds them."""
    requests = checkpoint_rows(events.select("request").distinct()).select(
        "request", "request.*"
    )
    memberships = members.filter(all_not_null("user_name", "group_name")).select(
        "user_name", "group_name", *_VALIDITY_COLUMNS
    )
    group_requests = lookup_join(
        requests, memberships.distinct(), ["user_name"], "inner"
    ).drop("user_name")
    expanded_requests = requests.unionByName(
        group_requests, allowMissingColumns=True
    ).select(
        "request",
        "access_type",
        struct("user_name", "group_name").alias("principal"),
        explode(get_table_scopes(ANY)).alias("scope"),
        struct(*_VALIDITY_COLUMNS).alias("membership"),
    )

    null_name = lit(None).cast("string")
    principals = array(
        struct("user_name", null_name.alias("group_name")),
        struct(null_name.alias("user_name"), "group_name"),
    )
    permissions = (
        grants.filter(all_not_null(*TABLE_KEY_COLUMNS))
        .withColumn("principal", explode(principals))
        .filter(coalesce("principal.user_name", "principal.group_name").isNotNull())
        .withColumns(
            {
                "scope": struct(*TABLE_KEY_COLUMNS),
                "access_type": explode(_normalise_access_types()),
            }
        )
    )
    join_keys = ["principal", "scope", "access_type"]
    periods = lookup_join(
        expanded_requests,
        permissions.select(*join_keys, "grant_id", *_VALIDITY_COLUMNS),
        join_keys,
        "inner",
    ).select(
        "request",
        "grant_id",
        greatest("valid_from", "membership.valid_from").alias("valid_from"),
        least("valid_to", "membership.valid_to").alias("valid_to"),
    )
    return Lookup.store(periods, ["request"])


def _memberships(members: DataFrame) -> DataFrame:
    return members.select("group_name", "user_name").dropna().distinct()


def _request_key() -> Column:
    return struct(
        "user_name",
        _lower_ascii(col("access_type")).alias("access_type"),
        *TABLE_KEY_COLUMNS,
    ).alias("request")


def _normalise_access_types() -> Column:
    return array_distinct(transform(array_compact("access_types"), _lower_ascii))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _is_valid_at(timestamp: Column) -> Column:
    start, end = map(col, _VALIDITY_COLUMNS)
    return (
        timestamp.isNotNull()
        & (start.isNull() | (start <= timestamp))
        & (end.isNull() | (timestamp < end))
    )


def _latest_event_time(events: DataFrame) -> Column:
    return moment(events.agg(F.max("event_time").cast("string")).first()[0])

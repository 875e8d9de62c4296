"""Users potentially affected by an incident or a compromised account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    is_denied,
    is_error,
    get_table_scopes,
)
from laketrail.functions.times import MINUTE, time_bucket
from laketrail.operators.graphs import connected_components
from laketrail.operators.intervals import is_non_empty_interval
from laketrail.operators.joins import lookup_join
from laketrail.operators.series import Series
from laketrail.plans.telemetry.hosts import host_column
from laketrail.session import checkpoint_rows, write_scratch_table


def incident_user_activity(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Summarise each user's access to the affected data during each incident, and flag prior access.

    A null database or table name on an incident is a wildcard. Each event is therefore joined to
    incidents on four scopes: its table, its database, its table name in any database, and all tables.
    """
    incident_scopes = incidents.select(
        "incident_id",
        "opened_at",
        "closed_at",
        struct(*TABLE_KEY_COLUMNS).alias("scope"),
    )
    in_incident = col("event_time") >= col("opened_at")
    incident_event_time = when(in_incident, col("event_time"))
    scoped_events = events.filter(col("event_time").isNotNull()).select(
        "user_name",
        "event_time",
        "allowed",
        explode(get_table_scopes(wildcard=None)).alias("scope"),
    )
    return (
        lookup_join(scoped_events, incident_scopes, ["scope"], "inner")
        .filter(is_non_empty_interval("event_time", "closed_at"))
        .groupBy("incident_id", "user_name")
        .agg(
            count_if(in_incident).alias("event_count"),
            count_if(in_incident & is_denied()).alias("denied_count"),
            F.min(incident_event_time).alias("first_event"),
            F.max(incident_event_time).alias("last_event"),
            bool_or(~in_incident).alias("seen_before"),
        )
        .filter(col("event_count") > 0)
    )


def incident_timelines(
    incidents: DataFrame, events: DataFrame, apps: DataFrame, logs: DataFrame
) -> DataFrame:
    """Build a timeline for each incident, with entries numbered chronologically.

    A timeline contains the accesses to the affected data during the incident, the starts of the
    applications that made them, and the errors logged during the incident by the hosts that served them.
    """
    in_incident = (col("entry_time") >= col("opened_at")) & is_non_empty_interval(
        "entry_time", "closed_at"
    )
    incident_columns = ["incident_id", "opened_at", "closed_at"]
    source_id_expr = "string(doc_id) AS source_id"
    scoped_events = events.withColumn(
        "scope", explode(get_table_scopes(wildcard=None))
    ).selectExpr(
        "scope",
        "event_time AS entry_time",
        "'access' AS kind",
        source_id_expr,
        "user_name",
        "host",
        "app_id",
    )
    incident_scopes = incidents.select(
        *incident_columns, struct(*TABLE_KEY_COLUMNS).alias("scope")
    )
    accesses = (
        lookup_join(scoped_events, incident_scopes, ["scope"], "inner")
        .filter(in_incident)
        .drop("scope")
    )
    accesses = write_scratch_table(accesses, "incident-accesses")

    app_starts = apps.join(
        accesses.select("incident_id", "app_id").dropna().distinct(), "app_id"
    ).selectExpr(
        "incident_id",
        "started_at AS entry_time",
        "'app_start' AS kind",
        "app_id AS source_id",
        "user_name",
    )
    error_logs = logs.filter(is_error()).withColumn("host", host_column(logs))
    error_logs = error_logs.selectExpr(
        "host", "ts AS entry_time", "'error' AS kind", source_id_expr
    )
    errors = lookup_join(
        error_logs,
        accesses.select(*incident_columns, "host").distinct(),
        ["host"],
        "inner",
    ).filter(in_incident)

    entries = accesses.unionByName(app_starts, allowMissingColumns=True).unionByName(
        errors, allowMissingColumns=True
    )
    series = Series(["incident_id"], "entry", time_bucket(col("entry_time"), MINUTE))
    points = series.points(
        entries.withColumn("entry", struct("entry_time", "kind", "source_id")),
        *(F.min(name).alias(name) for name in ("user_name", "host")),
    )
    numbered_entries = series.running(points, entry_no=(F.sum, lit(1)))
    return numbered_entries.select(
        "incident_id", "entry_no", "entry.*", "user_name", "host"
    )


def shared_address_groups(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared client IP; ``group_id`` is the minimum user name.

    Each user of an IP is linked to that IP's minimum user name rather than to every other user,
    so even an IP shared by everyone adds only one edge per user.
    """
    user = col("user_name")
    logins = checkpoint_rows(
        events.filter(user != "").select(user, "client_ip").distinct()
    )
    logins_with_ip = logins.filter(col("client_ip") != "")
    min_user_per_ip = logins_with_ip.groupBy("client_ip").agg(
        F.min("user_name").alias("anchor")
    )
    edges = lookup_join(logins_with_ip, min_user_per_ip, ["client_ip"], "inner").filter(
        user != col("anchor")
    )
    components = connected_components(edges.select("user_name", "anchor")).toDF(
        "user_name", "component"
    )
    users = checkpoint_rows(
        logins.select("user_name")
        .distinct()
        .join(components, "user_name", "left")
        .withColumn("component", coalesce("component", "user_name"))
    )
    groups = users.groupBy("component").agg(
        F.min("user_name").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(users, groups, ["component"], "inner").drop("component")

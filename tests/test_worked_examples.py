"""Test edge cases of the analyses on small inputs with hand-computed expected results."""

import pytest

from laketrail.plans.applications import accounting, timelines
from laketrail.plans.lineage import flows
from laketrail.plans.load import activity, correlations
from laketrail.plans.naming.upkeep import mapping_suggestions
from laketrail.plans.quality.index import user_spelling_variants
from laketrail.plans.security import exposure, grants
from laketrail.plans.telemetry.hosts import rolling_host_metrics
from laketrail.plans.usage import ageing, summaries
from tests.helpers import assert_rows, at, collect_rows

ORDERS_TABLE_FIELDS = {"db_name": "sales", "table_name": "orders"}


@pytest.fixture
def rows(table):
    """``rows(name, columns, values, **defaults)`` builds a table from tuples for a subset of its columns."""

    def build(name, columns, values, **defaults):
        return table(
            name,
            [defaults | dict(zip(columns.split(), row, strict=True)) for row in values],
        )

    return build


def make_host_struct(host):
    return {"name": host}


def test_window_includes_start_and_excludes_end(rows):
    metrics = rows("metric_docs", "ts cpu_pct", [(at(0), 10), (at(45), 30), (None, 99)])
    windows = rolling_host_metrics(metrics).select(
        "window_start", "doc_count", "avg_cpu_pct", "max_cpu_pct"
    )
    earlier = [(at(start), 1, 10.0, 10) for start in (-45, -30, -15)]
    assert_rows(
        windows,
        [
            *earlier,
            (at(0), 2, 20.0, 30),
            *((at(start), 1, 30.0, 30) for start in (15, 30, 45)),
        ],
    )


def test_activity_includes_hosts_from_either_input_and_excludes_null_host(rows):
    accesses = [("a", "ann", 1), ("a", "ann", 0), ("a", None, None), (None, "bob", 1)]
    metrics = rows(
        "metric_docs",
        "host cpu_pct",
        [(make_host_struct("A"), 10), (make_host_struct("A"), None), (None, 50)],
    )
    by_host = activity.activity_by_host(
        rows("audit_index", "host user_name allowed", accesses), metrics
    )
    assert_rows(by_host, [("a", 3, 1, 1, 0, None, None), ("A", 0, 0, 0, 2, 10.0, None)])


def test_hourly_access_and_cpu_thresholds_are_inclusive(rows):
    minutes = {"a": [0, 1, 59, 60], "b": [0, 1, 59, 60], "c": [0, 1, 59, 60, 61]}
    events = rows(
        "audit_index",
        "host event_time",
        [(h, at(m)) for h in minutes for m in minutes[h]],
        **ORDERS_TABLE_FIELDS
    )
    readings = [
        (make_host_struct("a"), 70),
        (make_host_struct("a"), 90),
        (make_host_struct("b"), 79),
        (make_host_struct("c"), 99),
    ]
    metrics = rows(
        "metric_docs", "host cpu_pct", readings, ts=at(30), component="datanode"
    )
    assert_rows(activity.load_during_access(events, metrics), [("a", at(), 3, 1, 80.0)])


def test_denials_one_hour_after_gc_pauses_correlate_at_lag_one(rows):
    pauses = [
        (at(60 * hour), {"namenode": {"gc_pause_ms": ms}})
        for hour, ms in enumerate([100, 0, 200])
    ]
    accesses = [(at(60), 0), (at(120), 1), (at(180), 0), (at(239), 0)]
    events = rows("audit_index", "event_time allowed", accesses)
    metrics = rows("metric_docs", "ts hadoop", pauses)
    _, hours, coefficients = zip(
        *sorted(collect_rows(correlations.gc_denial_correlation(events, metrics)))
    )
    assert hours == (1, 2, 3, 4, 3, 2, 1)
    assert coefficients[4:] == (pytest.approx(1), pytest.approx(-1), None)


def test_app_run_interval_includes_start_and_excludes_end(rows):
    runs = [
        (at(0), at(10), "ann"),
        (at(10), None, None),
        (at(5), at(5), "ann"),
        (at(9), at(1), "ann"),
    ]
    accesses = [
        (1, at(-1), "ann"),
        (2, at(0), "ann"),
        (3, at(5), "ANN"),
        (4, at(10), None),
        (5, None, "ann"),
    ]
    events = rows("audit_index", "doc_id event_time user_name", accesses, db_name="")
    counts = timelines.apps_running_at_access(
        events, rows("app_runs", "started_at finished_at user_name", runs)
    )
    assert_rows(
        counts.select("doc_id", "running_apps", "own_apps"),
        [(1, 0, 0), (2, 1, 1), (3, 1, 0), (4, 1, 0)],
    )


def test_hourly_change_treats_missing_previous_hour_as_zero(rows):
    accesses = [
        (at(0), "ann"),
        (at(59), "ann"),
        (at(60), None),
        (at(180), "bob"),
        (None, "bob"),
    ]
    rates = summaries.hourly_access_rate(
        rows("audit_index", "event_time user_name", accesses, allowed=0)
    )
    assert_rows(
        rates.drop("db_name"),
        [(at(0), 2, 2, 1, 2), (at(60), 1, 1, 0, -1), (at(180), 1, 1, 1, 1)],
    )


def test_full_app_usage_is_attributed_once_per_user(rows):
    accesses = [
        ("ann", "x"),
        ("ann", "x"),
        (None, "x"),
        (None, "y"),
        ("bob", "y"),
        ("eve", "unknown"),
    ]
    apps = rows(
        "app_runs",
        "app_id memory_seconds vcore_seconds",
        [("x", 100, 1), ("y", None, 2)],
    )
    consumers = accounting.heavy_consumers(
        rows("audit_index", "user_name app_id", accesses), apps
    )
    assert_rows(
        consumers,
        [("ann", 2, 1, 100, 1, 1), (None, 2, 2, 100, 3, 1), ("bob", 1, 1, 0, 2, 3)],
    )


def test_adjacent_intervals_do_not_overlap(rows):
    periods = [(1, at(10), at(20)), (2, at(30), None), (3, at(15), at(15))]
    runs = [
        ("before", at(0), at(10)),
        ("inside", at(12), at(13)),
        ("open", at(20), None),
    ]
    incidents = rows("incidents", "incident_id opened_at closed_at", periods)
    overlaps = timelines.apps_during_incident(
        incidents, rows("app_runs", "app_id started_at finished_at", runs)
    )
    assert_rows(
        overlaps.drop("user_name", "queue_name"),
        [(1, "inside", at(12), at(13)), (2, "open", at(30), None)],
    )


def test_access_types_ignore_case_but_not_whitespace_and_last_write_excludes_denials(
    rows,
):
    accesses = [
        ("SELECT", 1, at(9)),
        ("read ", 1, at(9)),
        (None, 0, at(9)),
        ("Drop", 1, at(1)),
        ("write", 0, at(2)),
    ]
    summary = summaries.read_write_summary(
        rows("audit_index", "access_type allowed event_time", accesses)
    )
    assert_rows(summary, [(None, None, None, 1, 2, 2, 2, at(1))])


def test_mapping_suggestion_requires_three_matching_events(rows, lookup):
    accesses = [
        ("/w/new/dt=1/f", "a"),
        ("/w/new/f.parquet", "a"),
        ("/w/new/", "a"),
        ("/w/new", "b"),
    ]
    accesses += [("/w/rare", "a")] * 2 + [("/w/sales/f", "a")] * 3
    suggestions = mapping_suggestions(
        rows("audit_raw", "resource_path tbl", accesses, db="fresh"), lookup
    )
    assert_rows(suggestions, [("/w/new", "fresh", "a", 3, 4)])


def test_case_realm_and_whitespace_variants_normalize_to_one_account(rows):
    names = ["ann", "ann", "ANN@EXAMPLE", "ann ", "bob", "bob", "", " ", None]
    variants = user_spelling_variants(rows("audit_index", "user_name", zip(names)))
    assert_rows(
        variants,
        [
            ("ann", "ann", 2, 3, 4),
            ("ann", "ANN@EXAMPLE", 1, 3, 4),
            ("ann", "ann ", 1, 3, 4),
        ],
    )


def test_failures_are_grouped_by_whether_app_had_denials(rows):
    runs = [
        ("a", "FAILED", 5, at()),
        ("b", "SUCCEEDED", 7, at()),
        ("c", "KILLED", None, at()),
        ("d", None, 1, None),
    ]
    events = rows(
        "audit_index",
        "app_id allowed",
        [("a", 0), ("a", 0), ("b", 0), ("c", 1), ("d", 0)],
    )
    apps = rows(
        "app_runs",
        "app_id final_status memory_seconds finished_at",
        runs,
        queue_name="q",
    )
    assert_rows(
        accounting.failures_by_denial(events, apps),
        [("q", True, 2, 1, 0.5, 5), ("q", False, 1, 1, 1, 0)],
    )


def test_audit_between_polls_marks_host_as_audited_ignoring_case(rows):
    polls = [
        (
            make_host_struct(host),
            at(minute),
            {"datanode": {"bytes_read": minute * (host != "idle"), "bytes_written": 0}},
        )
        for host in ("early", "Upper", "blind", "idle")
        for minute in (30, 270)
    ]
    audits = [
        ("early", at(30)),
        ("UPPER", at(270)),
        ("blind", at(29)),
        ("blind", at(271)),
    ]
    events = rows("audit_index", "host event_time", audits)
    metrics = rows("metric_docs", "host ts hadoop", polls, doc_id=1)
    assert_rows(
        activity.unaudited_host_hours(events, metrics),
        [("blind", at(240), 240, 0, at(30))],
    )


@pytest.fixture
def permissions(rows):
    """Return events, grants and memberships as of minute 30. Ann is a group member during minutes [10, 20)."""
    grant_rows = [
        (1, None, "staff", "*", ["READ", "write", None], None),
        (2, "bob", "staff", "orders", ["drop", "Drop"], None),
        (3, "eve", None, "orders", ["read"], at(30)),
    ]
    memberships = [
        ("ann", at(10), at(20)),
        ("bob", None, None),
        ("bob", at(5), None),
        (None, None, None),
    ]
    accesses = [
        (1, "ann", at(10), 1),
        (2, "ann", at(20), 1),
        (3, "ann", at(19), 0),
        (4, "ann", at(20), 0),
    ]
    accesses += [(5, "Bob", at(1), 1), (6, "eve", at(30), 1), (7, "kim", None, 1)]
    return (
        rows(
            "audit_index",
            "doc_id user_name event_time allowed",
            accesses,
            access_type="Read",
            **ORDERS_TABLE_FIELDS
        ),
        rows(
            "grants",
            "grant_id user_name group_name table_name access_types valid_to",
            grant_rows,
            db_name="sales",
        ),
        rows(
            "group_members",
            "user_name valid_from valid_to",
            memberships,
            group_name="staff",
        ),
    )


def test_group_grant_covers_access_only_during_membership(permissions):
    findings = grants.grant_findings(*permissions).select(
        "doc_id", "finding", "grant_id"
    )
    outside_period = [(2, "outside_period", 1), (6, "outside_period", 3)]
    assert_rows(
        findings,
        [*outside_period, (3, "denied_despite_grant", 1), (5, "no_grant", None)],
    )


def test_grant_holders_are_deduplicated_and_expired_grants_excluded(permissions, rows):
    unused = grants.unused_permissions(*permissions).select(
        "grant_id", "access_type", "holder_count", "whole_grant"
    )
    assert_rows(unused, [(1, "write", 1, False), (2, "drop", 1, True)])
    mapping = rows(
        "table_mapping",
        "seq owner_team",
        [(1, "old"), (2, None)],
        **ORDERS_TABLE_FIELDS
    )
    access_lists = grants.access_lists(*permissions, mapping)
    assert_rows(
        access_lists, [("sales", "orders", "bob", None, 2, "drop,read,write", None)]
    )


def test_timeline_breaks_ties_by_kind_then_string_id(rows):
    incidents = rows(
        "incidents", "incident_id opened_at closed_at", [(1, at(10), at(20))]
    )
    events = rows(
        "audit_index",
        "doc_id event_time",
        [(9, at(10)), (10, at(10)), (1, at(20))],
        host="a",
        app_id="x",
    )
    log_rows = [
        (1, make_host_struct("a"), at(10)),
        (2, make_host_struct("b"), at(10)),
        (3, make_host_struct("a"), at(9)),
    ]
    logs = rows("log_docs", "doc_id host ts", log_rows, log_level="fatal")
    apps = rows("app_runs", "app_id started_at", [("x", at(-99)), ("y", at(15))])
    entries = exposure.incident_timelines(incidents, events, apps, logs).select(
        "entry_no", "kind", "source_id"
    )
    assert_rows(
        entries,
        [
            (1, "app_start", "x"),
            (2, "access", "10"),
            (3, "access", "9"),
            (4, "error", "1"),
        ],
    )


def test_table_is_stale_only_if_source_is_strictly_newer(rows, any_size):
    accesses = [
        (name, "read", app, None)
        for name in ("same", "b", "a", "never", "target")
        for app in "xy"
    ]
    accesses += [
        (name, "write", app, at(5)) for name in ("target", "fresh") for app in "xy"
    ]
    accesses += [
        (name, "Update", None, at(time))
        for name, time in (("same", 5), ("a", 6), ("b", 6), ("fresh", 6))
    ]
    events = rows(
        "audit_index",
        "table_name access_type app_id event_time",
        accesses,
        db_name="d",
        allowed=1,
    )
    assert_rows(
        flows.stale_tables(events), [("d", "target", at(5), 4, 2, "d", "a", at(6))]
    )


def test_reads_are_flagged_between_failed_write_and_next_write(rows):
    accesses = [
        (1, "write", "fine", at(5)),
        (2, "write", "bad", at(5)),
        (3, "create", None, at(9)),
    ]
    accesses += [
        (4, "read", None, at(5)),
        (5, "read", None, at(6)),
        (6, "read", "bad", at(7)),
    ]
    accesses += [(7, "SELECT", "fine", at(9)), (8, "read", None, at(10))]
    events = rows(
        "audit_index",
        "doc_id access_type app_id event_time",
        accesses,
        allowed=1,
        **ORDERS_TABLE_FIELDS
    )
    flagged = flows.reads_after_failed_writes(
        events, rows("app_runs", "app_id final_status", [("bad", "KILLED")])
    )
    assert_rows(
        flagged.select("doc_id", "writer_app_id", "written_at"),
        [(5, "bad", at(5)), (7, "bad", at(5))],
    )


def test_read_age_uses_first_valid_partition_date_in_path(rows):
    paths = [
        "dt=2025-05-06",
        "/dt=2025-02-30//dt=2025-05-01/dt=2020-01-01/",
        "/dt=2025-05-01/f",
        "/dt=2024-05-05",
    ]
    paths += ["/xdt=2025-05-01", "/dt=2025-05-011", "/dt=0000-01-01", "/dt=2025-5-1"]
    events = rows(
        "audit_index",
        "resource_path",
        zip(paths),
        event_time=at(),
        access_type="read",
        allowed=1,
        **ORDERS_TABLE_FIELDS
    )
    assert_rows(
        ageing.partition_read_age(events), [("sales", "orders", 4, 3, 4, 365, 365)]
    )

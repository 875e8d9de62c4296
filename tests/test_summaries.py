"""Test edge cases of the standard reports and audit trail analyses."""

import pytest

from laketrail.plans.security import trails
from laketrail.plans.telemetry.hosts import host_summary
from laketrail.plans.usage import queries, summaries
from tests.helpers import assert_rows, at, physical_plan, collect_rows, settings

EVENTS_SCHEMA = (
    "user string, db_name string, table_name string, event_time string, evtTime string"
)
ACCESS_ROWS = [
    ("b", "d1", "t1", "unused", "11:00"),
    ("a", "d1", "t1", "unused", "10:00"),
    ("a", "d1", "t1", "unused", "09:00"),
    ("b", "d2", "t2", "unused", "12:00"),
    (None, None, None, "unused", "08:00"),
    ("c", "d2", "t2", "unused", None),
]
ANN = {"user_name": "ann", "db_name": "core", "table_name": "ledger"}


def test_summary_time_range_uses_highest_priority_time_column(frame):
    summary = summaries.user_resource_summary(frame(EVENTS_SCHEMA, ACCESS_ROWS)).filter(
        "user IN ('a', 'c')"
    )
    assert_rows(
        summary,
        [("a", "d1", "t1", 2, "09:00", "10:00"), ("c", "d2", "t2", 1, None, None)],
    )


def test_summary_omits_time_range_without_time_column(frame):
    summary = summaries.user_resource_summary(
        frame(EVENTS_SCHEMA, ACCESS_ROWS).drop("event_time", "evtTime")
    )
    assert summary.columns == ["user", "db_name", "table_name", "access_count"]


def test_top_users_break_ties_by_name_with_nulls_last(frame):
    events = frame(EVENTS_SCHEMA, ACCESS_ROWS)
    assert collect_rows(summaries.top_users(events, 3)) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]
    assert collect_rows(summaries.top_users(events, 0)) == []
    with pytest.raises(ValueError, match="negative"):
        summaries.top_users(events, -1)
    with pytest.raises(ValueError, match="no user column"):
        summaries.top_users(events.drop("user"))


def test_top_users_prunes_columns_and_avoids_full_sort(spark, odd_dir):
    plan = physical_plan(queries.top_users(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<user_name:string>" in plan


def test_resources_are_sorted_by_descending_access_count(frame):
    frequency = summaries.resource_access_frequency(frame(EVENTS_SCHEMA, ACCESS_ROWS))
    assert collect_rows(frequency) == [
        ("d1", "t1", 3),
        ("d2", "t2", 2),
        (None, None, 1),
    ]


def test_host_summary_handles_flattened_and_missing_columns(frame):
    metrics = frame(
        "`host.name` string, `hadoop.application.allocated.mb` int",
        [("h1", 100), ("h1", None), ("h2", None), (None, 50)],
    )
    logs = frame(
        "host struct<name: string>",
        [({"name": name},) for name in ("h1", "h1", "h9", None)],
    )
    expected = [
        ("h1", 100.0, None, 2),
        ("h2", None, None, None),
        (None, 50.0, None, None),
    ]
    assert_rows(host_summary(metrics, logs), expected)
    assert host_summary(metrics).dtypes == host_summary(metrics, logs).dtypes


def test_session_continues_when_gap_equals_timeout(table):
    times = [at(1), at(31), at(61), at(91, microseconds=1)]
    sessions = trails.user_sessions(
        table("audit_index", [ANN | {"event_time": t} for t in times])
    )
    assert_rows(
        sessions.select("session_start", "event_count"), [(times[0], 3), (times[3], 1)]
    )


def test_denial_burst_window_spans_midnight_and_excludes_lower_bound(table):
    times = [at(-9), at(-8), at(-1), at(0), at(1), at(1)]
    denials = [
        ANN | {"event_id": n, "event_time": t, "allowed": 0}
        for n, t in enumerate(times)
    ]
    assert collect_rows(trails.denial_bursts(table("audit_index", denials * 2))) == [
        ("ann", at().date(), 5, at(1), 3)
    ]


def test_denial_streak_is_counted_across_partitions(spark, table, any_size):
    outcomes = [1, *[0] * 500, 1, 1, 0]
    events = [
        ANN | {"doc_id": n, "event_time": at(n // 2), "allowed": a}
        for n, a in enumerate(outcomes)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = trails.denied_then_allowed(table("audit_index", events))
        assert collect_rows(result, "doc_id", "denial_streak", "first_denied_at") == [
            (501, 500, at(0))
        ]

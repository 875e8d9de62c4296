"""Test the rules for resolving an event's database and table names."""

import pytest

from laketrail.operators.skew import HotKeySalter
from laketrail.plans.naming.enrichment import enrich
from laketrail.plans.naming.history import resolve_as_of
from laketrail.plans.naming.lookup import MatchRule, TableLookup
from laketrail.session import write_scratch_table
from tests.helpers import assert_rows, at, physical_plan, collect_rows

MAPPING_SCHEMA = "seq int, table_path string, db_name string, table_name string"
MAPPING_ROWS = [
    (1, "/w/sales/", "sales", "orders"),
    (2, "/w/sales/eu", "sales", "orders_eu"),
    (3, "/w/hr//", "hr", None),
    (4, "/", "root", "everything"),
    (5, None, "no", "path"),
    (6, "/w/fin", "fin", "first_entry"),
    (7, "/w/fi", "fi", "between"),
    (8, "/w/fin/", "fin", "second_entry"),
    (9, "/w/h", "h", "later"),
    (10, "/W/%_", "up", "literal"),
]

# Expected table for each path under the first-match, longest-prefix and whole-segment rules.
EXPECTED_TABLES = {
    "/w/sales": ("orders", "orders", "orders"),
    "/w/sales//": ("orders", "orders", "orders"),
    "/w/sales/eu/f": ("orders", "orders_eu", "orders"),
    "/w/sales_old/f": ("orders", "orders", None),
    "/w/hr/p": (None, None, None),
    "/w/fin/x": ("second_entry", "second_entry", "second_entry"),
    "/w/fix": ("between", "between", None),
    "/W/%_/f": ("literal", "literal", "literal"),
    **dict.fromkeys(
        ["/W/ab", "/w/%_", "//w/sales", "/w", "/", "", None], (None, None, None)
    ),
}


@pytest.mark.parametrize(("place", "rule"), list(enumerate(MatchRule)))
def test_match_rules(frame, place, rule):
    events = frame("resource_path string", [(path,) for path in EXPECTED_TABLES] * 2)
    resolved = TableLookup(frame(MAPPING_SCHEMA, MAPPING_ROWS), rule).resolve(events)
    expected = [(path, tables[place]) for path, tables in EXPECTED_TABLES.items()]
    assert_rows(resolved.select("resource_path", "mapped_table"), expected * 2)


def test_empty_mapping_preserves_all_events(frame, any_size):
    resolved = TableLookup(frame(MAPPING_SCHEMA, [])).resolve(
        frame("resource_path string", [("/w",), (None,)])
    )
    assert_rows(resolved, [("/w", None, None, None), (None, None, None, None)])


def test_small_mapping_does_not_shuffle_events(frame, lookup):
    plan = physical_plan(
        enrich(frame("resource_path string", [("/w/sales/f",)]), lookup)
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_large_mapping_shuffles_only_events_requiring_lookup(frame, monkeypatch):
    rows = [
        ("/w/sales/f", None, None, "a"),
        ("/w/sales/f", "own", "own", "b"),
        (None, None, None, "c"),
    ]
    events = write_scratch_table(
        frame("resource_path string, db string, tbl string, request string", rows),
        "events",
    )
    lookup = TableLookup(frame(MAPPING_SCHEMA, MAPPING_ROWS), may_broadcast=False)
    captured_dfs = []
    find = HotKeySalter.find
    monkeypatch.setattr(
        HotKeySalter,
        "find",
        lambda df, *args, **kw: captured_dfs.append(df) or find(df, *args, **kw),
    )

    assert_rows(enrich(events, lookup).select("request"), [("a",), ("b",), ("c",)])
    (shuffled,) = captured_dfs
    assert collect_rows(shuffled, "event.request") == [("a",)]
    assert "request" not in physical_plan(shuffled.select("path"))


@pytest.mark.parametrize("max_carried_edits", [0, 1, 64])
def test_resolves_nested_paths_with_short_and_long_edit_histories(
    frame, table, max_carried_edits
):
    mapping = frame(
        MAPPING_SCHEMA, [(1, "/w/a", "db", "inner"), (2, "/w", "db", "outer")]
    )
    edits = [
        (1, at(10), True, "/w/a", None, None),
        (2, at(30), False, "/w/a", "db", "back"),
    ]
    edits += [(3, at(20), False, "/w", "db", "renamed")]
    expected = [
        (None, "inner"),
        (at(9), "inner"),
        (at(10), "outer"),
        (at(20), "renamed"),
        (at(30), "back"),
    ]
    events = frame(
        "event_time timestamp_ntz, resource_path string",
        [(time, "/w/a/f") for time, _ in expected],
    )
    resolved = resolve_as_of(
        events, mapping, table("mapping_edits", edits), max_carried_edits
    )
    assert ("Exchange" in physical_plan(resolved).replace("BroadcastExchange", "")) == (
        max_carried_edits < 2
    )
    assert_rows(resolved.select("event_time", "mapped_table"), expected)


@pytest.mark.parametrize(
    ("fields", "values", "db_name"),
    [
        ("db_name string", ("own",), "own"),
        ("db_name string", (None,), "sales"),
        ("DB_NAME string", ("own",), "own"),
        (
            "dbname string, db string, database string",
            ("fourth", "third", None),
            "third",
        ),
        ("database string", ("",), ""),
        ("dbname int", (5,), "5"),
    ],
)
def test_source_name_columns_are_coalesced_and_override_lookup(
    frame, lookup, fields, values, db_name
):
    enriched = enrich(
        frame(f"resource_path string, {fields}", [("/w/sales/f", *values)]), lookup
    )
    assert enriched.columns == ["resource_path", "db_name", "table_name"]
    assert collect_rows(enriched) == [("/w/sales/f", db_name, "orders")]


@pytest.mark.parametrize(
    ("field", "value", "path"),
    [
        ("resource struct<path: string>", {"path": "/w/sales/f"}, "/w/sales/f"),
        ("resource struct<name: string>", {"name": "/w/sales/f"}, None),
        ("resource string", "/w/sales/f", None),
        ("db struct<name: string>", {"name": "not a spelling"}, None),
    ],
)
def test_missing_path_field_is_derived_or_null(frame, lookup, field, value, path):
    enriched = enrich(frame(field, [(value,)]), lookup)
    assert enriched.columns == [
        field.split()[0],
        "resource_path",
        "db_name",
        "table_name",
    ]
    assert collect_rows(enriched, "resource_path", "db_name") == [
        (path, path and "sales")
    ]


def test_nested_path_field_is_used_in_place_without_column_collisions(frame, lookup):
    events = frame(
        "file struct<uri: string>, path_key int, matches int",
        [({"uri": "/w/sales"}, 1, 2)],
    )
    assert collect_rows(enrich(events, lookup, "file.uri")) == [
        (("/w/sales",), 1, 2, "sales", "orders")
    ]


def test_mapping_edits_apply_from_their_effective_time(frame, table):
    mapping = frame(MAPPING_SCHEMA, [(1, "/w/a", "db", "original")])
    edits = [
        (4, at(10), False, "/w/a/", "db", "renamed"),
        (3, at(10), True, "/w/a", None, None),
        (2, at(20), True, "/w/a", None, None),
        (1, at(5), False, "/w", "db", "fallback"),
    ]
    expected = {
        None: "original",
        at(9): "original",
        at(10): "renamed",
        at(20): "fallback",
    }
    events = frame(
        "event_time timestamp_ntz, resource_path string",
        [(t, "/w/a/f") for t in expected],
    )
    resolved = resolve_as_of(events, mapping, table("mapping_edits", edits))
    assert_rows(resolved.select("event_time", "mapped_table"), expected.items())

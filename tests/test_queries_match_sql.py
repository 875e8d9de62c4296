"""Compare every query that has an exact result with its reference SQL statement run in DuckDB."""

import pytest

from laketrail.registry import all_queries
from laketrail.statements import load_statements
from tests.comparison import assert_matches_sql
from tests.helpers import LARGE_SCALE_SETTINGS, physical_plan, settings

QUERIES = all_queries()
SQL_STATEMENTS = load_statements()
EXACT_QUERY_NAMES = [name for name in QUERIES if name in SQL_STATEMENTS]

# Queries that depend on input statistics, are iterative, or return rows even for empty input.
SENSITIVE_TO_EMPTY_INPUT = [
    "prefix_lookup_as_of",
    "prefix_lookup_large_catalog",
    "access_rollup",
    "approx_hot_paths",
    "gc_denial_correlation",
    "shared_address_groups",
    "incident_downstream_tables",
    "table_importance_rank",
    "audit_reports_job",
    "host_metrics_job",
    "audit_lines_quarantine",
    "audit_index_upsert",
    "catalog_merge",
    "index_retention",
    "ingest_to_host_load_job",
    "owner_access_review_job",
    "incident_timeline_job",
    "unused_grants",
    "stale_derived_tables",
]


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    result = QUERIES[name](spark, data_dir)
    plan = physical_plan(result)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "EvalPython")
        if operator in plan
    ]
    assert_matches_sql(result, SQL_STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_sql_on_edge_cases_with_salted_keys_in_non_utc_time_zone(
    spark, odd_dir, name
):
    with settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir, min_rows=1
        )


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), SQL_STATEMENTS[name], empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_approximate_and_model_queries_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()

"""Generate standard reports from the audit index and host summaries from the metric indexes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from laketrail.functions.events import TABLE_KEY_COLUMNS
from laketrail.functions.schema import get_column_or_null
from laketrail.plans.load.activity import database_load_by_host
from laketrail.plans.telemetry.hosts import host_summary
from laketrail.plans.usage import summaries
from laketrail.session import checkpoint_rows
from laketrail.sources.indexes import IndexSource, IndexStore
from laketrail.sources.reports import Report, print_report, write_report

DEFAULT_METRICS_PATTERN = "metrics-hadoop.*"
DEFAULT_LOGS_PATTERN = "logs-hadoop.*"


def run_audit_reports(
    events: DataFrame, output: str | None = None, top_n: int = 10
) -> list[Report]:
    """Build the three audit reports in one scan of the events, then write them to ``output`` or print them.

    Counts are additive, so top users and table access frequencies are rolled up from the user-table summary.
    """
    user_col = summaries.user_column(events)
    summary = checkpoint_rows(summaries.user_resource_summary(events))
    top_users = summaries.top_users(summary, top_n, weight="access_count")
    frequency = summaries.resource_access_frequency(summary, weight="access_count")
    reports = [
        Report("user_resource_summary", summary, [user_col, *TABLE_KEY_COLUMNS]),
        Report("top_users", top_users, summaries.top_users_order(user_col)),
        Report(
            "resource_access_frequency", frequency, summaries.access_frequency_order()
        ),
    ]
    for report in reports:
        if output:
            write_report(report, output)
        else:
            print_report(report)
    return reports


def run_host_metrics(
    source: IndexSource,
    metrics_pattern: str = DEFAULT_METRICS_PATTERN,
    logs_pattern: str | None = None,
    output: tuple[IndexStore, str] | None = None,
    log_source: IndexSource | None = None,
    run_no: int | None = None,
) -> bool:
    """Summarise the matching indexes per host, then append the result to the ``output`` index or print it.

    Pass ``log_source`` if logs are stored separately from metrics. ``run_no`` is added to each row
    to identify the run. Returns False without writing anything if no metric documents match.
    """
    metrics = source.read(metrics_pattern)
    if metrics.isEmpty():
        print(f"No metric documents match {metrics_pattern}; nothing was written.")
        return False
    summary = host_summary(
        metrics, (log_source or source).read(logs_pattern) if logs_pattern else None
    )
    if run_no is not None:
        summary = summary.select(lit(run_no).alias("run_no"), "*")
    _append_or_print(Report("host_summary", summary, ["host"]), output)
    return True


def run_host_load(
    events: Sequence[DataFrame],
    metrics: DataFrame,
    logs: DataFrame,
    output: tuple[IndexStore, str] | None = None,
) -> None:
    """Compute database load per host, then append the result to the ``output`` index or print it.

    ``events`` holds the audit indexes, whose schemas may differ. Any input may come from a missing index.
    """
    accesses = reduce(DataFrame.union, map(_select_host_accesses, events))
    host_load = database_load_by_host(accesses, metrics, logs)
    _append_or_print(
        Report("host_load", host_load, ["host", desc("access_count"), "db_name"]),
        output,
    )


def _select_host_accesses(index: DataFrame) -> DataFrame:
    host, database, broken_line = (
        get_column_or_null(index.schema, n, "string")
        for n in ("host", "db_name", "broken_line")
    )
    return index.filter(broken_line.isNull()).select(
        host.cast("string").alias("host"), database.alias("db_name")
    )


def _append_or_print(report: Report, output: tuple[IndexStore, str] | None) -> None:
    if output:
        store, index = output
        store.append(index, report.rows)
    else:
        print_report(report)

"""Commands that run reports and queries on stored data."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count

from laketrail.cli import options
from laketrail.jobs.reporting import (
    DEFAULT_LOGS_PATTERN,
    DEFAULT_METRICS_PATTERN,
    run_audit_reports,
    run_host_load,
    run_host_metrics,
)
from laketrail.registry import all_queries
from laketrail.session import checkpoint_with_metrics
from laketrail.sources.reports import print_rows


def register(subparsers: options.Commands) -> None:
    """Register the reporting subcommands."""
    parser = options.add_command(subparsers, reports)
    parser.add_argument(
        "--index", required=True, help="index or pattern of enriched events"
    )
    parser.add_argument(
        "--output", help="folder for the CSV reports; without it they are printed"
    )
    parser.add_argument(
        "--top-n",
        type=int,
        default=10,
        help="number of top users (default: %(default)s)",
    )
    parser.add_argument(
        "--user-field", help="field of the user, if it is neither user nor user_name"
    )
    options.add_store_options(parser, wan_only=True)

    parser = options.add_command(subparsers, host_metrics)
    parser.add_argument(
        "--metrics",
        default=DEFAULT_METRICS_PATTERN,
        help="pattern (default: %(default)s)",
    )
    parser.add_argument("--logs", help="pattern of the log indexes to count per host")
    parser.add_argument(
        "--output-index", help="index to append to; without it the summary is printed"
    )
    options.add_store_options(parser)

    parser = options.add_command(subparsers, host_load)
    parser.add_argument(
        "--index",
        nargs="+",
        required=True,
        help="indexes or patterns of enriched events",
    )
    parser.add_argument(
        "--metrics",
        default=DEFAULT_METRICS_PATTERN,
        help="pattern (default: %(default)s)",
    )
    parser.add_argument(
        "--logs", default=DEFAULT_LOGS_PATTERN, help="pattern (default: %(default)s)"
    )
    parser.add_argument(
        "--output-index", help="index to append to; without it the result is printed"
    )
    options.add_store_options(parser)

    queries = all_queries()
    parser = options.add_command(subparsers, query)
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    options.add_table_options(parser)
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, it is printed",
    )
    parser.add_argument(
        "--print-rows",
        type=int,
        default=1000,
        help="most rows to print (default: %(default)s)",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        [
            "queries:",
            *(f"  {name}: {query_fn.__doc__}" for name, query_fn in queries.items()),
        ]
    )


def reports(spark: SparkSession, args: Namespace) -> None:
    """Report resource access by user, the top users and the most accessed tables."""
    events_df = options.build_index_store(spark, args).read(args.index)
    if not events_df.columns:
        raise SystemExit(f"No index matches {args.index}")
    if args.user_field:
        events_df = events_df.withColumn("user", col(args.user_field))
    run_audit_reports(events_df, args.output, args.top_n)


def host_metrics(spark: SparkSession, args: Namespace) -> None:
    """Summarise allocated memory, vcores and log counts per host."""
    store = options.build_index_store(spark, args)
    output = (store, args.output_index) if args.output_index else None
    run_host_metrics(store, args.metrics, args.logs, output)


def host_load(spark: SparkSession, args: Namespace) -> None:
    """Report host load by database from the stored audit, metric and log indexes."""
    store = options.build_index_store(spark, args)
    output = (store, args.output_index) if args.output_index else None
    run_host_load(
        [*map(store.read, args.index)],
        store.read(args.metrics),
        store.read(args.logs),
        output,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on the tables of a data folder or on stored indexes."""
    result_df = all_queries()[args.name](spark, options.build_data_folder(spark, args))
    if args.output:
        result_df.write.parquet(args.output)
        return
    preview_df, row_count = checkpoint_with_metrics(
        result_df.limit(args.print_rows + 1), count("*")
    )
    print_rows(preview_df.limit(args.print_rows))
    if row_count > args.print_rows:
        print("There are more rows; --output writes them all.")

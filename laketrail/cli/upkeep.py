"""Commands that maintain the mapping catalog and the stored index."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from laketrail.cli import options
from laketrail.jobs import index_upkeep
from laketrail.jobs.catalog import Catalog, load_mapping_files
from laketrail.jobs.daily import DailySketches, DailySummary
from laketrail.jobs.retention import RetainedIndex
from laketrail.sources.audit_files import read_numbered_lines
from laketrail.sources.mapping_csv import read_mapping
from laketrail.sources.snapshots import read_folder


def register(subparsers: options.Commands) -> None:
    """Register the maintenance subcommands."""
    parser = options.add_command(subparsers, load_mappings)
    parser.add_argument("--input", required=True, help="folder or glob of mapping CSVs")
    parser.add_argument(
        "--output", required=True, help="folder for the rows and the refused files"
    )

    parser = options.add_command(subparsers, create_catalog)
    parser.add_argument(
        "--mapping-path", required=True, help="the mapping CSV to start from"
    )
    parser.add_argument("--catalog", required=True, help="folder of the catalog")
    parser.add_argument(
        "--buckets", type=int, help="parts (default: by the size of the mapping)"
    )

    parser = options.add_command(subparsers, edit_catalog)
    parser.add_argument(
        "--input", required=True, help="Parquet folder of mapping edits"
    )
    parser.add_argument("--catalog", required=True, help="folder of the catalog")

    handlers = (upsert, backfill, compact, daily_summary, daily_sketches)
    parsers = {
        handler: options.add_command(subparsers, handler) for handler in handlers
    }
    for parser in parsers.values():
        parser.add_argument(
            "--input", required=True, help="folder of the events to read"
        )
        parser.add_argument(
            "--output", required=True, help="folder of the table to write or update"
        )
    parsers[upsert].add_argument(
        "--load", required=True, help="name of this load; it is applied once"
    )
    parsers[upsert].add_argument(
        "--start-from", help="append-only index that a new table starts with"
    )
    for handler in (daily_summary, daily_sketches):
        parsers[handler].add_argument(
            "--load", type=int, required=True, help="number of this load"
        )
    for handler in (upsert, backfill):
        options.add_lookup_options(parsers[handler])

    parser = options.add_command(subparsers, retain)
    parser.add_argument(
        "--output",
        required=True,
        help="folder of the retained events and their summary",
    )
    parser.add_argument(
        "--days", type=int, required=True, help="event dates this old or older expire"
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, help="as YYYY-MM-DD (default: today in UTC)"
    )
    parser.add_argument(
        "--add",
        nargs=2,
        metavar=("LOAD", "FOLDER"),
        help="a numbered load to store first",
    )


def load_mappings(spark: SparkSession, args: Namespace) -> None:
    """Load mapping CSVs with differing headers into one table, and list files with missing columns."""
    load_mapping_files(read_numbered_lines(spark, args.input), args.output)


def create_catalog(spark: SparkSession, args: Namespace) -> None:
    """Store a mapping as a catalog table that edits can be merged into."""
    Catalog(spark, args.catalog).create_from(
        read_mapping(spark, args.mapping_path), args.buckets
    )


def edit_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge added, renamed and dropped locations into a catalog."""
    Catalog(spark, args.catalog).merge(read_folder(spark, args.input))


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Enrich incoming events and upsert them by event id, so that redelivery creates no duplicates."""
    index = index_upkeep.EventIndex(spark, args.output)
    lookup = options.build_table_lookup(spark, args)
    if args.start_from and not index.exists():
        index.create_from(read_folder(spark, args.start_from))
    index.upsert(read_folder(spark, args.input), lookup, args.load)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing database and table names in stored events."""
    index_upkeep.backfill_names(
        read_folder(spark, args.input),
        options.build_table_lookup(spark, args),
        args.output,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an index partitioned by event date, removing duplicates appended by reruns."""
    index_upkeep.compact_index(read_folder(spark, args.input), args.output)


def daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of events into the daily access summary."""
    DailySummary(spark, args.output).merge(read_folder(spark, args.input), args.load)


def daily_sketches(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of events into the daily sketches of distinct users and paths."""
    DailySketches(spark, args.output).merge(read_folder(spark, args.input), args.load)


def retain(spark: SparkSession, args: Namespace) -> None:
    """Expire old date partitions, keeping their daily summary, and print the folders left to delete."""
    index = RetainedIndex(spark, args.output)
    if args.add:
        load_no, folder = args.add
        index.add(read_folder(spark, folder), int(load_no))
    for folder in index.expire(
        args.days, args.today or datetime.now(timezone.utc).date()
    ):
        print(folder)

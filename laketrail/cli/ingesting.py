"""Commands that ingest audit files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from laketrail.cli import options
from laketrail.jobs.incremental import IncrementalIngest
from laketrail.jobs.ingest import ingest_files, ingest_new_lines, validate_lines
from laketrail.jobs.standardise import append_standard_events
from laketrail.sources.audit_files import read_lines, read_numbered_lines
from laketrail.sources.reports import print_rows
from laketrail.sources.tables import table_path


def register(subparsers: options.Commands) -> None:
    """Register the ingestion subcommands."""
    parser = options.add_command(subparsers, ingest)
    options.add_audit_path_option(parser)
    parser.add_argument(
        "--index", required=True, help="index to append to; created if absent"
    )
    options.add_path_field_option(parser)
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--schema",
        help="the fields to keep, as DDL; saves the pass that discovers them",
    )
    mode_group.add_argument(
        "--new-files",
        action="store_true",
        help="only the events of files that the index lacks",
    )
    options.add_lookup_options(parser)
    options.add_store_options(parser)

    parser = options.add_command(subparsers, ingest_new)
    options.add_audit_path_option(parser)
    parser.add_argument(
        "--output", required=True, help="folder for the events and the record of files"
    )
    options.add_path_field_option(parser)
    options.add_lookup_options(parser)

    parser = options.add_command(subparsers, validate)
    options.add_audit_path_option(parser)
    parser.add_argument(
        "--output", required=True, help="folder for the events and the quarantine"
    )

    parser = options.add_command(subparsers, standardise)
    options.add_audit_path_option(parser)
    parser.add_argument(
        "--data-dir", required=True, help="data folder whose audit_index is appended to"
    )
    options.add_path_field_option(parser)
    options.add_lookup_options(parser)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Enrich audit events with database and table names, and append them to an index."""
    lookup = options.build_table_lookup(spark, args)
    store = options.build_index_store(spark, args)
    if args.new_files:
        ingest_new_lines(
            read_lines(spark, args.audit_path),
            lookup,
            store,
            args.index,
            args.path_field,
        )
    else:
        ingest_files(
            spark,
            args.audit_path,
            lookup,
            store,
            args.index,
            args.path_field,
            args.schema,
        )


def ingest_new(spark: SparkSession, args: Namespace) -> None:
    """Ingest audit files incrementally, skipping those fully processed by an earlier run."""
    job = IncrementalIngest(
        spark, args.output, options.build_table_lookup(spark, args), args.path_field
    )
    job.run_on_files(args.audit_path)


def validate(spark: SparkSession, args: Namespace) -> None:
    """Write valid events, quarantine malformed lines, and print a summary for each file."""
    file_summary_df = validate_lines(
        read_numbered_lines(spark, args.audit_path), args.output
    )
    print_rows(file_summary_df.orderBy("file_path"))


def standardise(spark: SparkSession, args: Namespace) -> None:
    """Append audit events to a data folder in the schema the queries expect; quarantine malformed lines."""
    lines_df = read_lines(spark, args.audit_path)
    lookup = options.build_table_lookup(spark, args)
    output_path, quarantine_path = (
        table_path(args.data_dir, name) for name in ("audit_index", "quarantine")
    )
    append_standard_events(
        lines_df, lookup, output_path, quarantine_path, args.path_field
    )

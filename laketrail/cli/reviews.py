"""Commands that write the tables used in security reviews."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from laketrail.cli import options
from laketrail.jobs import reviews


def register(subparsers: options.Commands) -> None:
    """Register the security review subcommands."""
    for handler in (check_grants, access_lists, incident_timelines):
        parser = options.add_command(subparsers, handler)
        parser.add_argument(
            "--output",
            required=True,
            help="folder of the table; a rerun replaces its rows",
        )
        options.add_table_options(parser)


def check_grants(spark: SparkSession, args: Namespace) -> None:
    """Find accesses allowed without a grant or outside its validity period, and those denied despite one."""
    reviews.store_grant_findings(
        spark, options.build_data_folder(spark, args), args.output
    )


def access_lists(spark: SparkSession, args: Namespace) -> None:
    """List who has permissions on each owner team's tables, and when they were last used."""
    reviews.store_access_lists(
        spark, options.build_data_folder(spark, args), args.output
    )


def incident_timelines(spark: SparkSession, args: Namespace) -> None:
    """Write a timeline of accesses, application starts and host errors for each incident."""
    reviews.store_incident_timelines(
        spark, options.build_data_folder(spark, args), args.output
    )

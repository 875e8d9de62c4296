"""Shared CLI options and factories for the objects they configure."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable
from typing import Any, Protocol

from pyspark.sql import SparkSession

from laketrail.functions.events import PATH_FIELD
from laketrail.jobs.catalog import Catalog
from laketrail.plans.naming.lookup import MatchRule, TableLookup
from laketrail.sources.indexes import (
    DEFAULT_PORT,
    FolderIndexes,
    IndexStore,
    SearchIndexes,
    TableIndexes,
)
from laketrail.sources.mapping_csv import read_mapping
from laketrail.sources.tables import TABLES, DataFolder, IndexedFolder

PASSWORD_ENV_VAR = "LAKETRAIL_INDEX_PASSWORD"


class Commands(Protocol):
    """Protocol for the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: Any) -> ArgumentParser:
        """Add a subcommand parser."""


def add_command(
    subparsers: Commands, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    group = parser.add_argument_group(
        "object store", "Without both keys, the default credentials apply."
    )
    group.add_argument("--access-key", help="access key for s3a:// paths")
    group.add_argument("--secret-key", help="its secret")
    return parser


def get_object_store_config(args: Namespace) -> dict[str, str]:
    """Return the Spark config for S3A credentials, or an empty dict if either key is missing."""
    if not (args.access_key and args.secret_key):
        return {}
    s3a_config = {
        "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "access.key": args.access_key,
        "secret.key": args.secret_key,
    }
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in s3a_config.items()}


def add_audit_path_option(parser: ArgumentParser) -> None:
    """Add the option for the location of the audit files."""
    parser.add_argument(
        "--audit-path", required=True, help="folder or glob of JSON-lines audit files"
    )


def add_path_field_option(parser: ArgumentParser) -> None:
    """Add the option that selects the field containing an event's path."""
    parser.add_argument(
        "--path-field",
        default=PATH_FIELD,
        help="flat or dotted field of the path (default: %(default)s)",
    )


def add_table_options(parser: ArgumentParser) -> None:
    """Add the options used by ``build_data_folder``."""
    parser.add_argument("--data-dir", help="folder with one <table>.parquet per table")
    parser.add_argument(
        "--table",
        action="append",
        type=_table_and_pattern,
        default=[],
        metavar="TABLE=PATTERN",
        help="read a table from the stored indexes that match, such as metric_docs='metrics-*'",
    )
    add_store_options(parser)


def build_data_folder(spark: SparkSession, args: Namespace) -> DataFolder:
    """Return the source of an analysis's input tables: the data folder with any ``--table`` overrides."""
    return (
        IndexedFolder(args.data_dir, build_index_store(spark, args), dict(args.table))
        if args.table
        else args.data_dir
    )


def _table_and_pattern(text: str) -> tuple[str, str]:
    table, _, pattern = text.partition("=")
    if table not in TABLES or not pattern:
        raise ArgumentTypeError(
            f"expected TABLE=PATTERN with one of these tables: {', '.join(TABLES)}"
        )
    return table, pattern


def add_lookup_options(parser: ArgumentParser) -> None:
    """Add the options used by ``build_table_lookup``."""
    group = parser.add_argument_group("mapping")
    source_group = group.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--mapping-path", help="CSV with the columns table_path, db_name and table_name"
    )
    source_group.add_argument(
        "--catalog", help="folder of a catalog made by create-catalog"
    )
    group.add_argument(
        "--match",
        choices=[rule.value for rule in MatchRule],
        default=MatchRule.FIRST.value,
        help="which of several matching locations wins (default: %(default)s)",
    )


def build_table_lookup(spark: SparkSession, args: Namespace) -> TableLookup:
    """Build the table lookup, validating the mapping's columns before anything is written."""
    if args.catalog:
        return TableLookup(Catalog(spark, args.catalog).as_mapping(), args.match)
    return TableLookup(read_mapping(spark, args.mapping_path), args.match)


def add_store_options(parser: ArgumentParser, wan_only: bool = False) -> None:
    """Add the options used by ``build_index_store``."""
    group = parser.add_argument_group("index store")
    group.add_argument(
        "--index-format",
        choices=("search", "table", "folder"),
        default="search",
        help="where indexes are kept (default: %(default)s)",
    )
    group.add_argument(
        "--index-root", help="folder: the folder that holds one subfolder per index"
    )
    group.add_argument(
        "--database",
        default="default",
        help="table: the database that holds the indexes",
    )
    group.add_argument("--nodes", help="search: host names, separated by commas")
    group.add_argument(
        "--port",
        type=int,
        default=DEFAULT_PORT,
        help="search: port (default: %(default)s)",
    )
    group.add_argument(
        "--username", help="search: login, used only together with a password"
    )
    group.add_argument(
        "--password", help=f"search: its password (default: ${PASSWORD_ENV_VAR})"
    )
    group.add_argument(
        "--wan-only",
        action=BooleanOptionalAction,
        default=wan_only,
        help="search: talk only to the given nodes (default: %(default)s)",
    )
    group.add_argument(
        "--id-field",
        help="search: field to use as document id, so that reruns overwrite",
    )


def get_store_options_error(args: Namespace) -> str | None:
    """Return an error message if a required data source or index store option is missing, else None."""
    if getattr(args, "table", None) == []:
        return None if args.data_dir else "give --data-dir, --table or both"
    index_format = getattr(args, "index_format", None)
    if index_format == "search" and not args.nodes:
        return "--index-format search needs --nodes"
    if index_format == "folder" and not args.index_root:
        return "--index-format folder needs --index-root"
    return None


def build_index_store(spark: SparkSession, args: Namespace) -> IndexStore:
    """Build the store used to read and write indexes."""
    if args.index_format == "folder":
        return FolderIndexes(spark, args.index_root)
    if args.index_format == "table":
        return TableIndexes(spark, args.database)
    es_options = {"es.nodes.wan.only": str(args.wan_only).lower()}
    if args.id_field:
        es_options["es.mapping.id"] = args.id_field
    password = args.password or os.environ.get(PASSWORD_ENV_VAR)
    return SearchIndexes(
        spark, args.nodes, args.port, args.username, password, es_options
    )

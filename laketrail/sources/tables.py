"""Read tables from a data folder, where each is a Parquet file or stored table named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from laketrail.sources.indexes import IndexSource
from laketrail.sources.snapshots import read_folder

TABLES = (
    "audit_lines",
    "audit_raw",
    "audit_index",
    "table_mapping",
    "mapping_files",
    "mapping_edits",
    "metric_docs",
    "log_docs",
    "app_runs",
    "incidents",
    "grants",
    "group_members",
)


@dataclass(frozen=True)
class IndexedFolder:
    """A data folder where the tables listed in ``patterns`` are read from matching indexes in ``store``."""

    folder: str | None
    store: IndexSource
    patterns: Mapping[str, str]


DataFolder = str | IndexedFolder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: DataFolder, name: str) -> DataFrame:
    """Read a table from the data folder or its index store."""
    if not isinstance(data_dir, IndexedFolder):
        return read_folder(spark, table_path(data_dir, name), merge_schemas=False)
    if name in data_dir.patterns:
        documents = data_dir.store.read(data_dir.patterns[name])
        if not documents.columns:
            raise FileNotFoundError(f"No index matches {data_dir.patterns[name]}")
        return documents
    if data_dir.folder is None:
        raise FileNotFoundError(
            f"Neither an index nor a data folder is given for the table {name}"
        )
    return read_table(spark, data_dir.folder, name)


def read_tables(
    spark: SparkSession, data_dir: DataFolder, *names: str
) -> list[DataFrame]:
    """Read the named tables from the data folder, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]

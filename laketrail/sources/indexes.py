"""Storage backends for indexes, which are named, append-only document collections.

Indexes are read by name or by a pattern with ``*`` wildcards. A pattern that matches no index
returns an empty DataFrame.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from laketrail.functions.schema import (
    conform_to_schema,
    create_empty_dataframe,
    find_field,
    merge_types,
)
from laketrail.sources.snapshots import (
    SCHEMA_FILE,
    SnapshotTable,
    read_stored_schema,
    read_folder,
)
from laketrail.sources.storage import Storage, path_basename

DEFAULT_PORT = 9200


class IndexSource(Protocol):
    """Read-only interface to an index backend."""

    def read(self, pattern: str) -> DataFrame:
        """Read the documents from all matching indexes, merging their schemas."""


class IndexStore(IndexSource, Protocol):
    """Read-write interface to an index backend."""

    def append(self, index: str, documents: DataFrame) -> None:
        """Append documents, creating the index if it does not exist."""


@dataclass(frozen=True)
class FolderIndexes:
    """File system backend with one folder per index under ``root``: plain Parquet or a ``SnapshotTable``."""

    spark: SparkSession
    root: str

    def read(self, pattern: str) -> DataFrame:
        folders = Storage(self.spark).glob(f"{self.root}/[!_.]*")
        matching = [
            folder
            for folder in folders
            if matches(pattern, unquote(path_basename(folder)))
        ]
        if not matching:
            return create_empty_dataframe(self.spark, StructType())
        return _union_indexes([read_folder(self.spark, folder) for folder in matching])

    def append(self, index: str, documents: DataFrame) -> None:
        table = SnapshotTable(self.spark, f"{self.root}/{quote(index, '')}")
        if table.exists():
            raise ValueError(
                f"{table.path} is kept by another job and cannot be appended to"
            )
        storage = Storage(self.spark)
        stored_schema = read_stored_schema(self.spark, table.path)
        if stored_schema is None:
            has_files = storage.exists(f"{table.path}/[!_.]*")
            stored_schema = (
                read_folder(self.spark, table.path).schema
                if has_files
                else StructType()
            )
        documents = conform_to_schema(documents, stored_schema)
        # Write the schema first so it covers every data file. Later runs can then skip reading all Parquet footers.
        schema = merge_types(stored_schema, documents.schema).toNullable()
        storage.write_text(f"{table.path}/{SCHEMA_FILE}", schema.json(), overwrite=True)
        documents.write.mode("append").parquet(table.path)


@dataclass(frozen=True)
class TableIndexes:
    """Catalog backend with one table per index; ``-`` and ``.`` are escaped as ``_dash_`` and ``_dot_``."""

    spark: SparkSession
    database: str = "default"

    def read(self, pattern: str) -> DataFrame:
        tables = self.spark.catalog.listTables(self.database, self._table_name(pattern))
        table_names = [
            f"{self.database}.{table.name}" for table in tables if not table.isTemporary
        ]
        if not table_names:
            return create_empty_dataframe(self.spark, StructType())
        return _union_indexes([self.spark.table(table) for table in table_names])

    def append(self, index: str, documents: DataFrame) -> None:
        table = f"{self.database}.{self._table_name(index)}"
        if not self.spark.catalog.tableExists(table):
            documents.write.saveAsTable(table)
            return
        stored_schema = self.spark.table(table).schema
        documents = conform_to_schema(documents, stored_schema, structs_can_grow=False)
        if new_fields := [
            f
            for f in documents.schema.toNullable()
            if not find_field(stored_schema, f.name)
        ]:
            self.spark.sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        empty_df = create_empty_dataframe(self.spark, self.spark.table(table).schema)
        _union_indexes([empty_df, documents]).write.insertInto(table)

    @staticmethod
    def _table_name(index: str) -> str:
        escapes = {"-": "dash", ".": "dot"}
        return re.sub(
            r"[^a-z0-9_*]",
            lambda match: f"_{escapes.get(match[0], ord(match[0]))}_",
            index.lower(),
        )


@dataclass(frozen=True)
class SearchIndexes:
    """Elasticsearch backend using the ``es`` connector, which must be supplied through spark-submit.

    ``settings`` holds extra connector options, such as ``es.nodes.wan.only`` or ``es.mapping.id``.
    """

    spark: SparkSession
    nodes: str
    port: int = DEFAULT_PORT
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the connector options, including credentials only if both username and password are set."""
        options = {
            "es.nodes": self.nodes,
            "es.port": str(self.port),
            "es.index.auto.create": "true",
            "es.index.read.missing.as.empty": "true",
        }
        if self.username and self.password:
            options |= {
                "es.net.http.auth.user": self.username,
                "es.net.http.auth.pass": self.password,
            }
        return {**options, **self.settings}

    def read(self, pattern: str) -> DataFrame:
        return self.spark.read.load(pattern, format="es", **self.options())

    def append(self, index: str, documents: DataFrame) -> None:
        documents.write.save(index, format="es", mode="append", **self.options())


@dataclass(frozen=True)
class ExportedIndexes:
    """Multiple indexes exported to a single table and identified by the ``index_name`` column."""

    documents: DataFrame

    def read(self, pattern: str) -> DataFrame:
        like_pattern = re.sub(r"([%_\\])", r"\\\1", pattern).replace("*", "%")
        return self.documents.filter(col("index_name").like(like_pattern))

    def copy_to(self, store: IndexStore) -> None:
        """Append each index to the index of the same name in ``store``."""
        for (index,) in (
            self.documents.select("index_name").dropna().distinct().collect()
        ):
            store.append(index, self.documents.filter(col("index_name") == index))


def matches(pattern: str, index: str) -> bool:
    """Return whether the index name matches the pattern, where ``*`` is the only wildcard."""
    return (
        re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), index) is not None
    )


def _union_indexes(indexes: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), indexes)

"""Parquet tables with atomic commits and exactly-once batch writes.

Each write goes to a new folder under ``data/``. It becomes visible when a small, versioned commit file
listing the table's current folders is created under ``commits/``. As a result, a job that fails mid-write
leaves the table unchanged, a merge can read the rows it replaces, and the second of two concurrent
writes fails. Folders from earlier runs are never deleted; ``superseded_folders`` lists those that
are no longer referenced.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from laketrail.functions.schema import (
    conform_to_schema,
    create_empty_dataframe,
    find_field,
    merge_types,
    quoted,
)
from laketrail.operators.ranking import latest_per_key
from laketrail.session import checkpoint_with_metrics
from laketrail.sources.storage import Storage, path_basename

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
VERSION_COLUMN = "_version"
SCHEMA_FILE = "_schema.json"
FOLDERS_PER_COMPACTION = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified the table since it was read."""


@dataclass(frozen=True)
class _Snapshot:
    version: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    batch: str | None = None


class SnapshotTable:
    """A versioned table at ``path``, optionally partitioned by a date, numeric or path-safe string column."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._partition_by = partition_by
        self._last_seen = _Snapshot()
        self._own_folders: set[str] = set()
        self.path = path

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._snapshot().version

    def has_batch(self, batch: str | None) -> bool:
        """Return whether a write with this batch ID has been committed."""
        return bool(batch) and (
            self._snapshot().batch == batch
            or self._storage.is_file(self._batch_file(batch))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions`` as returned by ``partitions_of``."""
        snapshot = self._snapshot()
        if snapshot.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        folders = [
            f
            for f in snapshot.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self._rows(snapshot.schema, folders)

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        return set(map(_parse_partition_value, self._snapshot().folders))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return set(df.agg(self.partition_names()).first()[0])

    def partition_names(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values as strings."""
        return collect_set(
            coalesce(col(self._partition_by).cast("string"), lit(NULL_PARTITION))
        )

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows with schema evolution: ``df`` may add new columns or omit existing ones.

        Tiered compaction merges a partition's folders whenever enough accumulate at one level, so the
        folder count grows logarithmically with the number of appends.
        """
        self.replace_partitions(df, set(), batch)
        while candidates := _find_compaction_candidates(
            (snapshot := self._snapshot()).folders
        ):
            retained = [
                folder for folder in snapshot.folders if folder not in candidates
            ]
            compacted = self._write(
                self._rows(snapshot.schema, candidates),
                _parse_compaction_level(min(candidates)) + 1,
            )
            self._commit(snapshot, snapshot.schema, retained + compacted)

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has_batch(batch):
            self._commit(self._snapshot(), df.schema, self._write(df), batch)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch: str | None = None,
        read_version: int | None = None,
    ) -> None:
        """Replace the given partitions with ``df``, preserving the existing rows of all others.

        If ``df`` is derived from this table, set ``read_version`` to the version from before the read.
        """
        if self.has_batch(batch):
            return
        snapshot = self._snapshot()
        if read_version not in (None, snapshot.version):
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {read_version}"
            )
        if snapshot.schema is not None:
            df = conform_to_schema(df, snapshot.schema)
        schema = merge_types(snapshot.schema or df.schema, df.schema)
        self._commit(
            snapshot,
            schema,
            _exclude_partitions(snapshot.folders, partitions) + self._write(df),
            batch,
        )

    def drop_partitions(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        snapshot = self._snapshot()
        if len(retained := _exclude_partitions(snapshot.folders, partitions)) < len(
            snapshot.folders
        ):
            self._commit(snapshot, snapshot.schema, retained)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes``."""
        if self.has_batch(batch):
            return
        changes, affected_partitions = checkpoint_with_metrics(
            changes, self.partition_names()
        )
        if version := self.version():
            changes = self.read(set(affected_partitions)).unionByName(
                changes, allowMissingColumns=True
            )
        self.replace_partitions(
            merge_fn(changes), set(affected_partitions), batch, version
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current snapshot. Only reliable with no write in progress."""
        active_suffixes = tuple(f"/{folder}" for folder in self._snapshot().folders)
        return [
            folder
            for folder in self._folders_of("_write=*")
            if not folder.endswith(active_suffixes)
        ]

    def delete_own_superseded_folders(self) -> None:
        """Delete folders written by this instance that the current snapshot does not reference."""
        for folder in self._own_folders - set(self._snapshot().folders):
            self._storage.delete_own(f"{self.path}/data/{folder}")
            self._own_folders.remove(folder)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _batch_file(self, batch: str) -> str:
        return f"{self.path}/batches/{hashlib.sha256(batch.encode()).hexdigest()}"

    def _snapshot(self) -> _Snapshot:
        """Return the latest snapshot, using exponential search to avoid listing all commit files."""
        version, stride = self._last_seen.version, 1
        while stride:
            if self._storage.is_file(self._commit_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._last_seen.version:
            commit = json.loads(self._storage.read_text(self._commit_file(version)))
            schema = StructType.fromJson(commit["schema"])
            self._last_seen = _Snapshot(
                version, schema, commit["folders"], commit["batch"]
            )
        return self._last_seen

    def _folders_of(self, write_dir: str) -> list[str]:
        partition_glob = f"/{self._partition_by}=*" if self._partition_by else ""
        return self._storage.glob(f"{self.path}/data/{write_dir}{partition_glob}")

    def _rows(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        return df.select(*map(quoted, schema.names))

    def _write(self, df: DataFrame, compaction_level: int = 0) -> list[str]:
        write_dir = f"_write={compaction_level}w{uuid.uuid4().hex}"
        if self._partition_by:
            # Rebalance to limit the files per partition while still splitting skewed partitions.
            rebalanced_df = df.hint("rebalance", self._partition_by)
            rebalanced_df.write.partitionBy(self._partition_by).parquet(
                f"{self.path}/data/{write_dir}"
            )
            new_folders = [
                f"{write_dir}/{path_basename(folder)}"
                for folder in self._folders_of(write_dir)
            ]
        else:
            df.write.parquet(f"{self.path}/data/{write_dir}")
            new_folders = [write_dir]
        self._own_folders.update(new_folders)
        return new_folders

    def _commit(
        self,
        base: _Snapshot,
        schema: StructType,
        folders: list[str],
        batch: str | None = None,
    ) -> None:
        # The latest batch ID is read from its commit; it needs a marker file once that commit is superseded.
        if base.batch and not self._storage.is_file(self._batch_file(base.batch)):
            self._storage.write_text(self._batch_file(base.batch), "")
        commit = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "batch": batch,
        }
        try:
            self._storage.write_text(
                self._commit_file(base.version + 1), json.dumps(commit)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed since version {base.version}"
            ) from error


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent upserts across the key space.

    An upsert writes only the changed rows, which supersede older rows with the same key. Every
    ``compact_every`` upserts, the table is compacted to drop superseded rows. Null keys are valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 25,
    ) -> None:
        self._table = SnapshotTable(spark, path)
        self._keys = keys
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return _latest_versions(self._table.read(), self._keys).drop(VERSION_COLUMN)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace the rows in ``changes``, which must have one row per key."""
        version = self._table.version()
        # Store the key columns in the schema metadata for readers that only have the table path.
        version_col = lit(version + 1).alias(
            VERSION_COLUMN, metadata={"keys": list(self._keys)}
        )
        df = changes.select("*", version_col)
        replaced_partitions = set()
        if version and (version + 1) % self._compact_every == 0:
            df = (
                _latest_versions(self._table.read().unionByName(df), self._keys)
                .drop(VERSION_COLUMN)
                .select("*", version_col)
            )
            replaced_partitions = self._table.partitions()
        self._table.replace_partitions(df, replaced_partitions, read_version=version)


def read_folder(
    spark: SparkSession, path: str, merge_schemas: bool = True
) -> DataFrame:
    """Read the current rows of a ``SnapshotTable``, a ``KeyedTable`` or a plain Parquet folder.

    Plain Parquet is read with its sidecar schema file, if present. Otherwise the schema is merged
    across all files, or taken from an arbitrary file if ``merge_schemas`` is false.
    """
    table = SnapshotTable(spark, path)
    if not table.exists():
        schema = read_stored_schema(spark, path)
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            path, mergeSchema=merge_schemas
        )
    df = table.read()
    version_field = find_field(df.schema, VERSION_COLUMN)
    return (
        _latest_versions(df, version_field.metadata["keys"]).drop(VERSION_COLUMN)
        if version_field and version_field.metadata
        else df
    )


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the sidecar schema written by appends to a plain Parquet folder, if any."""
    storage = Storage(spark)
    schema_path = f"{path}/{SCHEMA_FILE}"
    return (
        StructType.fromJson(json.loads(storage.read_text(schema_path)))
        if storage.is_file(schema_path)
        else None
    )


def _latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return latest_per_key(df, keys, [VERSION_COLUMN]).select(df.columns)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _parse_compaction_level(folder: str) -> int:
    return int(folder.removeprefix("_write=").partition("w")[0])


def _exclude_partitions(
    folders: Sequence[str], partitions: Collection[str]
) -> list[str]:
    return [
        folder for folder in folders if _parse_partition_value(folder) not in partitions
    ]


def _find_compaction_candidates(folders: Sequence[str]) -> set[str]:
    """Return the folders of the lowest-level (level, partition) groups that reach the compaction threshold."""
    counts = Counter(
        (_parse_compaction_level(folder), _parse_partition_value(folder))
        for folder in folders
    )
    eligible = {
        group for group, count in counts.items() if count >= FOLDERS_PER_COMPACTION
    }
    min_level, _ = min(eligible, default=(0, ""))
    return {
        f
        for f in folders
        if _parse_compaction_level(f) == min_level
        and (min_level, _parse_partition_value(f)) in eligible
    }

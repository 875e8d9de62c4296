"""Incremental ingestion that loads each audit file exactly once, even across reruns and failures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from laketrail.functions.events import PATH_FIELD
from laketrail.jobs.ingest import enrich_parsed_events
from laketrail.operators.joins import Lookup
from laketrail.plans.naming.lookup import TableLookup
from laketrail.session import checkpoint_rows
from laketrail.sources.audit_files import (
    list_files,
    to_literal_path,
    parse_lines,
    read_numbered_lines,
)
from laketrail.sources.snapshots import SnapshotTable

FILES_PER_LOAD = 100_000


@dataclass(frozen=True)
class LoadBatch:
    """A batch to ingest, with its load number and the ``file_path`` of each new file."""

    number: int
    last_finished: int
    files: Lookup


class IncrementalIngest:
    """Ingest events into ``<output>/events`` and track progress in ``<output>/finished_files``.

    A load writes its events, then commits by recording its files. If it fails between these steps,
    the next run reuses the load number and overwrites the uncommitted events.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lookup: TableLookup,
        path_field: str = PATH_FIELD,
    ) -> None:
        self._spark = spark
        self._lookup = lookup
        self._path_field = path_field
        self.events = SnapshotTable(spark, f"{output}/events", partition_by="load_no")
        self.finished_files = SnapshotTable(spark, f"{output}/finished_files")

    def run(self, lines: DataFrame, load_no: int | None = None) -> None:
        """Ingest unprocessed files from a DataFrame of ``(file_path, line_no, line_text)``."""
        if load := self.plan(lines, load_no):
            self.write_events(load, lines)
            self.finish(load)

    def run_on_files(
        self, audit_path: str, files_per_load: int = FILES_PER_LOAD
    ) -> None:
        """Ingest all new files under a directory or glob without opening already processed files.

        A backlog is processed in path order, in batches of ``files_per_load``. This limits both the
        number of paths passed to a scan and the work lost on failure.
        """
        if files_per_load < 1:
            raise ValueError("A load must take at least one file")
        source_files = checkpoint_rows(list_files(self._spark, audit_path))
        while load := self.plan(source_files, max_files=files_per_load):
            paths = [
                to_literal_path(row.file_path)
                for row in load.files.rows.toLocalIterator()
            ]
            self.write_events(load, read_numbered_lines(self._spark, paths))
            self.finish(load)

    def plan(
        self,
        source_files: DataFrame,
        load_no: int | None = None,
        max_files: int | None = None,
    ) -> LoadBatch | None:
        """Return the next batch of unprocessed files in ``source_files``, or None if there are none.

        The load number is the last committed number plus one, unless the caller (e.g. a scheduler)
        passes a higher ``load_no``. Files beyond the first ``max_files`` are deferred to the next load.
        """
        files = source_files.select("file_path").distinct()
        last_committed_load = 0
        if self.finished_files.exists():
            processed_files = self.finished_files.read()
            files = files.join(processed_files, "file_path", "left_anti")
            last_committed_load = processed_files.agg(F.max("load_no")).first()[0]
        if max_files is not None:
            files = files.orderBy("file_path").limit(max_files)
        new_files = Lookup.store(files, ["file_path"])
        if new_files.rows.isEmpty():
            return None
        return LoadBatch(
            max(load_no or 0, last_committed_load + 1), last_committed_load, new_files
        )

    def write_events(self, load: LoadBatch, lines: DataFrame) -> None:
        """Enrich and write the load's JSON object lines, replacing any uncommitted partitions."""
        parsed = parse_lines(load.files.join(lines, "left_semi")).filter("is_event")
        events = enrich_parsed_events(parsed, self._lookup, self._path_field)
        uncommitted_partitions = {
            n for n in self.events.partitions() if int(n) > load.last_finished
        }
        self.events.replace_partitions(
            events.withColumn("load_no", lit(load.number)), uncommitted_partitions
        )

    def finish(self, load: LoadBatch) -> None:
        """Commit the load by marking its files as processed so that later runs skip them."""
        self.finished_files.append(
            load.files.rows.withColumn("load_no", lit(load.number))
        )

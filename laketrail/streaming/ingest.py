"""Streaming ingestion and deduplication of audit events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from laketrail.functions.events import PATH_FIELD
from laketrail.jobs.ingest import enrich_parsed_events
from laketrail.operators.ranking import earliest_per_key
from laketrail.plans.naming.lookup import TableLookup
from laketrail.sources.audit_files import (
    KNOWN_FIELDS,
    malformed_lines,
    parse_lines,
    source_line,
)
from laketrail.sources.snapshots import SnapshotTable
from laketrail.streaming.base import StreamingJob

# ID ranges map to partitions modulo this value, so sparse IDs do not each create a folder.
MAX_ID_RANGES = 4096


class AuditIngestStream(StreamingJob):
    """Parses and enriches a stream of ``line_text`` into ``events``; malformed lines go to ``quarantine``.

    The schema is explicit because it cannot be inferred from a stream. Events that do not conform
    keep their raw text in ``source_line``, so upstream schema drift causes no data loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lookup: TableLookup,
        schema: str = KNOWN_FIELDS,
        path_field: str = PATH_FIELD,
    ) -> None:
        super().__init__(spark, output)
        self._lookup = lookup
        self._schema = StructType.fromDDL(schema)
        self._path_field = path_field
        self.events = SnapshotTable(spark, f"{output}/events")
        self.quarantine = SnapshotTable(spark, f"{output}/quarantine")

    def write(self, batch_df: DataFrame, batch: str) -> None:
        events = (
            parse_lines(batch_df, self._schema)
            .filter("is_event")
            .select("*", source_line(self._schema))
        )
        self.events.append(
            enrich_parsed_events(events, self._lookup, self._path_field), batch
        )
        self.quarantine.append(malformed_lines(batch_df), batch)

    def read(self) -> DataFrame:
        return self.events.read()


class DeduplicationStream(StreamingJob):
    """Appends the first occurrence of each ``event_id`` to ``events``. Input must be in arrival order.

    Duplicates can arrive arbitrarily late, so a watermark cannot safely expire IDs. Instead, the output
    table serves as the deduplication state. It is partitioned into ranges of ``ids_per_range`` IDs, and each
    batch reads only the ranges that contain its events, so a very late duplicate scans one extra range.
    """

    def __init__(
        self, spark: SparkSession, output: str, ids_per_range: int = 10_000_000
    ) -> None:
        super().__init__(spark, output)
        self._ids_per_range = ids_per_range
        self.events = SnapshotTable(spark, f"{output}/events", partition_by="id_range")

    def write(self, batch_df: DataFrame, batch: str) -> None:
        id_range = expr(
            f"pmod(event_id div {self._ids_per_range}, {MAX_ID_RANGES})"
        ).alias("id_range")
        deduplicated_df = earliest_per_key(batch_df, ["event_id"], ["landed_at"])
        if self.events.exists():
            existing_df = self.events.read(
                self.events.partitions_of(batch_df.select(id_range))
            )
            deduplicated_df = deduplicated_df.join(existing_df, "event_id", "left_anti")
        self.events.append(deduplicated_df.select("*", id_range), batch)

    def read(self) -> DataFrame:
        return self.events.read().drop("id_range")

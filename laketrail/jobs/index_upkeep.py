"""Maintenance jobs for the audit index: upsert, backfill and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from laketrail.functions.events import PATH_FIELD, event_date
from laketrail.operators.joins import Lookup
from laketrail.operators.ranking import deduplicate_keep_latest
from laketrail.plans.naming.enrichment import enrich
from laketrail.plans.naming.lookup import TableLookup
from laketrail.session import write_scratch_table
from laketrail.sources.snapshots import SnapshotTable

INDEX_ORDER_COLUMNS = ("indexed_at", "doc_id")


class EventIndex:
    """A persisted index with one row per ``event_id``, partitioned by event date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, partition_by="event_date")

    def exists(self) -> bool:
        """Return whether the index has been created."""
        return self._table.exists()

    def create_from(self, documents: DataFrame) -> None:
        """Initialise from an append-only index, keeping the most recently indexed document per event."""
        documents_with_id = documents.filter(col("event_id").isNotNull())
        events = deduplicate_keep_latest(
            documents_with_id, "event_id", INDEX_ORDER_COLUMNS
        ).drop("copies", "event_date")
        self._table.replace(events.select("*", event_date()))

    def upsert(self, raw_events: DataFrame, lookup: TableLookup, load: str) -> None:
        """Enrich the latest raw record for each ``event_id`` and upsert it into the index.

        Only date partitions that gain or lose an event are rewritten. Finding them scans only the
        index's event IDs. A ``load`` that was already applied is skipped.
        """
        if self._table.has_batch(load):
            return
        version = self._table.version()
        staged = write_scratch_table(
            deduplicate_keep_latest(raw_events, "event_id", ["landed_at"]).drop(
                "copies"
            ),
            "landed",
        )
        incoming_keys = staged.select("event_id", event_date())
        existing_keys = (
            self._table.read().select(incoming_keys.columns)
            if self.exists()
            else incoming_keys.limit(0)
        )
        matched_keys = existing_keys.join(incoming_keys, "event_id", "left_semi")
        matched_keys = matched_keys.toDF("event_id", "old_date").withColumn(
            "was_stored", lit(True)
        )
        matched_lookup = Lookup.store(matched_keys, ["event_id"])
        affected_dates = self._table.partitions_of(
            incoming_keys.union(matched_lookup.rows.select("event_id", "old_date"))
        )

        events = enrich(staged, lookup).select(
            "*", event_date(), lit(load).alias("load")
        )
        events = matched_lookup.join(events, like=incoming_keys).drop("old_date")
        if self.exists():
            unchanged_events = matched_lookup.join(
                self._table.read(affected_dates), "left_anti"
            )
            events = unchanged_events.unionByName(events, allowMissingColumns=True)
        self._table.replace_partitions(events, affected_dates, load, version)

    def read(self) -> DataFrame:
        """Return the stored events."""
        return self._table.read().drop("load", "was_stored")

    def read_with_outcome(self, load: str) -> DataFrame:
        """Return the stored events with their upsert ``outcome`` for ``load``, which must be the latest load."""
        upsert_action = when(col("was_stored"), "updated").otherwise("inserted")
        outcome = when(col("load") == load, upsert_action).otherwise("kept")
        return (
            self._table.read().withColumn("outcome", outcome).drop("load", "was_stored")
        )


def backfill_names(documents: DataFrame, lookup: TableLookup, output: str) -> DataFrame:
    """Backfill null database and table names from the mapping and write the result with a ``changed`` flag.

    Existing names are preserved, even if empty or stale. Documents with both names skip the lookup.
    """
    documents = documents.drop("changed")
    needs_backfill = col(PATH_FIELD).isNotNull() & (
        col("db_name").isNull() | col("table_name").isNull()
    )
    db = coalesce("db_name", "mapped_db")
    table = coalesce("table_name", "mapped_table")
    changed = ~(db.eqNullSafe(col("db_name")) & table.eqNullSafe(col("table_name")))
    backfilled = (
        lookup.resolve(documents.filter(needs_backfill))
        .withColumns({"changed": changed, "db_name": db, "table_name": table})
        .select(*documents.columns, "changed")
    )
    target = SnapshotTable(documents.sparkSession, output)
    target.replace(
        documents.filter(~needs_backfill)
        .withColumn("changed", lit(False))
        .union(backfilled)
    )
    return target.read()


def compact_index(documents: DataFrame, output: str) -> DataFrame:
    """Write each event's most recently indexed document with its ``copies`` count, partitioned by event date.

    Documents without an event ID cannot be deduplicated and are all kept.
    """
    deduplicated = deduplicate_keep_latest(
        documents.drop("copies", "event_date"), "event_id", INDEX_ORDER_COLUMNS
    )
    target = SnapshotTable(documents.sparkSession, output, partition_by="event_date")
    target.replace(deduplicated.select("*", event_date()))
    return target.read()

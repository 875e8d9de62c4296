"""Load mapping CSVs and merge edits into the persisted path-to-table catalog."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, xxhash64

from laketrail.functions.events import TABLE_KEY_COLUMNS
from laketrail.plans.naming.lookup import normalise_mapping, with_path_key
from laketrail.session import checkpoint_with_metrics
from laketrail.sources.mapping_csv import check_headers, parse_mapping_lines
from laketrail.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

LOCATIONS_PER_BUCKET = 10_000
MAX_BUCKETS = 4096


def load_mapping_files(lines: DataFrame, output: str) -> DataFrame:
    """Write the rows of mapping CSVs with valid headers to ``<output>/rows`` and return them.

    Rejected files are listed in ``<output>/refused`` with their missing columns.
    """
    spark = lines.sparkSession
    headers, rejected_count = checkpoint_with_metrics(
        check_headers(lines), count_if(~col("accepted"))
    )
    SnapshotTable(spark, f"{output}/refused").replace(
        headers.filter(~col("accepted")).select("file_path", "missing_columns")
    )
    if rejected_count:
        log.warning(
            "Refused %d mapping files; %s/refused names what each lacks",
            rejected_count,
            output,
        )
    target = SnapshotTable(spark, f"{output}/rows")
    target.replace(parse_mapping_lines(lines, headers))
    return target.read()


class Catalog:
    """Current database and table names per location, bucketed to limit rewrites for small merges.

    Each location tracks its latest edit, and dropped locations are kept as tombstones. As a result,
    a late-arriving older edit never overwrites a newer one, regardless of how edits are batched.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = SnapshotTable(spark, path, partition_by="bucket")

    def create_from(self, mapping: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the catalog with a mapping. The default bucket count is based on its row count."""
        buckets = buckets or min(
            mapping.count() // LOCATIONS_PER_BUCKET + 1, MAX_BUCKETS
        )
        locations = normalise_mapping(mapping).select(
            "path_key",
            *TABLE_KEY_COLUMNS,
            "first_seq",
            lit(False).alias("dropped"),
            lit(None)
            .cast("struct<edited_at: timestamp_ntz, edit_id: bigint>")
            .alias("edit"),
            lit(None).cast("bigint").alias("first_edit_id"),
        )
        self._table.replace(_assign_buckets(locations, buckets))

    def merge(self, edits: DataFrame, batch: str | None = None) -> None:
        """Merge a batch of edits. This is idempotent, even under a different batch name."""
        changes = with_path_key(edits).select(
            "path_key",
            *TABLE_KEY_COLUMNS,
            "dropped",
            struct("edited_at", "edit_id").alias("edit"),
            col("edit_id").alias("first_edit_id"),
        )
        (buckets,) = self._table.read().select("buckets").first() or (1,)
        self._table.merge(_assign_buckets(changes, buckets), _get_latest_states, batch)

    def read(self) -> DataFrame:
        """Return the active locations with their ``last_edit_id``."""
        return self._present().select(
            "path_key", *TABLE_KEY_COLUMNS, col("edit.edit_id").alias("last_edit_id")
        )

    def as_mapping(self) -> DataFrame:
        """Return active locations as a lookup mapping, with ``seq`` ranking initial entries before added ones."""
        seq = struct(
            col("first_seq").isNull().alias("added"), "first_seq", "first_edit_id"
        )
        return self._present().select(
            seq.alias("seq"), col("path_key").alias("table_path"), *TABLE_KEY_COLUMNS
        )

    def _present(self) -> DataFrame:
        return self._table.read().filter(~col("dropped"))


def _assign_buckets(locations: DataFrame, buckets: int) -> DataFrame:
    """Add the hash ``bucket`` column and record the bucket count in ``buckets`` for later merges."""
    bucket_count = lit(buckets)
    return locations.withColumns(
        {"buckets": bucket_count, "bucket": pmod(xxhash64("path_key"), bucket_count)}
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each location, treating unedited rows as the oldest."""
    latest = F.max(struct("edit", "dropped", *TABLE_KEY_COLUMNS)).alias("latest")
    sort_key_aggs = [F.min(name).alias(name) for name in ("first_seq", "first_edit_id")]
    aggregated = states.groupBy("path_key", "buckets", "bucket").agg(
        latest, *sort_key_aggs
    )
    return aggregated.select("*", "latest.*").drop("latest")

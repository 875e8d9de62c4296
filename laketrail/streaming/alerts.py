"""Alerting jobs for the audit stream. Late events must always be counted, so no watermarks are used."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    all_not_null,
    event_date,
    has_table,
    is_allowed,
    is_denied,
    is_error,
)
from laketrail.functions.times import MICROSECOND, MINUTE, time_bucket
from laketrail.operators.intervals import explode_boundaries, compute_concurrency
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.operators.series import Series
from laketrail.plans.naming.enrichment import enrich
from laketrail.plans.naming.lookup import TableLookup
from laketrail.plans.telemetry.hosts import host_column
from laketrail.session import checkpoint_rows, checkpoint_with_metrics, rows_per_task
from laketrail.sources.snapshots import KeyedTable, SnapshotTable
from laketrail.streaming.base import StreamingJob

USER_TABLE = ["user_name", *TABLE_KEY_COLUMNS]
MAX_BUCKETS = 4096


class DenialAlertStream(StreamingJob):
    """Maintains one row in ``alerts`` per user and sliding window with at least ``min_denials`` distinct denials.

    Each batch is deduplicated and appended to the date-partitioned ``denials`` table. Affected windows
    are then recomputed from the relevant partitions, which avoids unbounded streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_denials: int = 5,
        window: str = "10 minutes",
        slide: str = "5 minutes",
    ) -> None:
        super().__init__(spark, output)
        self._min_denials = min_denials
        self._window = (window, slide)
        self.denials = SnapshotTable(
            spark, f"{output}/denials", partition_by="event_date"
        )
        self.alerts = KeyedTable(
            spark, f"{output}/alerts", ["user_name", "window_start"]
        )

    def transform(self, events: DataFrame) -> DataFrame:
        denials = events.filter(is_denied() & all_not_null("user_name", "event_time"))
        return denials.select("user_name", "event_id", "event_time", event_date())

    def write(self, batch_df: DataFrame, batch: str) -> None:
        self.denials.append(batch_df.distinct(), batch)
        window = F.window("event_time", *self._window).alias("window")
        affected_windows = Lookup.store(
            batch_df.select("user_name", window).distinct(), ["user_name", "window"]
        )
        dates = _date_partitions_between(
            self.denials, affected_windows.rows, col("window.start"), col("window.end")
        )
        self.alerts.upsert(
            affected_windows.join(
                self.denials.read(dates).select("*", window), "left_semi"
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .groupBy("user_name", "window_start", "window_end")
            .agg(
                count_distinct("event_id").alias("denial_count"),
                F.min("event_time").alias("first_denial"),
                F.max("event_time").alias("last_denial"),
            )
            .filter(col("denial_count") >= self._min_denials)
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class DenialsAfterErrorsStream(StreamingJob):
    """Maintains ``matches``, the denials that occur at most ``lookback`` after an error on the same host.

    A stream-stream join would hold a host's entire history in one task and pair every denial with
    every error. Instead, both are stored in the date-partitioned ``signals`` table. Each batch reads
    only the relevant partitions and recomputes the matches in the time buckets it may have affected.
    """

    def __init__(
        self, spark: SparkSession, output: str, lookback: timedelta = 15 * MINUTE
    ) -> None:
        super().__init__(spark, output)
        self._within = lookback
        self.signals = SnapshotTable(
            spark, f"{output}/signals", partition_by="event_date"
        )
        self.matches = KeyedTable(spark, f"{output}/matches", ["doc_id"])

    def transform(self, events: DataFrame, logs: DataFrame) -> DataFrame:
        denials = events.filter(is_denied()).select(
            "doc_id", "user_name", "host", "event_time"
        )
        errors = logs.filter(is_error()).select(
            host_column(logs), col("ts").alias("event_time")
        )
        return (
            denials.withColumn("is_error", lit(False))
            .unionByName(
                errors.withColumn("is_error", lit(True)), allowMissingColumns=True
            )
            .filter(all_not_null("host", "event_time"))
            .select(
                "*",
                time_bucket(col("event_time"), self._within).alias("slot"),
                event_date(),
            )
        )

    def write(self, batch_df: DataFrame, batch: str) -> None:
        self.signals.append(batch_df, batch)
        # Include adjacent time buckets: errors affect the next one, and denials match errors in the previous one.
        time_buckets = (
            batch_df.select("host", "slot", explode(lit([-1, 0, 1])).alias("offset"))
            .groupBy("host", (col("slot") + col("offset")).alias("slot"))
            .agg((F.max("offset") >= 0).alias("may_change"))
        )
        time_col = col("event_time")
        margin = lit(2 * self._within)
        signals = self.signals.read(
            _date_partitions_between(
                self.signals, batch_df, time_col - margin, time_col + margin
            )
        )
        candidates = checkpoint_rows(
            lookup_join(signals, time_buckets, ["host", "slot"], "inner")
        )
        denials = candidates.filter(col("may_change") & ~col("is_error"))
        self.matches.upsert(
            denials_after_errors(denials, candidates.filter("is_error"), self._within)
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def denials_after_errors(
    denials: DataFrame, errors: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return denials with an error on the same host in the preceding ``lookback``, both bounds inclusive."""
    error_intervals = errors.withColumn(
        "expires", col("event_time") + lit(lookback + MICROSECOND)
    )
    boundaries = explode_boundaries(
        error_intervals, ["host"], "event_time", "expires", "event_time"
    )
    error_stats = struct(
        col("running").alias("error_count"), col("last_start").alias("last_error_at")
    )
    error_counts = compute_concurrency(boundaries, ["host"], "event_time").withColumn(
        "recent", error_stats
    )
    return (
        Series.over_time(["host"], "event_time")
        .as_of(denials, error_counts, "recent")
        .select("doc_id", "user_name", "host", "event_time", "recent.*")
        .filter(col("error_count") > 0)
    )


class NewAccessStream(StreamingJob):
    """Maintains ``alerts`` for allowed accesses whose user-table pair is not in the indexed ``history``.

    Their events are stored in ``sightings`` and re-aggregated whenever a batch contains the pair, so a
    redelivered event is counted once. Historical pairs are saved to ``known`` on the first run. Both
    tables are hash-bucketed by pair, and each batch reads only the buckets that contain its pairs.
    """

    def __init__(
        self, spark: SparkSession, output: str, lookup: TableLookup, history: DataFrame
    ) -> None:
        super().__init__(spark, output)
        self._lookup = lookup
        self.known = SnapshotTable(spark, f"{output}/known", partition_by="bucket")
        self.sightings = SnapshotTable(
            spark, f"{output}/sightings", partition_by="bucket"
        )
        self.alerts = KeyedTable(spark, f"{output}/alerts", USER_TABLE)
        if not self.known.exists():
            pairs, pair_count = checkpoint_with_metrics(
                history.select(USER_TABLE).distinct(), count("*")
            )
            num_buckets = min(pair_count // rows_per_task(spark) + 1, MAX_BUCKETS)
            self.known.replace(
                pairs.select(
                    "*", _bucket(num_buckets), lit(num_buckets).alias("buckets")
                )
            )
        (self._buckets,) = self.known.read().select("buckets").first() or (1,)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(is_allowed() & (col("user_name") != ""))

    def write(self, batch_df: DataFrame, batch: str) -> None:
        enriched_df = enrich(batch_df, self._lookup).filter(has_table())
        accesses, affected_buckets = checkpoint_with_metrics(
            enriched_df.select(
                *USER_TABLE, "event_id", "event_time", _bucket(self._buckets)
            ),
            self.known.partition_names(),
        )
        pairs = accesses.select(*USER_TABLE, "bucket").distinct()
        new_pairs = Lookup.store(
            pairs.join(self.known.read(set(affected_buckets)), USER_TABLE, "left_anti"),
            USER_TABLE,
        )
        self.sightings.append(new_pairs.join(accesses, "left_semi"), batch)
        self.alerts.upsert(
            new_pairs.join(
                self.sightings.read(self.sightings.partitions_of(new_pairs.rows)),
                "left_semi",
            )
            .groupBy(USER_TABLE)
            .agg(
                count_distinct("event_id").alias("event_count"),
                F.min("event_time").alias("first_event"),
            )
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def _bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(*USER_TABLE), lit(num_buckets)).alias("bucket")


def _date_partitions_between(
    table: SnapshotTable, df: DataFrame, start: Column, end: Column
) -> set[str]:
    """Return the date partitions covering each row's ``start`` to ``end`` range, inclusive."""
    dates = explode(sequence(start.cast("date"), end.cast("date"))).alias("event_date")
    return table.partitions_of(df.select(dates))

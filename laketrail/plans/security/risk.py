"""A model that estimates the probability of an access being denied.

Each access maps to one of a fixed number of cells by crossing four features: whether an application
made it, whether it is a write, the table's historical denial rate, and the user's historical denial
rate in that database. The model consists of each cell's smoothed denial rate and the two history
tables. It is built from integer counts, so scores are deterministic, and it scales to any number of
users and tables because the histories are kept as DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    floor,
    lit,
    struct,
    when,
)

from laketrail.functions.events import TABLE_KEY_COLUMNS, event_date, is_write
from laketrail.operators.joins import lookup_join
from laketrail.session import checkpoint_rows

HISTORY_KEYS = {
    "table_history": TABLE_KEY_COLUMNS,
    "user_history": ("user_name", "db_name"),
}

# Boundaries for binning smoothed denial rates into bands; band 0 is reserved for keys with no history.
BAND_THRESHOLDS = (0.02, 0.06, 0.15, 0.35)
NUM_BANDS = len(BAND_THRESHOLDS) + 2
NUM_CONTEXTS = 4
NUM_CELLS = NUM_CONTEXTS * NUM_BANDS ** len(HISTORY_KEYS)

# Pseudocounts (denials, accesses) added to every history for smoothing.
HISTORY_PRIOR = (0.3, 5)
# At this many accesses, a cell's own rate and its context's rate have equal weight.
CELL_PRIOR_WEIGHT = 50


@dataclass(frozen=True)
class DenialRiskModel:
    """A fitted model: ``rates`` has one row per cell; ``histories`` has denial and access counts per key."""

    rates: DataFrame
    histories: dict[str, DataFrame]

    @classmethod
    def fit(cls, events: DataFrame) -> DenialRiskModel:
        """Fit the model on events with an ``event_time`` and a ``denied`` label of 0 or 1.

        To avoid target leakage, a training event's history excludes its own day, as it will at inference.
        """
        counts = events.groupBy(
            _context_id().alias("cell"),
            "user_name",
            *TABLE_KEY_COLUMNS,
            event_date().alias("day"),
        ).agg(F.sum("denied").alias("denials"), count("*").alias("accesses"))
        binned = daily_counts = _with_history_keys(checkpoint_rows(counts))
        for key in HISTORY_KEYS:
            key_window = Window.partitionBy(key)
            other_day_counts = [
                F.sum(name).over(key_window) - col(name)
                for name in ("denials", "accesses")
            ]
            bands = _sum_counts(daily_counts, key, "day").select(
                key, "day", _denial_rate_band(*other_day_counts)
            )
            binned = _refine_cell(binned, bands, [key, "day"], daily_counts)
        return cls(
            _smoothed_cell_rates(binned),
            {key: _sum_counts(daily_counts, key) for key in HISTORY_KEYS},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DenialRiskModel:
        """Load a model written by ``save``."""
        histories = {key: spark.read.parquet(f"{path}/{key}") for key in HISTORY_KEYS}
        return cls(spark.read.parquet(f"{path}/rates"), histories)

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        for name, table in {"rates": self.rates, **self.histories}.items():
            table.write.parquet(f"{path}/{name}")

    def transform(self, events: DataFrame) -> DataFrame:
        """Add ``denial_probability``, which is never null, even for missing values or unseen keys."""
        binned = keyed_events = _with_history_keys(
            events.withColumn("cell", _context_id())
        )
        for key, history in self.histories.items():
            bands = history.select(
                key, _denial_rate_band(col("denials"), col("accesses"))
            )
            binned = _refine_cell(binned, bands, [key], keyed_events)
        # Safe to broadcast: the rates table has exactly NUM_CELLS rows.
        scored = binned.join(broadcast(self.rates), "cell")
        return scored.select(*events.columns, "denial_probability")


def with_outcome(events: DataFrame) -> DataFrame:
    """Filter to events with a timestamp and a known outcome, and add the ``denied`` label (0 or 1)."""
    valid_events = events.filter(
        col("event_time").isNotNull() & col("allowed").isin(0, 1)
    )
    return valid_events.withColumn("denied", 1 - col("allowed"))


def split_recent(events: DataFrame, days: int = 4) -> tuple[DataFrame, DataFrame]:
    """Label events using ``with_outcome`` and split them into earlier dates and the last ``days`` days."""
    labelled = with_outcome(events)
    (latest_date,) = labelled.agg(F.max(event_date())).first()
    is_recent = datediff(lit(latest_date), event_date()) < days
    return labelled.filter(~is_recent), labelled.filter(is_recent)


def _context_id() -> Column:
    """Encode the application and write flags of an access as one of ``NUM_CONTEXTS`` IDs."""
    return 2 * col("app_id").isNotNull().cast("int") + when(is_write(), 1).otherwise(0)


def _with_history_keys(df: DataFrame) -> DataFrame:
    """Add the history join keys as structs, so keys with null fields still match."""
    return df.withColumns({name: struct(*key) for name, key in HISTORY_KEYS.items()})


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("denials").alias("denials"), F.sum("accesses").alias("accesses")
    )


def _denial_rate_band(denials: Column, accesses: Column) -> Column:
    rate = (denials + HISTORY_PRIOR[0]) / (accesses + HISTORY_PRIOR[1])
    thresholds_met = sum(
        (rate >= threshold).cast("int") for threshold in BAND_THRESHOLDS
    )
    return when(accesses > 0, 1 + thresholds_met).alias("band")


def _refine_cell(
    binned: DataFrame, bands: DataFrame, join_keys: list[str], base_df: DataFrame
) -> DataFrame:
    joined = lookup_join(binned, bands, join_keys, like=base_df)
    return joined.withColumn(
        "cell", col("cell") * NUM_BANDS + coalesce("band", lit(0))
    ).drop("band")


def _smoothed_cell_rates(binned: DataFrame) -> DataFrame:
    """Return the denial rates of all ``NUM_CELLS`` cells, each smoothed toward its context's rate."""
    all_cells = binned.sparkSession.range(NUM_CELLS, numPartitions=1).select(
        "id", lit(0), lit(0)
    )
    cell_counts = _sum_counts(
        binned.select("cell", "denials", "accesses").union(all_cells), "cell"
    )
    context_window = Window.partitionBy(
        floor(col("cell") / (NUM_CELLS // NUM_CONTEXTS))
    )
    context_rate = (F.sum("denials").over(context_window) + HISTORY_PRIOR[0]) / (
        F.sum("accesses").over(context_window) + HISTORY_PRIOR[1]
    )
    rate = (col("denials") + CELL_PRIOR_WEIGHT * context_rate) / (
        col("accesses") + CELL_PRIOR_WEIGHT
    )
    return cell_counts.select("cell", rate.alias("denial_probability"))

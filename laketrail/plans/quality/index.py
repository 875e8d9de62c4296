"""Data quality checks on the stored audit index."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    least,
    lit,
    lower,
    sha2,
    struct,
    substring_index,
    trim,
    unhex,
    when,
)

from laketrail.functions.times import HOUR, seconds_between
from laketrail.operators.joins import lookup_join
from laketrail.operators.ranking import exact_percentiles, top_n_per_key
from laketrail.session import checkpoint_rows


def ingest_lag_report(events: DataFrame, late_threshold: timedelta = HOUR) -> DataFrame:
    """Report ingestion lag in whole seconds per service and day: exact median, p99, max and late/early counts."""
    service_day = struct("service", col("indexed_at").cast("date").alias("index_date"))
    lag_seconds = floor(seconds_between(col("event_time"), col("indexed_at"))).cast(
        "bigint"
    )
    timestamped = events.filter(col("event_time").isNotNull())
    histogram = checkpoint_rows(
        timestamped.groupBy(service_day.alias("day"), lag_seconds.alias("lag")).count()
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    totals = histogram.groupBy("day").agg(
        F.sum("count").alias("event_count"),
        F.max("lag").alias("max_lag"),
        count_events_if(col("lag") > late_threshold.total_seconds()).alias(
            "late_count"
        ),
        count_events_if(col("lag") < 0).alias("early_count"),
    )
    percentiles = exact_percentiles(
        histogram, ["day"], "lag", median_lag=50, p99_lag=99
    )
    return totals.join(percentiles, "day").select(
        "day.*",
        "event_count",
        "median_lag",
        "p99_lag",
        "max_lag",
        "late_count",
        "early_count",
    )


def user_spelling_variants(events: DataFrame) -> DataFrame:
    """List the user name variants of accounts with multiple spellings, which split their events in reports.

    An account is the user name lowercased, trimmed and stripped of its Kerberos realm.
    """
    account = lower(trim(substring_index("user_name", "@", 1))).alias("account")
    variants = checkpoint_rows(
        events.groupBy("user_name")
        .agg(count("*").alias("event_count"))
        .select(account, "*")
        .filter(col("account") != "")
    )
    accounts = variants.groupBy("account").agg(
        count("*").alias("spelling_count"), F.sum("event_count").alias("account_events")
    )
    return lookup_join(
        variants, accounts.filter(col("spelling_count") > 1), ["account"], "inner"
    )


def stratified_sample(
    events: DataFrame, rows_per_stratum: int = 20, seed: str = "review:"
) -> DataFrame:
    """Return a deterministic sample of each database's allowed and denied accesses, with sampling weights.

    Rows are ranked by the SHA-256 of ``seed`` and ``doc_id``, so an auditor can reproduce the sample.
    """
    keys = ["db_name", "allowed"]
    sample_hash = unhex(sha2(concat(lit(seed), col("doc_id").cast("string")), 256))
    sampled = top_n_per_key(
        events.withColumn("_ticket", sample_hash),
        keys,
        ["_ticket"],
        rows_per_stratum,
        "_place",
    )
    stratum_size = count("*")
    weights = events.groupBy(keys).agg(
        (stratum_size / least(stratum_size, lit(rows_per_stratum))).alias("weight")
    )
    # Wrap the stratum keys in a struct for a null-safe join.
    sampled, weights = (
        df.withColumn("_stratum", struct(*keys)) for df in (sampled, weights)
    )
    return sampled.join(weights.drop(*keys), "_stratum").select(
        *events.columns, "weight"
    )

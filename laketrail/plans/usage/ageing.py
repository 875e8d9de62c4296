"""Partition age at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff

from laketrail.functions.events import (
    PATH_FIELD,
    TABLE_KEY_COLUMNS,
    event_date,
    has_table,
    is_allowed,
    is_read,
)
from laketrail.functions.paths import extract_partition_date
from laketrail.operators.ranking import exact_percentiles
from laketrail.session import checkpoint_rows


def partition_read_age(events: DataFrame) -> DataFrame:
    """Summarize allowed reads of ``dt=`` partitions per table, with partition age in days at read time."""
    path = col(PATH_FIELD)
    read_counts = checkpoint_rows(
        events.filter(has_table() & is_allowed() & is_read() & path.contains("dt="))
        .groupBy(
            *TABLE_KEY_COLUMNS,
            extract_partition_date(path).alias("partition_date"),
            event_date(),
        )
        .count()
    )
    ages = read_counts.withColumn(
        "age", datediff("event_date", "partition_date")
    ).dropna(subset="age")
    totals = ages.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.sum("count").alias("read_count"),
        count_distinct("partition_date").alias("partition_count"),
        F.max("age").alias("max_age"),
    )
    histogram = ages.groupBy(*TABLE_KEY_COLUMNS, "age").agg(
        F.sum("count").alias("count")
    )
    percentiles = exact_percentiles(
        histogram, TABLE_KEY_COLUMNS, "age", median_age=50, p95_age=95
    )
    return totals.join(percentiles, list(TABLE_KEY_COLUMNS)).select(
        *TABLE_KEY_COLUMNS,
        "read_count",
        "partition_count",
        "median_age",
        "p95_age",
        "max_age",
    )

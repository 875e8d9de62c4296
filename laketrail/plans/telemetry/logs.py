"""Summaries of warnings and errors in service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    upper,
    when,
)

from laketrail.functions.events import ERROR_LEVELS, is_error, is_one_of
from laketrail.plans.telemetry.hosts import HOST_FIELD

APPLICATION_ID_PATTERN = r"application_[0-9]+_[0-9]+"


def error_signatures(logs: DataFrame) -> DataFrame:
    """Group warnings and errors by signature, with log and host counts and first and last seen times.

    The signature is the first line of the message with numbers masked.
    """
    signature = regexp_replace(substring_index("message", "\n", 1), "[0-9]+", "#")
    return (
        logs.filter(
            col("message").isNotNull() & is_one_of("log_level", ("warn", *ERROR_LEVELS))
        )
        .groupBy(
            "component",
            upper("log_level").alias("severity"),
            signature.alias("signature"),
        )
        .agg(
            count("*").alias("log_count"),
            count_distinct(HOST_FIELD).alias("host_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def app_log_errors(logs: DataFrame, apps: DataFrame) -> DataFrame:
    """Count log documents and errors per application mentioned in the logs, and add its user and final status."""
    app_ids = array_distinct(
        regexp_extract_all("message", lit(APPLICATION_ID_PATTERN), 0)
    )
    log_stats = (
        logs.select(
            explode(app_ids).alias("app_id"), "ts", is_error().alias("is_error")
        )
        .groupBy("app_id")
        .agg(
            count("*").alias("log_count"),
            count_if("is_error").alias("error_count"),
            F.min(when(col("is_error"), col("ts"))).alias("first_error_at"),
        )
    )
    app_details = apps.select(
        "app_id", lit(True).alias("listed"), "user_name", "final_status"
    )
    return log_stats.join(app_details, "app_id", "left").fillna(False, ["listed"])

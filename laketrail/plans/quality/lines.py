"""Profile fields and parse timestamps in raw audit lines without a predefined schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    count_distinct,
    inline_outer,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from laketrail.functions.events import TIME_FIELDS
from laketrail.functions.records import (
    infer_json_fields,
    extract_json_integer,
    get_json_schema_signature,
    with_parsed_json,
)
from laketrail.functions.times import parse_epoch_millis, parse_time_text


def field_census(lines: DataFrame) -> DataFrame:
    """Return the line count, file count and first file for each top-level field and JSON type.

    A file has few distinct schemas, so lines are counted per schema signature and fields are
    inferred from only one example of each.
    """
    schema_counts = lines.groupBy(
        "file_path", get_json_schema_signature(col("line_text"))
    ).agg(count("*").alias("lines"), any_value("line_text").alias("example"))
    return (
        schema_counts.select(
            "file_path", "lines", inline_outer(infer_json_fields(col("example")))
        )
        .filter(col("name").isNotNull())
        .groupBy(col("name").alias("field_name"), "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
    )


def with_event_time(lines: DataFrame) -> DataFrame:
    """Keep lines that are JSON objects, adding the parsed ``event_time`` and its source ``time_field``.

    The first non-null time field is used. Integers are parsed as epoch milliseconds and strings as
    ISO timestamps. Unparseable values yield null rather than falling back to another field.
    """
    line = col("line_text")
    schema = StructType([StructField(name, StringType()) for name in TIME_FIELDS])
    parsed_lines = with_parsed_json(lines, line, schema).filter(
        col("parsed").isNotNull()
    )
    time_field, event_time = event_time_of(
        line, {name: col("parsed")[name] for name in TIME_FIELDS}
    )
    return parsed_lines.select(
        *lines.columns, time_field.alias("time_field"), event_time.alias("event_time")
    )


def event_time_of(line: Column, fields: Mapping[str, Column]) -> tuple[Column, Column]:
    """Return the name and parsed timestamp of the first non-null string column in ``fields``."""
    time_field = coalesce(
        *(when(text.isNotNull(), field) for field, text in fields.items())
    )
    event_time = lit(None)
    for field, text in reversed(fields.items()):
        is_integer = extract_json_integer(line, field, text).isNotNull()
        parsed_epoch = when(is_integer, parse_epoch_millis(text.try_cast("bigint")))
        event_time = when(
            text.isNotNull(), parsed_epoch.otherwise(parse_time_text(text))
        ).otherwise(event_time)
    return time_field, event_time

"""Read and validate CSV files that map storage locations to databases and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    count_if,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    struct,
    transform,
)

from laketrail.functions.records import parse_csv_fields
from laketrail.operators.joins import lookup_join

REQUIRED_COLUMNS = ("table_path", "db_name", "table_name")


class MappingError(ValueError):
    """Raised when a mapping is missing required columns."""


def require_mapping_columns(mapping: DataFrame, *extra_columns: str) -> None:
    """Raise ``MappingError`` if a required or extra column is missing, ignoring the header's case."""
    missing = {*REQUIRED_COLUMNS, *extra_columns} - {
        name.lower() for name in mapping.columns
    }
    if missing:
        raise MappingError(
            f"The mapping lacks these columns: {', '.join(sorted(missing))}"
        )


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """``(seq, table_path, db_name, table_name)`` from a CSV file, or several with one header.

    Values stay text, so ``007`` keeps its zeros. An empty field is null unless it is quoted. A quoted
    value may span lines, so each file is read by one task: split a very large mapping into several.
    ``seq`` orders the rows as they stand in the files, taken by name.
    """
    df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
    )
    require_mapping_columns(df)
    seq = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return df.select(
        seq.alias("seq"), *(col(name).alias(name) for name in REQUIRED_COLUMNS)
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header, its lowest-numbered line in ``(file_path, line_no, line_text)``.

    Returns one row per file with ``accepted``, the sorted ``missing_columns`` and the count of non-empty
    ``data_lines``, plus ``header_line`` and the ``positions`` of the required columns for parsing.
    """
    column_names = transform(parse_csv_fields(col("header")), lambda name: lower(name))
    missing = array_except(lit(sorted(REQUIRED_COLUMNS)), "names")
    return (
        lines.groupBy("file_path")
        .agg(
            F.min("line_no").alias("header_line"),
            min_by("line_text", "line_no").alias("header"),
            count_if(col("line_text") != "").alias("filled"),
        )
        .withColumn("names", column_names)
        .select(
            "file_path",
            (size(missing) == 0).alias("accepted"),
            array_join(missing, ", ").alias("missing_columns"),
            (col("filled") - (col("header") != "").cast("int")).alias("data_lines"),
            "header_line",
            array(*(array_position("names", name) for name in REQUIRED_COLUMNS)).alias(
                "positions"
            ),
        )
    )


def parse_mapping_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the records of each accepted file using its own header; empty fields become null."""
    valid_headers = headers.filter("accepted").select(
        "file_path", "header_line", "positions"
    )
    records = (
        lookup_join(
            lines.filter(col("line_text") != ""), valid_headers, ["file_path"], "inner"
        )
        .filter(col("line_no") != col("header_line"))
        .withColumn("fields", parse_csv_fields(col("line_text")))
    )
    values = [
        nullif(get("fields", col("positions")[index] - 1), lit("")).alias(name)
        for index, name in enumerate(REQUIRED_COLUMNS)
    ]
    return records.select("file_path", "line_no", *values)

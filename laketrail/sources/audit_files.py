"""Read and parse JSON Lines audit files with service-specific schemas and malformed records."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    get_json_object,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    rtrim,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from laketrail.functions.events import (
    DATABASE_FIELDS,
    PATH_FIELD,
    TABLE_FIELDS,
    TIME_FIELDS,
)
from laketrail.functions.records import (
    is_blank,
    is_json_object,
    extract_json_integer,
    with_parsed_json,
)
from laketrail.functions.schema import find_column, quoted
from laketrail.operators.joins import lookup_join

# Fields read as strings even when a service writes numbers, such as a database named 2024.
TEXT_FIELDS = (
    "user",
    "service",
    PATH_FIELD,
    *DATABASE_FIELDS,
    *TABLE_FIELDS,
    *TIME_FIELDS,
)

# Fields written by the known services, for input whose schema cannot be inferred up front.
KNOWN_FIELDS = (
    "id bigint, access string, result int, host string, client_ip string, app_id string, "
    "request string, resource string, tags array<string>, zone string, "
    + ", ".join(f"`{name}` string" for name in TEXT_FIELDS)
)

# Parser metadata columns that are not stored with the event.
LINE_COLUMNS = ("line_text", "is_event", "has_misfit")

# Columns added during ingestion. An event field with a conflicting name gets a "_" suffix.
ADDED_COLUMNS = (
    *LINE_COLUMNS,
    "file_path",
    "line_no",
    "event_id",
    "broken_line",
    "source_line",
    "load_no",
)

# Split on line feeds only, so that a stray carriage return cannot break a record in two.
_LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_path, line_text)`` from all files under a directory or matching a glob."""
    return (
        spark.read.options(**_LINE_OPTIONS)
        .text(path)
        .select("_metadata.file_path", _line_text())
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path`` of every non-empty file under a directory or glob, without opening the files."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select("_metadata.file_path")


def to_literal_path(file_path: str) -> str:
    """Decode a ``file_path`` URI and escape glob characters so that readers match exactly that file."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(file_path))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``(file_path, line_no, line_text)`` with 1-based line numbers per file, using two scans.

    Large files are split into blocks. The first scan counts the lines in each block, so that
    the second can number them without shuffling the whole file into one task.
    """
    lines = (
        spark.read.options(**_LINE_OPTIONS)
        .text(paths)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("_row"),
            _line_text(),
        )
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = (
        lines.groupBy(block_keys)
        .agg(count("*").alias("_lines"), F.max("_row").alias("_last_row"))
        .select(*block_keys, (cumulative_lines - col("_last_row")).alias("_shift"))
    )
    line_no = (col("_row") + col("_shift")).alias("line_no")
    return lookup_join(lines, offsets, block_keys).select(
        "file_path", line_no, "line_text"
    )


def stream_lines(
    spark: SparkSession, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Stream ``(file_path, line_text)`` from audit files as they arrive under a directory."""
    lines = spark.readStream.options(**_LINE_OPTIONS, **(options or {})).text(path)
    return lines.select("_metadata.file_path", _line_text())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither blank nor exactly one JSON object."""
    text = col("line_text")
    return lines.filter(~is_blank(text) & ~is_json_object(text))


def discover_schema(lines: DataFrame) -> StructType:
    """Infer the schema from all lines that are JSON objects, in one distributed pass."""
    spark = lines.sparkSession
    json_lines = lines.select("line_text").filter(is_json_object(col("line_text")))
    # PySpark's reader accepts JSON strings only as an RDD, which would serialize every line through Python.
    jvm_dataset = getattr(json_lines._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(spark._jsparkSession.read().json(jvm_dataset), spark).schema


def parse_lines(lines: DataFrame, schema: StructType | str | None = None) -> DataFrame:
    """Parse non-blank lines, adding one column per field of ``schema``, which is inferred if omitted.

    ``is_event`` indicates whether the line is a JSON object; if not, all its fields are null.
    ``has_misfit`` indicates whether a value was lost to a mismatch with its declared type.
    ``event_id`` is the ``id`` field when that is a JSON integer.
    """
    if schema is None:
        schema = discover_schema(lines)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    field_types = {
        f.name: StringType() if f.name in TEXT_FIELDS else f.dataType for f in schema
    }
    line, event_id = col("line_text"), col("id")
    if field_types.setdefault("id", LongType()) != LongType():
        field_types["id"], event_id = StringType(), extract_json_integer(
            line, "id", col("id")
        )
    parse_schema = StructType([StructField(*field) for field in field_types.items()])

    # Known fields match case-sensitively, so reserve their names even when they are missing from the schema.
    missing_fields = [name.lower() for name in TEXT_FIELDS if name not in field_types]
    event = col("parsed").cast(
        _resolve_case_collisions(parse_schema, (*ADDED_COLUMNS, *missing_fields))
    )
    return (
        with_parsed_json(lines.filter(~is_blank(line)), line, parse_schema)
        .withColumns({"is_event": col("parsed").isNotNull(), "parsed": event})
        .select(*map(quoted, lines.columns), "is_event", "has_misfit", "parsed.*")
        .withColumns({"event_id": event_id, "id": col("id").cast("string")})
    )


def source_line(schema: StructType | str) -> Column:
    """Return the raw text of a parsed line if applying the declared ``schema`` lost data, otherwise null."""
    declared_fields = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).names
    undeclared_fields = array_except(
        json_object_keys("line_text"), lit(["id", *declared_fields])
    )
    has_data_loss = col("is_event") & (
        col("has_misfit") | (size(undeclared_fields) > 0)
    )
    return when(has_data_loss, col("line_text")).alias("source_line")


def extract_line_field(parsed_lines: DataFrame, field_path: str) -> Column:
    """Return a top-level or nested field as a string, falling back to the raw JSON if it is not in the schema."""
    column = find_column(parsed_lines.schema, field_path)
    return (
        get_json_object("line_text", f"$.{field_path}")
        if column is None
        else column.cast("string")
    )


def _line_text() -> Column:
    return rtrim(col("value"), lit("\r")).alias("line_text")


def _resolve_case_collisions(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    """Rename fields that differ only in case, which are distinct in JSON but collide in Spark and Parquet."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_resolve_case_collisions(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names, renames = set(reserved_names), {}
    for name in sorted(
        data_type.names, key=lambda n: (n not in TEXT_FIELDS, n != n.lower(), n)
    ):
        renames[name] = name
        while renames[name].lower() in used_names or not renames[name]:
            renames[name] += "_"
        used_names.add(renames[name].lower())
    return StructType(
        [
            StructField(renames[f.name], _resolve_case_collisions(f.dataType))
            for f in data_type
        ]
    )

"""Strict parsing of text lines as JSON objects or CSV records."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    length,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Random suffixes prevent collisions with field names in the input.
_SENTINEL_FIELD = f"end_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = f"misfit_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_CLOSING_BRACE_PATTERN = r"\}[ \t\r\n]*+\z"
_EMPTY_OBJECT_PATTERN = r"\A[ \t\r\n]*+\{[ \t\r\n]*+" + _CLOSING_BRACE_PATTERN
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only ASCII whitespace."""
    return line.rlike(r"\A\s*\z")


def is_json_object(line: Column) -> Column:
    """Check whether the line is exactly one JSON object.

    ``from_json`` alone stops at the end of the first value, so it would accept concatenated records
    or trailing garbage. To detect these, a sentinel field is inserted before the line's last brace:
    the parser reaches it only if the object spans the entire line.
    """
    return from_json(
        _append_sentinel_field(line), f"{_SENTINEL_FIELD} int", _STRICT_JSON_OPTIONS
    )[_SENTINEL_FIELD].isNotNull()


def with_parsed_json(
    lines_df: DataFrame, line: Column, schema: StructType
) -> DataFrame:
    """Add a ``parsed`` struct column with ``schema``, null unless the line is exactly one JSON object.

    A field with a type mismatch becomes null and sets ``has_misfit``; other fields are unaffected.
    A valid line is parsed only once.
    """
    parse_schema = StructType(
        [
            *schema,
            StructField(_SENTINEL_FIELD, IntegerType()),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    # Explode a single-element array so downstream filters are not pushed below the parse, which would repeat it.
    parse_expr = explode(
        array(
            from_json(_append_sentinel_field(line), parse_schema, _STRICT_JSON_OPTIONS)
        )
    )
    parsed = col("parsed")
    has_parse_error = parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
    # The parser flags both type mismatches and invalid escapes; only the latter make the line malformed.
    is_valid_object = when(has_parse_error, is_json_object(line)).otherwise(
        parsed[_SENTINEL_FIELD].isNotNull()
    )
    return lines_df.withColumn("parsed", parse_expr).withColumns(
        {
            "has_misfit": has_parse_error,
            "parsed": when(
                is_valid_object,
                parsed.dropFields(_SENTINEL_FIELD, _CORRUPT_RECORD_COLUMN),
            ),
        }
    )


def extract_json_integer(line: Column, field_name: str, string_value: Column) -> Column:
    """Return ``field_name``, already read as ``string_value``, if it is an unquoted JSON integer, else null."""
    schema = StructType([StructField(field_name, LongType())])
    return when(string_value.rlike(r"\A-?\d+\z"), from_json(line, schema)[field_name])


def get_json_schema_signature(line: Column) -> Column:
    """Return a signature that two lines share only if both are malformed or have the same fields and types."""
    return coalesce(
        schema_of_variant(try_parse_json(_append_sentinel_field(line))), line
    )


def infer_json_fields(line: Column) -> Column:
    """Return the top-level fields of a JSON object as ``array<struct<name, json_type>>``.

    Return null if the line is not a JSON object. For duplicate keys, the last value is used.
    """
    # Prefix every JSON string with "s", since "5" and 5 are indistinguishable once parsed as strings.
    tagged_map = from_json(
        regexp_replace(line, _JSON_STRING_PATTERN, '"s$1"'), "map<string, string>"
    )
    # Bind the map to a lambda variable so it is parsed once, however often it is referenced.
    entries = transform(array(tagged_map), _deduplicate_map_entries)[0]
    return when(is_json_object(line), transform(entries, _parse_tagged_entry))


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV record into a variable-length array of unquoted fields, without trimming whitespace."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return transform(fields, unquote)


def _append_sentinel_field(line: Column) -> Column:
    sentinel_suffix = f'"{_SENTINEL_FIELD}":1}}'
    # Fast path: nearly every line ends with a brace, and dropping a byte is far cheaper than a regex search.
    without_last_byte = substr(
        line.cast("binary"), lit(1), octet_length(line) - 1
    ).cast("string")
    return (
        when(line.rlike(_EMPTY_OBJECT_PATTERN), f"{{{sentinel_suffix}")
        .when(line.endswith("}"), concat(without_last_byte, lit(f",{sentinel_suffix}")))
        .otherwise(regexp_replace(line, _CLOSING_BRACE_PATTERN, f",{sentinel_suffix}"))
    )


def _deduplicate_map_entries(values: Column) -> Column:
    keys = map_keys(values)
    entries = map_entries(values)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _parse_tagged_entry(entry: Column) -> Column:
    value = entry["value"]
    first_char = substring(value, 1, 1)
    json_type = (
        when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        substr(entry["key"], lit(2)).alias("name"), json_type.alias("json_type")
    )

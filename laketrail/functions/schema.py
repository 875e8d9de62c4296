"""Field resolution and schema evolution helpers for inputs whose schema varies by source."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, to_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

NESTED_TYPES = (ArrayType, MapType, StructType)


def quoted(name: str) -> str:
    """Quote the name with backticks so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def find_field(schema: StructType, name: str) -> StructField | None:
    """Find a field by name, ignoring case as Spark does."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def find_scalar_columns(schema: StructType, candidates: Iterable[str]) -> list[str]:
    """Return the candidates that are scalar columns in the schema, using the schema's casing."""
    fields = (find_field(schema, name) for name in candidates)
    return [f.name for f in fields if f and not isinstance(f.dataType, NESTED_TYPES)]


def find_first_scalar_column(
    schema: StructType, candidates: Iterable[str]
) -> str | None:
    """Return the first candidate that is a scalar column in the schema, or None."""
    return next(iter(find_scalar_columns(schema, candidates)), None)


def find_column(schema: StructType, dotted_name: str) -> Column | None:
    """Resolve ``a.b.c`` as a top-level column with dots in its name or as a nested field."""
    if top_level_field := find_field(schema, dotted_name):
        return col(quoted(top_level_field.name))
    segments = dotted_name.split(".")
    current_type: DataType = schema
    for segment in segments:
        if isinstance(current_type, MapType):
            current_type = current_type.valueType
        elif isinstance(current_type, StructType) and (
            field := find_field(current_type, segment)
        ):
            current_type = field.dataType
        else:
            return None
    return col(".".join(map(quoted, segments)))


def get_column_or_null(
    schema: StructType, dotted_name: str, fallback_type: str
) -> Column:
    """Return the column if it exists in the schema, else a null cast to ``fallback_type``."""
    column = find_column(schema, dotted_name)
    return lit(None).cast(fallback_type) if column is None else column


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema.toNullable()
    ]
    return spark.range(1).select(*columns).limit(0)


def merge_types(existing_type: DataType, incoming_type: DataType) -> DataType | None:
    """Return a merged type that can read Parquet files of both types, or None if they conflict."""
    if isinstance(existing_type, StructType) and isinstance(incoming_type, StructType):
        fields = []
        for field in existing_type:
            incoming_field = find_field(incoming_type, field.name) or field
            merged_type = merge_types(field.dataType, incoming_field.dataType)
            if merged_type is None:
                return None
            fields.append(StructField(field.name, merged_type, metadata=field.metadata))
        return StructType(
            fields + [f for f in incoming_type if not find_field(existing_type, f.name)]
        )
    if isinstance(existing_type, ArrayType) and isinstance(incoming_type, ArrayType):
        element_type = merge_types(existing_type.elementType, incoming_type.elementType)
        return None if element_type is None else ArrayType(element_type)
    return (
        existing_type
        if existing_type.simpleString() == incoming_type.simpleString()
        else None
    )


def conform_to_schema(
    df: DataFrame, target_schema: StructType, structs_can_grow: bool = True
) -> DataFrame:
    """Conform ``df`` so it can be appended to a table with ``target_schema`` without data loss.

    If a column's type conflicts with the target type, values that can be cast losslessly are converted.
    The rest are stored as strings in the fallback column ``<name>_text``. New fields inside a struct are
    a conflict only if ``structs_can_grow`` is False.
    """
    columns = []
    for field in df.schema:
        column = col(quoted(field.name))
        target_field = find_field(target_schema, field.name) or field
        merged_type = merge_types(target_field.dataType, field.dataType)
        has_new_fields = (
            merged_type is not None
            and merged_type.simpleString() != target_field.dataType.simpleString()
        )
        if merged_type is not None and (structs_can_grow or not has_new_fields):
            columns.append(column.alias(target_field.name))
        elif isinstance(target_field.dataType, StringType):
            columns.append(
                _try_cast_value(column, field.dataType, StringType()).alias(
                    target_field.name
                )
            )
        else:
            cast_value, string_value = (
                _try_cast_value(column, field.dataType, dtype)
                for dtype in (target_field.dataType, StringType())
            )
            round_trip_value = _try_cast_value(
                _try_cast_value(cast_value, target_field.dataType, field.dataType),
                field.dataType,
                StringType(),
            )
            is_lossless = round_trip_value.eqNullSafe(string_value)
            columns.append(when(is_lossless, cast_value).alias(target_field.name))
            columns.append(
                when(~is_lossless, string_value).alias(
                    _get_fallback_column_name(
                        target_field.name, df.schema, target_schema
                    )
                )
            )
    return df.select(*columns)


def _try_cast_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast the value to ``target_type``, returning null on failure. Nested values are converted via JSON."""
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return value.try_cast(target_type)
    string_value = (
        to_json(value)
        if isinstance(source_type, NESTED_TYPES)
        else value.cast("string")
    )
    return (
        from_json(string_value, target_type)
        if isinstance(target_type, NESTED_TYPES)
        else string_value.try_cast(target_type)
    )


def _get_fallback_column_name(
    name: str, source_schema: StructType, target_schema: StructType
) -> str:
    """Return a non-conflicting column name for values that cannot be cast losslessly."""
    name, target_field = f"{name}_text", find_field(target_schema, f"{name}_text")
    has_conflict = find_field(source_schema, name) or (
        target_field and target_field.dataType != StringType()
    )
    return (
        _get_fallback_column_name(name, source_schema, target_schema)
        if has_conflict
        else name
    )

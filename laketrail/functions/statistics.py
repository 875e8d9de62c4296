"""Aggregate expressions that handle degenerate input and floating-point error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    covar_pop,
    floor,
    lit,
    log1p,
    map_keys,
    map_values,
    octet_length,
    signum,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from laketrail.functions.schema import quoted

EPSILON = 1e-9
ROW_OVERHEAD_BYTES = 64
SLOT_BYTES = 8


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to suppress floating-point error."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def pearson_correlation(x: str, y: str) -> Column:
    """Compute a group's Pearson correlation for two non-null columns, or null if either is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), zero_if_negligible(coefficient)
    )


def to_wide_integer(count: str | Column) -> Column:
    """Cast a count to ``decimal(18,0)`` to avoid overflow and precision loss in sums of products."""
    column = col(count) if isinstance(count, str) else count
    return column.cast("decimal(18,0)")


def log_scale_bucket(number: Column) -> Column:
    """Assign a log-scale bucket in 0.1% steps. All 64-bit integers fit in fewer than 90,000 buckets."""
    return floor(signum(number) * log1p(F.abs(number.cast("double"))) * 1000)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that conservatively estimates the size of ``df`` in an in-memory hash table."""
    sizes = [
        _estimate_value_bytes(col(quoted(field.name)), field.dataType)
        for field in df.schema
    ]
    return coalesce(F.sum(sum(sizes, lit(ROW_OVERHEAD_BYTES).cast("bigint"))), lit(0))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes, returning a plain int for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return SLOT_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return 2 * SLOT_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        zero = lit(0).cast("bigint")
        element_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return 2 * SLOT_BYTES + coalesce(element_bytes, zero)
    return SLOT_BYTES

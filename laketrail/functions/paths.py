"""Column expressions for storage paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    transform,
)


def strip_trailing_slashes(path: Column) -> Column:
    """Strip trailing slashes, leaving the rest of the path unchanged."""
    return rtrim(path, lit("/"))


def parent_of(path: Column) -> Column:
    """Return the part of the path before its last slash, or an empty string if it has no slash."""
    basename = substring_index(path, "/", -1)
    return left(path, length(path) - length(basename) - 1)


def depth_of(path: Column) -> Column:
    """Count the non-empty slash-separated path segments."""
    return size(array_remove(split(path, "/"), ""))


def table_folder_of(path: Column) -> Column:
    """Truncate the path before its first partition folder (``k=v``) or Parquet file."""
    data_suffix_pattern = r"(?s)(\A|/)([^/]*=|[^/]*\.parquet(/|\z)).*"
    return strip_trailing_slashes(regexp_replace(path, data_suffix_pattern, ""))


def extract_partition_date(path: Column) -> Column:
    """Return the first valid date in the path's ``dt=`` segments, or null if there is none."""
    date_strings = regexp_extract_all(
        path, lit(r"(?:\A|/)dt=((?!0000)\d{4}-\d\d-\d\d)(?=/|\z)")
    )
    return get(
        array_compact(
            transform(date_strings, lambda date_str: date_str.try_cast("date"))
        ),
        0,
    )

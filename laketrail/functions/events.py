"""Field names and common predicates for audit events and service logs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
)

# Field name aliases used by different services, in order of precedence.
DATABASE_FIELDS = ("db_name", "database", "db", "dbname")
TABLE_FIELDS = ("table_name", "table", "tbl", "tablename")
TIME_FIELDS = ("eventTime", "evtTime", "access_time", "event_time")
USER_FIELDS = ("user", "user_name")
PATH_FIELD = "resource_path"

# Access types for reads, data writes, and all writes including DDL.
READ_OPERATIONS = ("read", "select")
DATA_WRITE_OPERATIONS = ("write", "update", "create")
WRITE_OPERATIONS = (*DATA_WRITE_OPERATIONS, "alter", "drop")

# Log levels that indicate a failure.
ERROR_LEVELS = ("error", "fatal")

TABLE_KEY_COLUMNS = ("db_name", "table_name")


def is_one_of(column: str, values: Sequence[str]) -> Column:
    """Check whether the column matches one of the lowercase ``values``, ignoring ASCII case only."""
    return lower(column).isin(*values) & (length(column) == octet_length(column))


def is_read() -> Column:
    """Check whether the event reads data."""
    return is_one_of("access_type", READ_OPERATIONS)


def is_write() -> Column:
    """Check whether the event modifies a table's data or definition."""
    return is_one_of("access_type", WRITE_OPERATIONS)


def is_data_write() -> Column:
    """Check whether the event writes data to a table."""
    return is_one_of("access_type", DATA_WRITE_OPERATIONS)


def is_allowed() -> Column:
    """Check whether the access was allowed."""
    return col("allowed") == 1


def is_denied() -> Column:
    """Check whether the access was denied."""
    return col("allowed") == 0


def is_error() -> Column:
    """Check whether the log level is error or fatal."""
    return is_one_of("log_level", ERROR_LEVELS)


def has_table() -> Column:
    """Check whether the database and table names are both non-null and non-empty."""
    return (col("db_name") != "") & (col("table_name") != "")


def get_table_scopes(wildcard: str | None) -> Column:
    """Return the distinct (database, table) scopes covering the row's table, each name exact or ``wildcard``."""
    choices = [
        (col(name), lit(wildcard).cast("string").alias(name))
        for name in TABLE_KEY_COLUMNS
    ]
    return array_distinct(array(*(struct(*scope) for scope in product(*choices))))


def event_date() -> Column:
    """Return the date of ``event_time``, the partition column for stored events."""
    return col("event_time").cast("date").alias("event_date")


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null, in a form that supports predicate pushdown to file scans."""
    predicate = lit(True)
    for column in columns:
        predicate &= col(column).isNotNull()
    return predicate

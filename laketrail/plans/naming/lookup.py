"""Resolve storage paths to databases and tables by prefix matching against mapped locations."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, get, length, lit, substr

from laketrail.functions.events import PATH_FIELD, TABLE_KEY_COLUMNS
from laketrail.functions.paths import strip_trailing_slashes
from laketrail.operators.prefix_join import MATCHES_COLUMN, PrefixIndex
from laketrail.operators.ranking import latest_per_key


class MatchRule(str, Enum):
    """Rule for choosing among the mapped locations that are prefixes of a path."""

    FIRST = "first"
    """The first match in mapping order. ``/w/x`` also matches ``/w/x_old/f``."""
    LONGEST = "longest"
    """The longest prefix, so that a table nested in another table's folder keeps its own name."""
    SEGMENT = "segment"
    """The first match that ends at a path segment boundary."""


def with_path_key(df: DataFrame) -> DataFrame:
    """Add ``path_key`` (``table_path`` without trailing slashes) and drop rows where it is null or empty."""
    keyed = df.withColumn("path_key", strip_trailing_slashes(col("table_path")))
    return keyed.filter(col("path_key") != "")


def normalise_mapping(mapping: DataFrame) -> DataFrame:
    """Deduplicate the mapping by location, keeping the earliest position and the latest names."""
    entries = with_path_key(mapping).select("path_key", "seq", *TABLE_KEY_COLUMNS)
    return latest_per_key(
        entries,
        ["path_key"],
        ["seq"],
        F.min("seq").alias("first_seq"),
        count("*").alias("row_count"),
    ).select("path_key", "first_seq", *TABLE_KEY_COLUMNS, "row_count")


def with_match_columns(df: DataFrame, best_match: Column) -> DataFrame:
    """Add ``path_key``, ``mapped_db`` and ``mapped_table`` from the ``best_match`` struct."""
    fields = {
        "path_key": "path_key",
        "mapped_db": "db_name",
        "mapped_table": "table_name",
    }
    columns = {name: col("_winner")[field] for name, field in fields.items()}
    return df.withColumn("_winner", best_match).withColumns(columns).drop("_winner")


class TableLookup:
    """A path-to-table lookup, built once from a mapping of any size and reused across event batches."""

    def __init__(
        self,
        mapping: DataFrame,
        rule: MatchRule = MatchRule.FIRST,
        may_broadcast: bool = True,
    ) -> None:
        locations = normalise_mapping(mapping).drop("row_count")
        self._index = PrefixIndex(locations, "path_key", "first_seq", may_broadcast)
        self._rule = MatchRule(rule)

    @property
    def is_single_pass(self) -> bool:
        """Whether ``resolve`` scans its input once, without a shuffle."""
        return self._index.is_broadcast

    def resolve(self, df: DataFrame, path: Column | str = PATH_FIELD) -> DataFrame:
        """Add ``path_key``, ``mapped_db`` and ``mapped_table``, all null for unmatched rows.

        Matching is literal and case-sensitive. The selected match is used even if its names are
        null. No rows are added or dropped.
        """
        path = col(path) if isinstance(path, str) else path
        return with_match_columns(
            self._index.with_matches(df, path), self._winner(path)
        ).drop(MATCHES_COLUMN)

    def _winner(self, path: Column) -> Column:
        matches = col(MATCHES_COLUMN)
        if self._rule is MatchRule.LONGEST:
            # All matches are prefixes of the same path, so the longest is the lexicographic maximum.
            return array_max(matches)
        if self._rule is MatchRule.SEGMENT:
            matches = F.filter(
                matches, lambda m: character_after(m["path_key"], path).isin("", "/")
            )
        return get(matches, 0)


def character_after(prefix: Column, path: Column) -> Column:
    """Return the character after ``prefix`` in ``path``, or an empty string if the two are equal."""
    return substr(path, length(prefix) + 1, lit(1))

"""Prefix join: match each string to every key that is a prefix of it, using only equi-joins.

A cross join costs O(strings x keys). ``PrefixIndex`` instead precomputes, for each key, the list
of keys that are prefixes of it. Each string then only needs to find one index entry:

* If the index is small enough to broadcast, use binary search on the key lengths (Waldvogel
  et al., "Scalable high speed IP routing lookups", 1997): a few hash probes per string and no
  shuffle. A *level* is a 1-based index into the sorted list of key lengths.
* Otherwise, sort strings and entries together. Every key that is a prefix of a string is also a
  prefix of the preceding entry, so one range-partitioned as-of join finds all matches.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from laketrail.functions.schema import quoted
from laketrail.functions.statistics import estimate_total_bytes
from laketrail.operators.joins import Lookup
from laketrail.operators.series import Series
from laketrail.session import (
    checkpoint_with_metrics,
    max_broadcast_bytes,
    rows_per_task,
)

MATCHES_COLUMN = "matches"
MAX_RANGES = 20_000
PROBES_PER_TASK = 250_000


class PrefixIndex:
    """Prefix index over ``keys``, which must have one row per distinct, non-empty string in column ``key``.

    Matches are structs of all columns except ``rank``, sorted by ascending ``rank``. A string
    has at most one match per key length, which bounds the size of each match array.
    """

    def __init__(
        self, keys: DataFrame, key: str, rank: str, may_broadcast: bool = True
    ) -> None:
        broadcast_threshold = (
            max_broadcast_bytes(keys.sparkSession) if may_broadcast else -1
        )
        keys, key_count, key_lengths, key_bytes = checkpoint_with_metrics(
            keys, count("*"), collect_set(octet_length(key)), estimate_total_bytes(keys)
        )
        self._key = key
        self._lengths = f"array({', '.join(map(str, sorted(key_lengths) or [1]))})"
        self._steps = _binary_search_steps(len(key_lengths))

        entries = keys.select(col(key).alias("_entry"))
        if key_bytes <= broadcast_threshold:
            # The data is small, but each entry is probed once per key length, so size partitions by probe count.
            num_partitions = 1 + key_count * len(key_lengths) // PROBES_PER_TASK
            entries = (
                self._with_waypoints(entries)
                .repartition(num_partitions, "_entry")
                .distinct()
            )
        entries = self._with_found(
            entries,
            Lookup(keys, [key], is_small=key_bytes <= broadcast_threshold),
            rank,
        )
        self._entries, self._entry_count, entry_bytes = checkpoint_with_metrics(
            entries, count("*"), estimate_total_bytes(entries)
        )
        self.is_broadcast = max(key_bytes, entry_bytes) <= broadcast_threshold

    def with_matches(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``matches`` array of the keys that are prefixes of ``text``, or null if there are none."""
        df = df.withColumn("_text", text)
        joined = (
            self._search_lengths(df) if self.is_broadcast else self._merge_sorted(df)
        )
        return joined.withColumn(
            MATCHES_COLUMN, expr("if(size(_found) > 0, _found, NULL)")
        ).drop("_text", "_found")

    def _with_waypoints(self, entries: DataFrame) -> DataFrame:
        """Return each entry and its markers: the prefixes the binary search must hit to reach it."""
        level_sql = (
            f"int(array_position({self._lengths}, octet_length(_entry))) AS level"
        )
        steps = entries.selectExpr("_entry", level_sql).withColumn(
            "step", explode(lit(self._steps))
        )
        return steps.selectExpr(
            f"{self._cut('_entry', 'level - level % step')} AS _entry"
        )

    def _with_found(self, entries: DataFrame, keys: Lookup, rank: str) -> DataFrame:
        """Collect the keys that are prefixes of each entry, sorted by ``rank``."""
        prefixes = (
            entries.selectExpr("_entry", f"explode({self._lengths}) AS _length")
            .filter("_length <= octet_length(_entry)")
            .select(
                "_entry", expr(_byte_prefix_sql("_entry", "_length")).alias(self._key)
            )
        )
        is_match = col(rank).isNotNull()
        match = struct(*(name for name in keys.rows.columns if name != rank)).alias(
            "match"
        )
        sorted_matches = sort_array(collect_list(when(is_match, struct(rank, match))))
        return (
            keys.join(prefixes)
            .filter(is_match | (col(self._key) == col("_entry")))
            .groupBy("_entry")
            .agg(sorted_matches["match"].alias("_found"))
        )

    def _cut(self, text_sql: str, level_sql: str) -> str:
        """Build SQL that truncates a string to the given level's key length, or is null for an invalid level."""
        return _byte_prefix_sql(text_sql, f"get({self._lengths}, {level_sql} - 1)")

    def _search_lengths(self, df: DataFrame) -> DataFrame:
        """Find the longest matching entry by binary search on key length, using broadcast joins.

        Each step probes a longer prefix than the previous hit, so the last hit is the longest match.
        """
        entries = broadcast(self._entries)
        joined = df
        level_sql = "0"
        match_cols = []
        for step in self._steps:
            entry_col = f"_entry_{step}"
            match_col = f"_found_{step}"
            prefix_sql = self._cut("_text", f"{level_sql} + {step}")
            joined = joined.join(
                entries.toDF(entry_col, match_col),
                expr(f"{entry_col} = {prefix_sql}"),
                "left",
            )
            level_sql += f" + if({entry_col} IS NULL, 0, {step})"
            match_cols.insert(0, match_col)
        return joined.selectExpr(
            *map(quoted, df.columns), f"coalesce({', '.join(match_cols)}) AS _found"
        )

    def _merge_sorted(self, df: DataFrame) -> DataFrame:
        """As-of join each string to the preceding entry, keeping the keys that are also prefixes of the string."""
        entries = self._entries.toDF("_text", "_found")
        candidates = Series([], "_text", self._range_of(col("_text"))).as_of(
            df, entries, "_found"
        )
        matches = F.filter(
            "_found", lambda match: col("_text").startswith(match[self._key])
        )
        return candidates.withColumn("_found", matches)

    def _range_of(self, text: Column) -> Column:
        """Return the range partition index of ``text``. Ranges hold roughly equal numbers of entries."""
        partition_size = rows_per_task(self._entries.sparkSession)
        fraction = min(1 / partition_size, MAX_RANGES / max(self._entry_count, 1))
        sample = (
            self._entries.select("_entry").sample(fraction, seed=0).take(MAX_RANGES)
        )
        # Pass the list as a single JSON literal; ``lit`` on a list would build one expression per item.
        bounds = from_json(
            lit(json.dumps(sorted(row[0] for row in sample))), "array<string>"
        )

        def advance_index(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step - 1) <= text, index + step).otherwise(
                index
            )

        return aggregate(lit(_binary_search_steps(len(sample))), lit(0), advance_index)


def _byte_prefix_sql(text_sql: str, length_sql: str) -> str:
    """Build SQL for a string's leading bytes. In UTF-8, bytes give the same matches as characters, but faster."""
    return f"string(substring(binary({text_sql}), 1, {length_sql}))"


def _binary_search_steps(size: int) -> list[int]:
    """Return the descending power-of-two step sizes for a binary search over ``size`` items."""
    return [2**bit for bit in reversed(range(max(size, 1).bit_length()))]

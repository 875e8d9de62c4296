"""Equi-joins that broadcast only when the measured size allows it, and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from laketrail.functions.statistics import estimate_total_bytes
from laketrail.operators.skew import HotKeySalter
from laketrail.session import (
    checkpoint_with_metrics,
    max_broadcast_bytes,
    rows_per_task,
    shuffle_partitions,
)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or a few ``rows`` per key, for inputs of any size and skew.

    A small lookup is broadcast to avoid shuffling the input. For a larger one, the input is
    shuffled with its hot keys salted, including the null key.
    """

    rows: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def store(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint ``df`` and measure in the same pass whether it is small enough to broadcast."""
        checkpointed, size_bytes = checkpoint_with_metrics(df, estimate_total_bytes(df))
        return cls(
            checkpointed, keys, size_bytes <= max_broadcast_bytes(df.sparkSession)
        )

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        like: DataFrame | None = None,
        part_size: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup; ``how`` is "left", "inner", "left_semi" or "left_anti".

        Hot key detection scans ``df``, or ``like`` if given, which should have the same key counts
        and be cheaper to read. A key is hot if it has more than ``part_size`` rows.
        ``where`` is an additional join condition on non-key columns.
        """
        if self.is_small:
            return _join_on_keys(df, broadcast(self.rows), list(self.keys), how, where)
        salter = HotKeySalter.find(
            df if like is None else like, self.keys, part_size=part_size
        )
        replicated = salter.replicate(self.rows, "_salt")
        return _join_on_keys(
            salter.scatter(df, "_salt"), replicated, [*self.keys, "_salt"], how, where
        ).drop("_salt")


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, keys, how)
    key_aliases = {key: f"_their_{key}" for key in keys}
    for key, alias in key_aliases.items():
        where &= col(key) == col(alias)
    return left.join(right.withColumnsRenamed(key_aliases), where, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a single-use ``lookup`` table; see ``Lookup``."""
    return Lookup.store(lookup, keys).join(df, how, like)


def blocked_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Each hot key is split into a grid of blocks, each of which yields about one task's worth of rows.
    """
    block_size = max(1, int(rows_per_task(left.sparkSession) ** 0.5))
    left_salter, right_salter = (
        HotKeySalter.find(df, keys, part_size=block_size) for df in (left, right)
    )
    left = right_salter.replicate(
        left_salter.scatter(left, "_row", by=left.columns), "_column"
    )
    right = left_salter.replicate(
        right_salter.scatter(right, "_column", by=right.columns), "_row"
    )
    block_keys = [*keys, "_row", "_column"]
    if left_salter.any_hot or right_salter.any_hot:
        # Blocks have small inputs but large outputs. Fix the partition count so Spark doesn't coalesce them.
        num_partitions = shuffle_partitions(left.sparkSession)
        left, right = left.repartition(num_partitions, *block_keys), right.repartition(
            num_partitions, *block_keys
        )
    return left.join(right, block_keys).drop("_row", "_column")

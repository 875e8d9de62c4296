"""Hot key detection and salting for keys that are too large for one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from laketrail.functions.schema import quoted
from laketrail.session import rows_per_task

# Only the largest keys are salted. Any key beyond this limit holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 2**16
SAMPLED_ROWS_PER_TASK = 1_000


@dataclass(frozen=True)
class HotKeySalter:
    """Salts hot keys. ``parts`` is the number of salt buckets per key, which is 1 unless the key is hot.

    Bucket counts only affect which task processes a row, never the results,
    so they can safely be estimated from a sample.
    """

    parts: Column
    any_hot: bool

    @classmethod
    def none(cls) -> HotKeySalter:
        """Create a salter with no hot keys, for data known to fit in one task."""
        return cls(lit(1), any_hot=False)

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *,
        part_size: int | None = None,
        copied: DataFrame | None = None,
    ) -> HotKeySalter:
        """Detect hot keys from a sample of ``df`` and plan salt buckets of about ``part_size`` rows.

        ``copied`` holds the rows to replicate to every salt bucket. A key's target bucket size is at
        least its row count in ``copied``, so the replicated side does not outgrow the salted side.
        """
        part_size = part_size or rows_per_task(df.sparkSession)
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / part_size)
        key_hash_sql = f"xxhash64({', '.join(map(quoted, keys)) or 0})"

        def sample_key_hashes(source_df: DataFrame, is_replicated: bool) -> DataFrame:
            hashes = source_df.selectExpr(
                f"{key_hash_sql} AS key_hash", f"{is_replicated} AS is_copied"
            )
            return hashes.sample(fraction, seed=0)

        sample = sample_key_hashes(df, False)
        if copied is not None:
            sample = sample.union(sample_key_hashes(copied, True))
        bucket_capacity = greatest(lit(part_size * fraction), count_if("is_copied"))
        hot_keys = (
            sample.groupBy("key_hash")
            .agg((count_if(~col("is_copied")) / bucket_capacity).alias("load"))
            .filter(col("load") > 1)
            .orderBy(desc("load"))
            .limit(MAX_HOT_KEYS)
            .select("key_hash", F.pow(2, ceil(log2("load"))).cast("bigint"))
        )
        # Bucket counts are powers of two, so resolving a row's count takes only a few set lookups.
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in hot_keys.collect():
            hashes_by_bucket_count[min(count, MAX_SALT_BUCKETS)].append(f"{key_hash}L")
        num_buckets = lit(1)
        for count, hashes in hashes_by_bucket_count.items():
            num_buckets = when(
                expr(f"{key_hash_sql} IN ({', '.join(hashes)})"), count
            ).otherwise(num_buckets)
        return cls(num_buckets, any_hot=bool(hashes_by_bucket_count))

    @property
    def is_hot(self) -> Column:
        """Whether the row's key has more than one salt bucket."""
        return self.parts > 1

    def scatter(
        self, df: DataFrame, salt_col: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets, stored in ``salt_col``.

        The salt is a hash of the input partition ID and the ``by`` columns. Unlike a random salt,
        it is stable across task retries, and it still spreads identical rows from different partitions.
        """
        salt = pmod(F.hash(spark_partition_id(), *by), self.parts)
        return df.withColumn(salt_col, when(self.is_hot, salt).otherwise(0))

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets, stored in ``salt_col``."""
        return df.withColumn(salt_col, explode(sequence(lit(0), self.parts - 1)))

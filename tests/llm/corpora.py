"""Helpers for generating synthetic text and reading sample tables as Python rows."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from laketrail.sources.tables import table_path

# Column names the operators use internally.
CLASHING_NAMES = """doc version row bytes start size anchor spans fingerprint cell first rank place runs lines
    score part count site noisy matches found words weight term dotted.name""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CLASHING_NAMES`` to expose name collisions."""
    return df.select("*", *(lit(f"own {name}").alias(name) for name in CLASHING_NAMES))


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` space-separated words from random syllables."""
    syllables = "ba de ki lo mu na pe ri so tu va we".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )

"""Weighted MinHash fingerprints by consistent weighted sampling, using only built-in Spark functions.

Two fingerprints match in each sample with a probability equal to the generalised Jaccard similarity
of the weights: the sum of the per-term minima divided by the sum of the maxima (Ioffe, "Improved
consistent sampling, weighted minhash and L1 sketching", 2010).

For each sample, a term is hashed to draw ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``. With
``t = floor(ln(weight) / r + beta)``, the term that minimises ``a = c / exp(r * (t - beta + 1))`` is chosen.
Logarithms are expensive, so the three values are derived from uniform variates ``u``, ``v`` and ``w``:

    c = -ln(u * v)        exp(-r) = w * ln(u) / ln(u * v)        beta = -ln(w) / r

They are independent, because the ratio of one exponential to the sum of two is uniform and independent
of the sum. Then ``exp(-a) = u ** exp(-r * t)``, which reduces to ``u`` in the common case of weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from laketrail.functions.schema import quoted

SAMPLES = 64
SAMPLE_DIGITS = 8


def fingerprint_texts(
    docs: DataFrame, by: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return the ``by`` columns and a hexadecimal ``fingerprint`` of each full ``text``.

    Terms are lowercased, whitespace-delimited words, weighted by term frequency. They are counted
    within each row and sampled before the shuffle, so only one row per text is shuffled.

    Null and blank texts share one fingerprint, distinct from all others. Rows are deduplicated by
    ``by`` and text; nulls in ``by`` are treated as ordinary key values. Other columns are ignored,
    and empty input produces empty output.
    """
    keys = [f"key_{index}" for index in range(len(by))]
    words = sort_array(array_remove(split(lower("text"), r"\s+"), ""))
    run_ends_sql = (
        "filter(sequence(0, size(words) - 1), i -> NOT words[i] <=> get(words, i + 1))"
    )
    terms = (
        docs.select(
            *(col(quoted(name)).alias(key) for name, key in zip(by, keys)),
            xxhash64(coalesce("text", lit(""))).alias("version"),
            when(col("text").rlike(r"\S"), words)
            .otherwise(array(lit("")))
            .alias("words"),
        )
        .selectExpr("*", f"{run_ends_sql} AS lasts")
        # Use an outer explode; otherwise the optimizer infers a non-empty filter that splits the text again.
        .selectExpr("*", "posexplode_outer(lasts) AS (kind, last)")
        .selectExpr(
            *keys,
            "version",
            "words[last] AS term",
            "last - nvl(get(lasts, kind - 1), -1) AS weight",
        )
    )
    return (
        fingerprint_terms(terms, [*keys, "version"], samples)
        .drop("version")
        .toDF(*by, "fingerprint")
    )


def fingerprint_terms(
    terms: DataFrame, by: Sequence[str], samples: int = SAMPLES
) -> DataFrame:
    """Compute a ``fingerprint`` for each group of distinct ``term``s, using only rows with a positive ``weight``."""
    max_draws = [
        F.max(expr(_build_sample_sql(sample_index))) for sample_index in range(samples)
    ]
    # The maximum draw identifies the term and step ``t`` that produced it, so its hash is the sample value.
    hex_samples_sql = f"transform(draws, draw -> right(lpad(hex(xxhash64(draw)), 16, '0'), {SAMPLE_DIGITS}))"
    return (
        terms.select(*by, xxhash64("term").alias("term"), col("weight").cast("double"))
        .filter("weight > 0")
        .groupBy(*by)
        .agg(array(*max_draws).alias("draws"))
        .select(*by, lower(array_join(expr(hex_samples_sql), "")).alias("fingerprint"))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints of equal length."""
    left_samples, right_samples = (
        regexp_extract_all(side, lit("." * SAMPLE_DIGITS), 0) for side in (left, right)
    )
    matches = zip_with(left_samples, right_samples, lambda a, b: (a == b).cast("int"))
    return (
        aggregate(matches, lit(0), lambda acc, x: acc + x)
        * SAMPLE_DIGITS
        / length(left)
    )


def _build_sample_sql(sample_index: int) -> str:
    """Build the SQL for a term's ``exp(-a)`` in one sample. Steps 0 and 1 are detected without extra logarithms.

    This is a single expression because Spark compiles each aggregate and each common subexpression
    into its own method. Intermediate columns would end up in one method too large for the JVM to optimise.
    """
    first_hash, second_hash = (
        f"xxhash64({2 * sample_index + offset}, term)" for offset in (0, 1)
    )
    u = _build_uniform_sql(f"shiftrightunsigned({first_hash}, 12)", bits=52)
    v = _build_uniform_sql(f"shiftrightunsigned({second_hash}, 32)", bits=32)
    w = _build_uniform_sql(f"({second_hash} & {2**32 - 1}L)", bits=32)
    decay = f"if(weight = 1, 0D, {w} * ln({u}) / ln({u} * {v}))"
    t = f"""CASE
        WHEN weight >= 1 AND {decay} < {w} / weight THEN 0
        WHEN weight >= 1 AND {decay} * {decay} < {w} / weight THEN 1
        ELSE floor(ln({w} / weight) / ln({decay}))
    END"""
    return f"pow({u}, pow({decay}, {t}))"


def _build_uniform_sql(value_sql: str, bits: int) -> str:
    """Build the SQL that scales an unsigned integer of width ``bits`` to the open interval (0, 1)."""
    return f"(({value_sql} + 0.5D) * {2.0**-bits}D)"

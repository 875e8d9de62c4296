"""Log template mining.

Each message line is tokenized into words. Lines that match after masking words containing digits
share a skeleton, and mining runs on the much smaller set of skeletons. A position in a skeleton
becomes a wildcard if

* its word contains digits and varies across the skeleton's lines (so ``sha256`` is preserved),
* its word occurs only once while the rest of the line is common, or
* several different words occur there in otherwise identical templates.

A word is never merged with much rarer alternatives, so outliers and truncated lines do not affect
the common templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from laketrail.operators.joins import Lookup, lookup_join
from laketrail.operators.ranking import top_n_per_key
from laketrail.session import checkpoint_rows, checkpoint_with_metrics

WILDCARD_TOKEN = "<*>"
# A word with digits counts as a constant only if it is the same on at least this many lines.
MIN_CONSTANT_LINES = 10
# Merging never leaves a template with fewer fixed words than this.
MIN_FIXED_WORDS = 2
# A word stays fixed if its line count exceeds this multiple of the support for a wildcard at its position.
MAX_ABSORBED_RATIO = 10

_IRREGULAR_WHITESPACE = r"\s{2,}|[^\S ]"
_WORD_WITH_DIGITS = r"(?<!\S)[^\s\d]*+\d\S*"


def assign_templates(logs: DataFrame, min_alternatives: int = 4) -> DataFrame:
    """Return one row per document with the ``template`` and ``template_id`` of its first line.

    Subsequent lines, such as a stack trace, are mined the same way: ``detail_templates`` lists their
    distinct templates in order of appearance, one per line. A null message gets an empty template.
    """
    mined_templates = _merge_alternatives(
        _initial_templates(_with_skeleton(_explode_lines(logs))), min_alternatives
    )
    lookup = Lookup.store(mined_templates, ["skeleton"])

    # Most messages are single-line and can skip the aggregation by document.
    is_multiline = col("message").contains("\n").eqNullSafe(True)
    single_line, multiline = (
        lookup.join(_with_skeleton(_explode_lines(logs.filter(c))))
        for c in (~is_multiline, is_multiline)
    )
    details = sort_array(
        collect_list(when(col("line_no") > 0, struct("line_no", "template")))
    )
    multiline_docs = multiline.groupBy("doc_id").agg(
        min_by("template", "line_no").alias("template"),
        array_join(array_distinct(details["template"]), "\n").alias("detail_templates"),
        count("*").alias("line_count"),
    )
    return multiline_docs.union(
        single_line.select("doc_id", "template", lit(""), lit(1))
    ).select(
        "doc_id",
        xxhash64("template").alias("template_id"),
        "template",
        "detail_templates",
        "line_count",
    )


def _explode_lines(logs: DataFrame) -> DataFrame:
    lines = split(coalesce("message", lit("")), "\n")
    return logs.select("doc_id", posexplode(lines).alias("line_no", "line"))


def _with_skeleton(lines: DataFrame) -> DataFrame:
    """Normalize whitespace to single spaces and add a 128-bit hash of the line's skeleton."""
    normalized = lines.withColumn(
        "line", trim(regexp_replace("line", _IRREGULAR_WHITESPACE, " "))
    )
    return normalized.withColumn(
        "skeleton", md5(regexp_replace("line", _WORD_WITH_DIGITS, WILDCARD_TOKEN))
    )


def _initial_templates(lines: DataFrame) -> DataFrame:
    """Return ``(skeleton, lines, words)``, replacing varying numbers and singleton words with wildcards."""
    word_or_wildcard = when(F.min("word") == F.max("word"), F.min("word")).otherwise(
        WILDCARD_TOKEN
    )
    tokens = checkpoint_rows(
        lines.select("skeleton", posexplode(split("line", " ")).alias("place", "word"))
        .groupBy("skeleton", "place")
        .agg(count("*").alias("lines"), word_or_wildcard.alias("word"))
    )
    word_counts = tokens.groupBy("word").agg(F.sum("lines").alias("uses"))
    skeleton_stats = (
        lookup_join(tokens, word_counts, ["word"], "inner")
        .groupBy("skeleton", "lines")
        .agg(sort_array(collect_list(struct("place", "word", "uses"))).alias("places"))
        .withColumn(
            "one_offs", size(F.filter("places", lambda token: token["uses"] == 1))
        )
    )

    def generalize_token(token: Column) -> Column:
        is_outlier = (token["uses"] == 1) & (col("one_offs") * 2 < size("places"))
        is_low_support_number = token["word"].rlike(r"\d") & (
            col("lines") < MIN_CONSTANT_LINES
        )
        return when(is_outlier | is_low_support_number, WILDCARD_TOKEN).otherwise(
            token["word"]
        )

    return skeleton_stats.select(
        "skeleton", "lines", transform("places", generalize_token).alias("words")
    )


def _merge_alternatives(templates: DataFrame, min_alternatives: int) -> DataFrame:
    """Mask positions with enough alternatives until convergence and return ``(skeleton, template)``."""

    def mask_variable(word: Column, position: Column) -> Column:
        return when(array_contains("open", position), WILDCARD_TOKEN).otherwise(word)

    templates = checkpoint_rows(templates)
    while True:
        updates, update_count = checkpoint_with_metrics(
            _find_variable_positions(templates, min_alternatives), count("*")
        )
        if not update_count:
            return templates.select(
                "skeleton", array_join("words", " ").alias("template")
            )
        joined = templates.join(updates, "skeleton", "left")
        templates = checkpoint_rows(
            joined.withColumn("words", transform("words", mask_variable)).drop("open")
        )


def _find_variable_positions(templates: DataFrame, min_alternatives: int) -> DataFrame:
    """Return ``(skeleton, open)``: the positions where otherwise identical templates have many distinct words."""
    # XOR-ing one token's hash out of the line hash gives a grouping key that ignores that position.
    token_hashes = transform("words", lambda word, position: xxhash64(position, word))
    line_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    fixed_word_count = size(array_remove("words", WILDCARD_TOKEN))
    tokens = (
        templates.select("*", line_hash.alias("whole"), fixed_word_count.alias("fixed"))
        .select(
            "skeleton",
            "lines",
            "whole",
            "fixed",
            posexplode("words").alias("place", "word"),
        )
        .withColumn("rest", col("whole").bitwiseXOR(xxhash64("place", "word")))
        .filter(
            col("fixed") - (col("word") != WILDCARD_TOKEN).cast("int")
            >= MIN_FIXED_WORDS
        )
    )
    slot_keys = ["rest", "place"]
    is_fixed = col("word") != WILDCARD_TOKEN
    word_counts = checkpoint_rows(
        tokens.groupBy(*slot_keys, "word").agg(F.sum("lines").alias("lines"))
    )
    # The most frequent words may each be a separate template. All other lines count as support for a wildcard.
    top_words = top_n_per_key(
        word_counts.filter(is_fixed),
        slot_keys,
        [desc("lines")],
        min_alternatives - 1,
        "turn",
    )
    signed_counts = word_counts.select(*slot_keys, "lines").union(
        top_words.select(*slot_keys, -col("lines"))
    )
    support = (
        signed_counts.groupBy(slot_keys)
        .agg(F.sum("lines").alias("evidence"))
        .filter("evidence > 0")
    )
    mergeable_words = lookup_join(
        word_counts.filter(is_fixed), support, slot_keys, "inner"
    ).filter(col("lines") <= MAX_ABSORBED_RATIO * col("evidence"))
    return (
        lookup_join(
            tokens,
            mergeable_words.select(*slot_keys, "word"),
            [*slot_keys, "word"],
            "left_semi",
        )
        .groupBy("skeleton")
        .agg(collect_list("place").alias("open"))
    )

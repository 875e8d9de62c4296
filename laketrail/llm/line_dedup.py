"""Deduplicate runs of lines using a suffix array over line hashes, keeping the first occurrence.

Only 128-bit line hashes are shuffled and sorted. The result is joined back to the text once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    md5,
    nullif,
    posexplode_outer,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from laketrail.llm.documents import DOC_KEY_COLUMNS, MAX_LONG, with_document_keys
from laketrail.llm.prefix_doubling import find_longest_previous_matches
from laketrail.operators.joins import lookup_join


def find_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed, runs)`` for each row, with duplicate runs of lines removed.

    Lines are split on ``\\n`` and compared exactly. A run of consecutive lines of any length is removed
    if the same run starts earlier in this document or in one with a lower id. Blank lines separate
    paragraphs, so they are removed only as part of a run that contains text. The first occurrence of
    every line is kept, as are runs shorter than ``min_chars`` characters. ``runs`` lists the maximal
    removed runs as ``(first_line, n_lines, source_doc_id, source_line)``, using 0-based input line numbers.

    Null text stays null and has no lines. Rows with a null id sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document, and each gets
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    return _deduplicate_lines(docs, min_chars).drop("row")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """Return ``docs`` with text deduplicated as in ``find_repeated_lines``, updating ``n_chars`` if present.

    A document is dropped if removing lines leaves only whitespace. Everything else is unchanged.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_rows = (
        when(col("n_removed") == 0, array("row"))
        .when(col("text").rlike(r"\S"), array(updated_row))
        .otherwise(array())
    )
    # Avoid a filter: predicate pushdown would duplicate all the expressions that compute the new text.
    return _deduplicate_lines(docs, min_chars).select(inline(output_rows))


def _deduplicate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    docs = with_document_keys(docs).select(*DOC_KEY_COLUMNS, "row")
    lines = split("row.text", "\n")
    line_hashes = docs.select(
        *DOC_KEY_COLUMNS, posexplode_outer(lines).alias("place", "line")
    ).select(*DOC_KEY_COLUMNS, "place", unhex(md5("line")).alias("symbol"))
    runs = _find_maximal_runs(
        find_longest_previous_matches(line_hashes.filter(isnotnull("place")))
    )

    def should_remove(run: Column) -> Column:
        run_text = array_join(
            F.slice("lines", run["first_line"] + 1, run["n_lines"]), ""
        )
        return run_text.rlike(r"\S") & (length(run_text) >= min_chars)

    # Runs can overlap, so truncate each at the start of the next to avoid counting lines twice.
    last_line_sql = (
        "least(run.first_line + run.n_lines, get(runs, i + 1).first_line) - 1"
    )
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return (
        lookup_join(docs, runs, DOC_KEY_COLUMNS)
        .select("row", coalesce("runs", array()).alias("runs"), lines.alias("lines"))
        .withColumn("runs", F.filter("runs", should_remove))
        .withColumn(
            "removed",
            expr(
                f"flatten(transform(runs, (run, i) -> sequence(run.first_line, {last_line_sql})))"
            ),
        )
        .selectExpr(
            "row",
            "row.doc_id",
            f"if(size(runs) = 0, row.text, array_join({retained_lines_sql}, '\\n')) AS text",
            "bigint(nvl(array_size(lines), 0)) AS n_lines",
            "bigint(size(removed)) AS n_removed",
            "runs",
        )
    )


def _find_maximal_runs(matches: DataFrame) -> DataFrame:
    """Collect, per document, the matches that extend past the end of the previous match."""
    end = col("place") + col("length")
    run = struct(
        col("place").cast("int").alias("first_line"),
        col("length").cast("int").alias("n_lines"),
        nullif("source_doc", lit(MAX_LONG)).alias("source_doc_id"),
        col("source_place").cast("int").alias("source_line"),
    )
    return (
        matches.withColumn(
            "reach",
            lag(end, default=0).over(
                Window.partitionBy(DOC_KEY_COLUMNS).orderBy("place")
            ),
        )
        .filter(end > col("reach"))
        .groupBy(DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list(run)).alias("runs"))
    )

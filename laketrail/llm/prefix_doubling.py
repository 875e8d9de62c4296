"""Repeat detection with a distributed suffix array over the symbols of many documents.

A suffix's rank is the number of suffixes that are smaller in their first ``span`` symbols. Pairing
it with the rank of the suffix ``span`` positions later gives the ranks for twice the span (Manber and
Myers, 1993). A rank is settled once it can no longer change, and fully settled segments are excluded
from later iterations. A symbol that occurs only once cannot be part of a repeat, so suffixes end before it.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from laketrail.llm.documents import DOC_KEY_COLUMNS
from laketrail.operators.joins import Lookup
from laketrail.operators.series import Series
from laketrail.session import (
    balanced_rows_per_task,
    rows_per_task,
    write_scratch_table_with_metrics,
)

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "place"]
_MATCH_COLUMNS = [*_POSITION_COLUMNS, "length", "source_doc", "source_place"]
_END_RANK = -1
_DIGIT_BITS = 5


def find_longest_previous_matches(symbols: DataFrame) -> DataFrame:
    """For each position, find the longest symbol sequence starting there that also starts at an earlier position.

    ``symbols`` has columns ``(doc, version, place, symbol)``, with consecutive positions and uniformly
    distributed binary symbols such as hashes. Returns ``(doc, version, place, length, source_doc,
    source_place)`` for each position with a match. Matches stay within documents and may overlap their source.
    """
    levels, suffix_count = _run_prefix_doubling(symbols)
    suffixes = reduce(
        DataFrame.union,
        (level.filter(col("settled") == span) for span, level in levels.items()),
    )
    is_first = struct(*_POSITION_COLUMNS) == col("first")
    duplicates = (
        suffixes.filter(~is_first)
        .select(*_POSITION_COLUMNS, "left", "first.doc", "first.place")
        .toDF(*_MATCH_COLUMNS)
    )
    return duplicates.union(
        _find_deepest_lcp_intervals(
            _compute_lcp(suffixes.filter(is_first), levels), suffix_count
        )
    )


def _run_prefix_doubling(symbols: DataFrame) -> tuple[dict[int, DataFrame], int]:
    """Return the ranked suffixes for each span, and the total suffix count.

    ``left`` is the suffix length. ``size`` and ``first`` are the size and earliest position of the group
    that shares its rank. ``head`` is its rank at span 1, and ``settled`` the span at which its rank became final.
    """
    ranked = _rank_by_first_symbol(symbols)
    levels = {}
    suffix_count = 0
    span = 1
    segment_window = Window.partitionBy(*DOC_KEY_COLUMNS, "stretch")
    is_unsettled = isnull("settled")
    while True:
        next_rank = coalesce(
            lead("rank", span).over(segment_window.orderBy("place")), lit(_END_RANK)
        )
        level = ranked.withColumns(
            {
                "later": when(is_unsettled, next_rank),
                "busy": F.max(is_unsettled).over(segment_window),
            }
        )
        metrics = count("later"), F.max(col("rank") + col("size"))
        levels[span], unsettled_count, end_rank = write_scratch_table_with_metrics(
            level, "suffixes", *metrics
        )
        suffix_count = max(suffix_count, end_rank or 0)
        if not unsettled_count:
            return levels, suffix_count
        ranked = _refine_ranks(levels[span].filter("busy"), 2 * span, unsettled_count)
        span = 2 * span


def _rank_by_first_symbol(symbols: DataFrame) -> DataFrame:
    """Rank the suffixes that start with a repeated symbol; ``stretch`` identifies each contiguous segment of them."""
    symbols, symbol_count = write_scratch_table_with_metrics(
        symbols, "symbols", count("*")
    )
    by_symbol = Series([], "symbol", substring("symbol", 1, 2))
    groups = by_symbol.points(
        symbols, *_build_group_aggregates(), count=symbol_count
    ).filter("size > 1")
    ranks = by_symbol.running(groups, rank=(F.sum, col("size"))).withColumn(
        "rank", expr("rank - size")
    )
    return (
        Lookup.store(ranks, ["symbol"])
        .join(
            symbols,
            "inner",
            part_size=balanced_rows_per_task(symbols.sparkSession, symbol_count),
        )
        .drop("symbol")
        .distinct()
        .withColumn(
            "stretch",
            col("place")
            - row_number().over(Window.partitionBy(DOC_KEY_COLUMNS).orderBy("place")),
        )
        .withColumn(
            "left",
            F.max("place").over(Window.partitionBy(*DOC_KEY_COLUMNS, "stretch"))
            - col("place")
            + 1,
        )
        .withColumns({"head": col("rank"), "settled": lit(None).cast("int")})
    )


def _build_group_aggregates() -> list:
    return [count("*").alias("size"), F.min(struct(*_POSITION_COLUMNS)).alias("first")]


def _refine_ranks(level: DataFrame, span: int, unsettled_count: int) -> DataFrame:
    """Compute the ranks for ``span`` by splitting each group of unsettled suffixes on its ``later`` ranks."""
    unsettled = level.filter(isnull("settled"))
    by_next_rank = Series.over_numbers(["rank"], "later")
    groups = by_next_rank.points(
        unsettled,
        *_build_group_aggregates(),
        F.max("left").alias("longest"),
        count=unsettled_count,
    )
    ranks = by_next_rank.running(groups, reached=(F.sum, col("size"))).selectExpr(
        "rank",
        "later",
        "size",
        "first",
        "rank + reached - size AS refined",
        f"if(size = 1 OR longest <= {span}, {span}, NULL) AS settled",
    )
    refined = (
        Lookup.store(ranks, ["rank", "later"])
        .join(
            unsettled.drop("size", "first", "settled"),
            "inner",
            part_size=balanced_rows_per_task(level.sparkSession, unsettled_count),
        )
        .withColumn("rank", col("refined"))
    )
    return level.filter(isnotnull("settled")).union(refined.select(level.columns))


def _compute_lcp(suffixes: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each distinct suffix and its predecessor.

    Returns ``(rank, doc, version, place, common)``. The LCP of adjacent suffixes is less than the span
    at which either settled. It is computed one base-32 digit at a time: starting after the known
    prefix, it grows by one span for each consecutive rank that the two suffixes share.
    """
    predecessors = suffixes.selectExpr(
        "rank + size AS rank",
        "head",
        "settled AS bound",
        *(f"{name} AS other_{name}" for name in _POSITION_COLUMNS),
    )
    neighbours = suffixes.join(predecessors, ["rank", "head"], "left").selectExpr(
        "rank",
        *_POSITION_COLUMNS,
        *predecessors.columns[3:],
        "nvl2(bound, 1, 0) AS common",
        "nvl2(bound, least(bound, settled), 0) AS bound",
    )
    neighbours, max_bound = write_scratch_table_with_metrics(
        neighbours, "neighbours", F.max("bound")
    )

    pairs = neighbours.limit(0)
    for span in reversed(
        [span for span in sorted(levels)[::_DIGIT_BITS] if span < (max_bound or 0)]
    ):
        pairs = pairs.union(
            neighbours.filter(
                col("bound").between(max(span, 2) + 1, span << _DIGIT_BITS)
            )
        )
        pairs = _extend_lcp(pairs, levels[span], span)
    return pairs.union(neighbours.filter("bound <= 2")).select(
        "rank", *_POSITION_COLUMNS, "common"
    )


def _extend_lcp(pairs: DataFrame, level: DataFrame, span: int) -> DataFrame:
    """Add the next base-32 digit to each pair's LCP length (``common``), using the ranks for ``span``."""
    stride_window = Window.partitionBy(
        *DOC_KEY_COLUMNS, "stretch", col("place") % span
    ).orderBy("place")
    lookahead_ranks = level.select(
        *_POSITION_COLUMNS,
        collect_list("rank").over(stride_window.rowsBetween(0, 2**_DIGIT_BITS - 1)),
    )
    joined = pairs
    for prefix in ("", "other_"):
        join_keys = [*(prefix + name for name in DOC_KEY_COLUMNS), "next"]
        joined = joined.withColumn("next", expr(f"{prefix}place + common"))
        joined = joined.join(
            lookahead_ranks.toDF(*join_keys, f"{prefix}ranks"), join_keys, "left"
        )
    rank_matches_sql = "array_append(zip_with(ranks, other_ranks, (ours, theirs) -> ours <=> theirs), false)"
    extended_lcp = expr(
        f"common + {span} * int(nvl(array_position({rank_matches_sql}, false) - 1, 0))"
    )
    return joined.withColumn("common", extended_lcp).select(pairs.columns)


def _find_deepest_lcp_intervals(suffixes: DataFrame, suffix_count: int) -> DataFrame:
    """Find each suffix's deepest LCP interval that also contains an earlier suffix.

    Blocks of the suffix array are searched independently. The few suffixes whose interval crosses a
    block boundary are regrouped into fewer, wider blocks for the next iteration.
    """
    spark, match_dfs = suffixes.sparkSession, []
    num_blocks = max(
        1, math.ceil(4 * suffix_count / balanced_rows_per_task(spark, suffix_count))
    )
    schema = ", ".join(f"{name} bigint" for name in ("rank", *_MATCH_COLUMNS))
    while True:
        search_fn = _search_final_block if num_blocks == 1 else _search_block
        results = suffixes.groupBy(
            expr(f"rank div {suffix_count // num_blocks + 1}")
        ).applyInArrow(search_fn, schema)
        if num_blocks == 1:
            return reduce(DataFrame.union, match_dfs, results.select(_MATCH_COLUMNS))
        results, unresolved_count = write_scratch_table_with_metrics(
            results, "intervals", count("rank")
        )
        match_dfs.append(results.filter(isnull("rank")).select(_MATCH_COLUMNS))
        suffixes = results.filter(isnotnull("rank")).select(
            "rank", *_POSITION_COLUMNS, col("length").alias("common")
        )
        num_blocks = min(num_blocks // 2, unresolved_count // rows_per_task(spark) + 1)


def _search_block(block: pa.Table) -> pa.Table:
    return _resolve_block_matches(block, closing=[])


def _search_final_block(block: pa.Table) -> pa.Table:
    return _resolve_block_matches(block, closing=[(None, (), 0)])


def _resolve_block_matches(block: pa.Table, closing: list[tuple]) -> pa.Table:
    """Return a block's matches, with a null rank, and its unresolved suffixes, with their updated LCP as ``length``.

    If each of a suffix's neighbours starts earlier or shares no prefix with it, the suffix matches the one with
    the longer LCP and can be removed (Crochemore and Ilie, "Computing longest previous factor", 2008).
    """
    columns = block.sort_by("rank").to_pydict()
    suffixes = zip(
        columns["rank"],
        zip(*(columns[name] for name in _POSITION_COLUMNS)),
        columns["common"],
    )
    stack, rows = [], []
    for rank, position, lcp in [*suffixes, *closing]:
        while stack:
            _, top_position, top_lcp = stack[-1]
            is_left_resolved = (
                not top_lcp or len(stack) > 1 and stack[-2][1] < top_position
            )
            if not is_left_resolved or lcp and top_position < position:
                break
            stack.pop()
            if top_lcp or lcp:
                source_doc, _, source_offset = (
                    stack[-1][1] if top_lcp >= lcp else position
                )
                rows.append(
                    (None, *top_position, max(top_lcp, lcp), source_doc, source_offset)
                )
            lcp = min(top_lcp, lcp)
        stack.append((rank, position, lcp))
    rows += [
        (rank, *position, lcp, None, None)
        for rank, position, lcp in stack
        if rank is not None
    ]
    names = ["rank", *_MATCH_COLUMNS]
    return pa.table(
        [
            pa.array([row[index] for row in rows], pa.int64())
            for index in range(len(names))
        ],
        names,
    )

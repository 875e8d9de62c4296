"""Near-duplicate detection with 64-bit SimHash fingerprints and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance ``d``, their distances to
any third one differ by at most ``d``. Each fingerprint's distances to fixed pivots are precomputed, a
pair is pruned if they differ by more than ``d`` for any pivot, and the remaining candidates are verified.

A single table over all fingerprints would still compare a fixed fraction of all pairs. Fingerprints are
therefore bucketed into cells first, with one table per cell: a close pair agrees on at least one of ``d + 1``
disjoint sets of bits, and so shares a cell. Oversized cells are split again on the bits that vary within them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from laketrail.llm.documents import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    map_partition_batches,
    make_row_udf,
    encode_utf8,
)
from laketrail.operators.graphs import connected_components
from laketrail.operators.joins import Lookup
from laketrail.session import (
    balanced_rows_per_task,
    write_scratch_table,
    write_scratch_table_with_metrics,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash as a signed 64-bit integer, by strict bitwise majority of its shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    is treated as a single shingle. A null text, or one without words, has fingerprint 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    return make_row_udf(compute_fingerprint, "bigint")(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component; it is null only if no member has an id. Texts without
    words share fingerprint 0. Duplicate rows are all returned. Other columns are ignored, and empty
    input produces empty output.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    A row with a null id is kept only if all ids in its group are null. Exact duplicates are reduced to one row.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    is_first = (col("doc") == col("first.doc")) & (
        col("version") == col("first.version")
    )
    # Most rows are kept, so build the lookup from the duplicates only.
    duplicates = (
        members.groupBy(*DOC_KEY_COLUMNS, is_first.alias("is_first"))
        .count()
        .filter("NOT is_first OR count > 1")
    )
    duplicates = Lookup.store(duplicates.drop("count"), DOC_KEY_COLUMNS)
    flagged = duplicates.join(with_document_keys(docs).select(*DOC_KEY_COLUMNS, "row"))
    deduplicated = flagged.filter(isnull("is_first"))
    if not duplicates.rows.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_first").dropDuplicates(DOC_KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the key and id of its group's representative in ``first``."""
    fingerprints = with_document_keys(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints, row_count = write_scratch_table_with_metrics(
        fingerprints, "fingerprints", count("*")
    )
    part_size = balanced_rows_per_task(docs.sparkSession, row_count)

    edges = find_spanning_edges(fingerprints, max_distance)
    components = Lookup.store(
        connected_components(edges).toDF("fingerprint", "component"), ["fingerprint"]
    )
    members = components.join(fingerprints, part_size=part_size)
    members = write_scratch_table(
        members.withColumn("component", coalesce("component", "fingerprint")), "members"
    )

    row_key = struct(*DOC_KEY_COLUMNS, "doc_id")
    groups = members.groupBy("component").agg(
        F.min(row_key).alias("first"), count("*").alias("size")
    )
    representatives = Lookup.store(
        groups.filter("size > 1").drop("size"), ["component"]
    )
    return representatives.join(members, part_size=part_size).withColumn(
        "first", coalesce("first", row_key)
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    pivots: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Return ``fingerprint`` edges that form the same connected components as all pairs within ``max_distance``.

    A cell holds at most ``cell_size`` distinct fingerprints and produces fewer edges than that, no
    matter how many of its pairs are close.
    """
    if cell_size < 2**max_distance:
        raise ValueError(
            "A cell must hold 2 ** max_distance fingerprints, or it may be impossible to split"
        )
    pivot_values = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(pivots)], np.uint64
    )
    link_fn = partial(
        _link_within_cells, pivots=pivot_values, max_distance=max_distance
    )

    pending = fingerprints.select("fingerprint").distinct()
    pending = pending.selectExpr("fingerprint", "0L AS cell", "-1L AS varying")
    edge_dfs = []
    while True:
        bits = explode(_split_bitmask("varying", max_distance + 1)).alias("bits")
        cell_id = xxhash64("cell", "bits", col("fingerprint").bitwiseAND(col("bits")))
        bucketed = pending.select("fingerprint", "cell", bits).select(
            "fingerprint", cell_id.alias("cell")
        )
        bucketed, row_count = write_scratch_table_with_metrics(
            bucketed, "cells", count("*")
        )

        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        cell_stats = bucketed.groupBy("cell").agg(
            count("*").alias("size"), varying_bits
        )
        oversized_cells = Lookup.store(
            cell_stats.filter(col("size") > cell_size).drop("size"), ["cell"]
        )
        flagged = oversized_cells.join(
            bucketed, part_size=balanced_rows_per_task(bucketed.sparkSession, row_count)
        )
        cells = (
            flagged.filter(isnull("varying"))
            .groupBy("cell")
            .agg(collect_list("fingerprint").alias("all"))
        )
        edge_dfs.append(
            map_partition_batches(
                cells.filter(size("all") > 1).select("all"),
                link_fn,
                "one long, other long",
            )
        )
        if oversized_cells.rows.isEmpty():
            return reduce(DataFrame.union, edge_dfs).distinct()
        pending = flagged.filter(isnotnull("varying"))


def _split_bitmask(mask_column: str, num_masks: int) -> Column:
    """Distribute the set bits of a mask round-robin across ``num_masks`` masks."""
    bit_rank_sql = f"bit_count({mask_column} & ~shiftleft(-1L, bit))"
    merge_sql = f"(bits, bit) -> bits | if({bit_rank_sql} % {num_masks} = turn, {mask_column} & shiftleft(1L, bit), 0L)"
    submasks = expr(
        f"transform(sequence(0, {num_masks - 1}), turn -> aggregate(sequence(0, 63), 0L, {merge_sql}))"
    )
    all_ones_submasks = np.array(
        [sum(1 << bit for bit in range(i, 64, num_masks)) for i in range(num_masks)],
        np.uint64,
    )
    return when(
        col(mask_column) == -1, lit(all_ones_submasks.view(np.int64))
    ).otherwise(submasks)


def _link_within_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[list]:
    """Link each fingerprint to its component's root within its cell, vectorized over all cells in a batch."""
    for batch in batches:
        fingerprints = batch["all"].flatten().to_numpy().view(np.uint64)
        cell_ids = batch["all"].value_parent_indices().to_numpy().astype(np.int64)
        # Sort by cell and distance to the first pivot, so each row is compared only with those shortly after it.
        sort_keys = cell_ids * 256 + np.bitwise_count(fingerprints ^ pivots[0])
        order = np.argsort(sort_keys, kind="stable")
        fingerprints, sort_keys = fingerprints[order], sort_keys[order]
        scan_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        pivot_distances = [
            np.bitwise_count(fingerprints ^ pivot).view(np.int8) for pivot in pivots[1:]
        ]

        roots = np.arange(len(fingerprints))
        rows = np.arange(len(fingerprints))
        offset = 1
        while len(rows := rows[rows + offset < scan_ends[rows]]):
            candidates = rows[roots[rows] != roots[rows + offset]]
            for distances in pivot_distances:
                candidates = candidates[
                    np.abs(distances[candidates] - distances[offset:][candidates])
                    <= max_distance
                ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = _union_components(roots, matches, matches + offset)
            offset = offset + 1
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        signed = fingerprints.view(np.int64)
        yield [signed[non_roots], signed[roots[non_roots]]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``(left, right)`` pair of rows and return every row's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots

"""Exact substring deduplication using suffix arrays over content-defined shards.

Each window of text is assigned an *anchor*, a long substring chosen by content alone, so equal windows
have equal anchors. Consecutive windows with the same anchor form a *piece*, and pieces are sharded by
anchor, so no repeat spans two shards. Equal windows are adjacent in a shard's suffix array.

Only a small part of the data needs sorting. Pieces with a unique anchor are never extracted from their
documents. Identical pieces, identified by a 64-bit content hash plus the 64-bit anchor hash, are
deduplicated before the shuffle, so a million copies cost the same to sort as one. If an anchor has too
many distinct pieces for one task, they are split again using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from laketrail.llm.documents import (
    DOC_KEY_COLUMNS,
    sliding_uint64,
    with_document_keys,
    compute_offsets,
    map_partition_batches,
    make_row_udf,
    encode_utf8,
)
from laketrail.llm.induced_sorting import MAX_LCP, iter_sorted_suffixes
from laketrail.llm.spill import SpillableArray, allocate_zeros
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.session import (
    balanced_rows_per_task,
    rows_per_task,
    write_scratch_table_with_metrics,
    shuffle_partitions,
)

_PIECE_KEY_COLUMNS = ["anchor", "digest"]
_SPANS_SCHEMA = "doc bigint, version bigint, start int, size int"
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = 2**28,
    memory_bytes: int = 2**25,
) -> DataFrame:
    """Remove repeated substrings from each row's UTF-8 text and return ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs at another position, in
    any document. All occurrences are removed, including the first. ``spans`` holds the maximal removed
    ranges as ``(start, end)``. ``kept`` is binary, because a range may begin or end within a character.

    Each task sorts about ``shard_bytes`` and holds up to ``memory_bytes`` in memory for each of its
    few arrays and queues; the rest spills to disk.

    A null text is treated as empty, and a null id like any other id. Duplicate rows count as repeats
    of their text. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < window <= MAX_LCP:
        raise ValueError(f"The window must have 1 to {MAX_LCP} bytes")
    texts = with_document_keys(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", encode_utf8("text").alias("bytes")
    )
    spans = _merge_spans(_find_repeated_spans(texts, window, shard_bytes, memory_bytes))
    return (
        lookup_join(texts, spans, DOC_KEY_COLUMNS)
        .withColumn("spans", coalesce("spans", F.array()))
        .select(
            "doc_id",
            length("bytes").cast("bigint").alias("n_bytes"),
            "spans",
            _extract_bytes_outside_spans().alias("kept"),
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    """Return possibly overlapping ``(doc, version, start, size)`` spans that cover exactly the repeated windows."""
    spark, span_dfs = texts.sparkSession, []
    pending = texts.withColumn("start", lit(0))
    stride = (window - _get_ngram_size(window)) // 2 + 1
    while True:
        split_fn = partial(_cut, window=window, stride=stride)
        pieces = map_partition_batches(
            pending.select(*DOC_KEY_COLUMNS, "start", "bytes"),
            split_fn,
            f"{_SPANS_SCHEMA}, anchor long, digest long",
        )
        duplicates, candidates = _deduplicate_pieces(pieces)
        is_skewed = (col("kinds") > rows_per_task(spark)) & lit(stride > 1)
        candidates, total_bytes, skewed_count = write_scratch_table_with_metrics(
            candidates, "rivals", F.sum("size"), count_if(is_skewed)
        )
        shards = _with_piece_bytes(candidates.filter(~is_skewed), texts).repartition(
            max(shuffle_partitions(spark), (total_bytes or 0) // shard_bytes), "anchor"
        )
        span_dfs += [
            duplicates,
            map_partition_batches(
                shards,
                partial(_search, window=window, budget=memory_bytes),
                _SPANS_SCHEMA,
            ),
        ]
        if not skewed_count:
            return reduce(DataFrame.union, span_dfs)
        pending = _with_piece_bytes(candidates.filter(is_skewed), texts)
        stride = max(stride // 8, 1)


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate pieces, and the distinct candidate pieces that need suffix sorting.

    An anchor's pieces need sorting if at least one is unique and there is another piece to compare it with.
    """
    pieces, piece_count = write_scratch_table_with_metrics(pieces, "pieces", count("*"))
    shared_anchors = pieces.groupBy("anchor").count().filter("count > 1")
    pieces, piece_count = write_scratch_table_with_metrics(
        _shuffle_join(pieces, piece_count, shared_anchors, ["anchor"]),
        "shared-pieces",
        count("*"),
    )

    first_span = F.min(struct(*DOC_KEY_COLUMNS, "start", "size")).alias("first")
    distinct_pieces = (
        pieces.groupBy(_PIECE_KEY_COLUMNS)
        .agg(count("*").alias("copies"), first_span)
        .select(*_PIECE_KEY_COLUMNS, "copies", "first.*")
    )
    distinct_pieces, distinct_count = write_scratch_table_with_metrics(
        distinct_pieces, "kinds", count("*")
    )
    anchor_stats = distinct_pieces.groupBy("anchor").agg(
        count("*").alias("kinds"), F.min("copies").alias("fewest")
    )
    candidates = _shuffle_join(
        distinct_pieces,
        distinct_count,
        anchor_stats.filter("kinds > 1 AND fewest = 1"),
        ["anchor"],
        "inner",
    )
    duplicates = _shuffle_join(
        pieces, piece_count, distinct_pieces.filter("copies > 1"), _PIECE_KEY_COLUMNS
    )
    return duplicates.select(*DOC_KEY_COLUMNS, "start", "size"), candidates.drop(
        "digest", "copies", "fewest"
    )


def _shuffle_join(
    df: DataFrame,
    row_count: int,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left_semi",
) -> DataFrame:
    """Join ``df``, which has ``row_count`` rows, to a lookup that grows with it and is therefore never broadcast."""
    return Lookup(lookup, keys, is_small=False).join(
        df, how, part_size=balanced_rows_per_task(df.sparkSession, row_count)
    )


def _with_piece_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each piece's bytes from its document and return ``(doc, version, start, anchor, bytes)``."""

    def extract_slices(text: bytes, starts: list[int], sizes: list[int]) -> list[bytes]:
        return [text[start : start + size] for start, size in zip(starts, sizes)]

    pieces_by_doc = pieces.groupBy(DOC_KEY_COLUMNS).agg(
        collect_list(struct("start", "size", "anchor")).alias("all")
    )
    return (
        lookup_join(
            texts,
            pieces_by_doc.select(
                *DOC_KEY_COLUMNS, "all.start", "all.size", "all.anchor"
            ),
            DOC_KEY_COLUMNS,
            "inner",
        )
        .withColumn(
            "bytes",
            make_row_udf(extract_slices, "array<binary>")("bytes", "start", "size"),
        )
        .select(*DOC_KEY_COLUMNS, inline(arrays_zip("start", "anchor", "bytes")))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array per document."""
    end = col("start") + col("size")
    doc_window = Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start", "size")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max(end).alias("end")).alias("span")
        )
        .groupBy(DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _extract_bytes_outside_spans() -> Column:
    def remove_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
        return b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )

    return make_row_udf(remove_spans, "binary")("bytes", "spans.start", "spans.end")


def _get_ngram_size(window: int) -> int:
    return min(8, max(window // 2, 1))


def _cut(batches: Iterator[pa.RecordBatch], window: int, stride: int) -> Iterator[list]:
    """Split texts into pieces and yield their spans, anchor hashes and content hashes."""
    for batch in batches:
        texts = batch["bytes"].to_pylist()
        data = b"".join(texts)
        offsets = compute_offsets(texts)
        if len(data) < window:
            continue
        changes, anchors = _find_anchor_changes(data, window, stride)
        starts = np.union1d(changes, offsets[:-1])
        rows = np.searchsorted(offsets[:-1], starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)) + window - 1, offsets[rows + 1]
        )
        has_full_window = ends - starts >= window
        rows, starts, ends = (
            rows[has_full_window],
            starts[has_full_window],
            ends[has_full_window],
        )
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
        yield [
            *(batch[name].take(rows) for name in DOC_KEY_COLUMNS),
            starts - offsets[rows] + batch["start"].to_numpy()[rows],
            ends - starts,
            _hash_slices(data, anchors, anchors + window - stride + 1),
            _hash_slices(data, starts, ends),
        ]


def _find_anchor_changes(
    data: bytes, window: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the anchor position changes, and the new anchor positions.

    The anchor starts at the offset of the window's minimum-hash n-gram modulo ``stride``, a position that
    rarely changes between windows (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    ngrams = sliding_uint64(data)
    unused_bits = np.uint64(64 - 8 * _get_ngram_size(window))
    ngrams_per_window = window - _get_ngram_size(window) + 1
    num_windows = len(data) - window + 1
    positions = np.arange(_WINDOWS_PER_BATCH + ngrams_per_window, dtype=np.uint64)
    changes, anchor_starts, prev_anchor = [], [], -1
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, num_windows - batch_start)
        hashes = (
            ngrams[batch_start : batch_start + batch_size + ngrams_per_window - 1]
            << unused_bits
        ) * _HASH_MULTIPLIER
        minimizers = hashes >> 32 << 32 | positions[: len(hashes)]
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizer_positions = minimizers.astype(np.int32)
        anchors = (
            minimizer_positions
            - (minimizer_positions - positions[:batch_size].astype(np.int32))
            // stride
            * stride
        )
        change_indexes = np.flatnonzero(
            np.diff(anchors, prepend=np.int32(prev_anchor - batch_start))
        )
        changes.append(batch_start + change_indexes)
        anchor_starts.append(batch_start + anchors[change_indexes].astype(np.int64))
        prev_anchor = batch_start + int(anchors[-1])
    return np.concatenate(changes), np.concatenate(anchor_starts)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _search(
    batches: Iterator[pa.RecordBatch], window: int, budget: int
) -> Iterator[list]:
    """Yield the spans of a shard's pieces that are covered by windows occurring more than once in the shard."""
    text, size = SpillableArray(np.uint8, budget), 0
    piece_metadata = {
        name: SpillableArray(np.int64, budget)
        for name in (*DOC_KEY_COLUMNS, "start", "offset")
    }
    for batch in batches:
        pieces = [piece + _SEPARATOR for piece in batch["bytes"].to_pylist()]
        offsets = size + compute_offsets(pieces)
        text.append(np.frombuffer(b"".join(pieces), np.uint8))
        for name, array in piece_metadata.items():
            array.append(offsets[:-1] if name == "offset" else batch[name].to_numpy())
        size = int(offsets[-1])
    text.append(np.zeros(window, np.uint8))
    piece_metadata["offset"].append(np.array([size]))

    is_repeated = allocate_zeros(size, np.bool_, budget)
    prev_position = 0
    for positions, lcp in iter_sorted_suffixes(text.finish(), window, budget):
        matches = lcp == window
        is_repeated[positions[matches]] = is_repeated[
            np.append(prev_position, positions[:-1])[matches]
        ] = True
        prev_position = positions[-1]

    doc, version, start, offsets = (array.finish() for array in piece_metadata.values())
    for batch_start in range(0, size, _WINDOWS_PER_BATCH):
        hits = batch_start + np.flatnonzero(
            is_repeated[batch_start : batch_start + _WINDOWS_PER_BATCH]
        )
        hits = hits[hits + window < offsets[np.searchsorted(offsets, hits, "right")]]
        run_starts = hits[np.diff(hits, prepend=-2) > 1]
        run_ends = hits[np.diff(hits, append=size + 1) > 1]
        piece_idx = np.searchsorted(offsets, run_starts, "right") - 1
        yield [
            doc[piece_idx],
            version[piece_idx],
            start[piece_idx] + run_starts - offsets[piece_idx],
            run_ends - run_starts + window,
        ]

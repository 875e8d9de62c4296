"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

A sequence holds at most two pieces longer than a third of its capacity, so packing those is a matching
problem: the longest piece is paired with the longest one that still fits. Shorter pieces are then
placed using best-fit decreasing.

Pieces of equal length are interchangeable. The plan is therefore built from a length histogram, whose
size depends only on the capacity, and each piece is placed by its rank among pieces of the same length.
The result matches a single pass over the whole corpus, regardless of partitioning.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from laketrail.llm.documents import make_batch_udf, encode_utf8
from laketrail.llm.tokenizing import ID_TYPE, Encoder
from laketrail.operators.joins import Lookup
from laketrail.session import balanced_rows_per_task, write_scratch_table

CAPACITY = 1024

# A placement assigns the pieces of one length with ranks in ``[first_rank, end_rank)`` to consecutive
# sequences. Each sequence gets ``per_sequence`` contiguous pieces, starting at ``first_offset``.
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``capacity`` tokens are split, and only their first piece may be shorter
    than ``capacity``. ``start`` is the piece's token offset in the document, and ``ids`` holds
    little-endian unsigned 32-bit integers. Null text is treated as empty and yields only ``end_id``.
    Rows are split independently, regardless of id. Other columns are ignored, and empty input produces
    empty output.
    """
    encoder = Encoder(tokenizer_file)
    itemsize = ID_TYPE.itemsize
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def split_ids(ids: bytes) -> list[tuple]:
        ends = range(
            (len(ids) // itemsize - 1) % capacity + 1,
            len(ids) // itemsize + 1,
            capacity,
        )
        return [
            (start, end - start, ids[start * itemsize : end * itemsize])
            for start, end in zip([0, *ends], ends)
        ]

    tokenize_udf = make_batch_udf(
        lambda texts: [split_ids(ids + eos_bytes) for ids in encoder.encode(texts)],
        "array<struct<start: bigint, length: bigint, ids: binary>>",
    )
    return (
        docs.select("doc_id", tokenize_udf(encode_utf8("text")).alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "cut"))
        .select("doc_id", "piece", "cut.*")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and all others are preserved. Duplicate rows are placed separately, ids
    may be null, and empty input produces empty output. Raises ``ValueError`` if a length is null or
    outside ``[1, capacity]``.
    """
    spark = pieces.sparkSession
    rows = write_scratch_table(pieces, "pieces").select(
        struct("*").alias("row"), "doc_id", "piece", "length"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")

    rows_per_task = balanced_rows_per_task(spark, sum(histogram.values()))
    columns = (
        np.array(plan_packing(histogram, capacity), np.int64)
        .reshape(-1, len(_PLACEMENT_COLUMNS))
        .T
    )
    placements = Lookup.store(
        spark.createDataFrame(pa.table(list(columns), list(_PLACEMENT_COLUMNS))),
        ["length"],
    )
    relative_rank_sql = "(rank - first_rank)"
    return (
        placements.join(
            _rank_within_length(rows, histogram, rows_per_task),
            "inner",
            like=rows,
            part_size=rows_per_task,
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .select(
            col("row")
            .withField(
                "sequence_id",
                expr(f"first_sequence + {relative_rank_sql} div per_sequence"),
            )
            .withField(
                "offset",
                expr(f"first_offset + {relative_rank_sql} % per_sequence * length"),
            )
            .alias("row")
        )
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, doc_ids, offsets)`` rows, with each document's start offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    rows: DataFrame, histogram: Mapping[int, int], rows_per_task: int
) -> DataFrame:
    """Assign 0-based ranks within each length. Frequent lengths are salted across tasks to avoid skew."""
    salt_counts = (
        4 * histogram.get(length, 0) // rows_per_task + 1
        for length in range(max(histogram, default=0) + 1)
    )
    n_salts = get(
        expr(f"array({', '.join(map(str, salt_counts))})"), col("length").cast("int")
    )
    rows = rows.withColumn("part", pmod(xxhash64("doc_id", "piece"), n_salts))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets = (
        rows.groupBy("length", "part")
        .count()
        .withColumn("count", running_count - col("count"))
    )
    salted_window = Window.partitionBy("length", "part").orderBy(
        "doc_id", "piece", xxhash64(to_json("row"))
    )
    rank = col("count") + row_number().over(salted_window) - 1
    return rows.join(rank_offsets, ["length", "part"]).select(
        "row", "length", rank.alias("rank")
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Compute placements from a histogram of piece lengths."""
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        plan.match(
            length,
            [
                candidate
                for candidate in large_lengths
                if candidate <= min(length, capacity - length)
            ],
        )
    for length in lengths[len(large_lengths) :]:
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Bin-packing state. Identically filled sequences are tracked together as ranges of sequence ids."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[tuple[int, ...]] = []
        self._left = Counter(histogram)
        self._capacity = capacity
        self._opened = 0
        self._by_gap: dict[int, list[range]] = defaultdict(list)

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        """Open a sequence for each piece of ``length``, pairing it with the first available candidate, if any."""
        for candidate in candidate_lengths:
            remaining = self._left[length]
            if n_pairs := (
                remaining // 2
                if candidate == length
                else min(remaining, self._left[candidate])
            ):
                self._open(n_pairs, length, candidate)
        if self._left[length]:
            self._open(self._left[length], length)

    def best_fit(self, length: int) -> None:
        """Place each piece of ``length`` in the smallest gap that fits. That gap stays the best while more fit."""
        while remaining := self._left[length]:
            gap = next(
                (gap for gap in range(length, self._capacity + 1) if self._by_gap[gap]),
                None,
            )
            if gap is None:
                self._open(math.ceil(remaining / (self._capacity // length)))
                continue
            sequence_ids = self._by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            used_ids = sequence_ids[: remaining // per_sequence]
            unused_ids = sequence_ids[remaining // per_sequence :]
            self._place(length, used_ids, per_sequence, self._capacity - gap)
            self._by_gap[gap - per_sequence * length].append(used_ids)
            if unused_ids:
                self._by_gap[gap].append(unused_ids)

    def _open(self, count: int, *lengths: int) -> None:
        sequence_ids, self._opened = (
            range(self._opened, self._opened + count),
            self._opened + count,
        )
        for index, length in enumerate(lengths):
            self._place(length, sequence_ids, 1, sum(lengths[:index]))
        self._by_gap[self._capacity - sum(lengths)].append(sequence_ids)

    def _place(
        self, length: int, sequence_ids: range, per_sequence: int, offset: int
    ) -> None:
        end_rank = self._left[length]
        self._left[length] -= len(sequence_ids) * per_sequence
        self.placements.append(
            (
                length,
                self._left[length],
                end_rank,
                sequence_ids.start,
                per_sequence,
                offset,
            )
        )

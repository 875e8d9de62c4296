"""Benchmark contamination detection by multi-pattern search.

The benchmark is split into shards by size and sent to the executors. Each shard requires one scan
of the documents, and only the scan results are shuffled.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from laketrail.llm.documents import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    compute_offsets,
    make_batch_udf,
    encode_utf8,
)
from laketrail.llm.wu_manber import WuManber
from laketrail.operators.joins import lookup_join
from laketrail.session import write_scratch_table

WINDOW_WORDS = 13
MIN_PERCENT = 5
SHARD_BYTES = 2**22

# Word characters are ASCII letters, digits and all non-ASCII bytes.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_ITEM_OVERHEAD_BYTES = 16
_SCAN_RESULT_SCHEMA = (
    "struct<n_words: bigint, hit_words: array<int>, items: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_words, hit_words, items, contaminated)`` for each document.

    A window is an n-gram of ``window_words`` words from an ``(item_id, text)`` benchmark row; a shorter,
    non-empty item forms one window. Matching ignores ASCII case. ``hit_words`` holds the zero-based
    indices of the document's words covered by a matching window, and ``items`` holds the matching
    item IDs as sorted strings. A document is contaminated if it has matched words and they make up
    at least ``min_percent`` of its words. Each shard holds about ``shard_bytes`` of items.

    Null texts have no words. An item with a null ID produces matches but is not listed. Documents and
    items are deduplicated by ID and text, including null IDs. Other columns are ignored. Empty
    ``docs`` produces empty output, and an empty benchmark flags no documents.
    """
    return _compute_contamination(
        docs, benchmark, window_words, min_percent, shard_bytes
    ).drop(*DOC_KEY_COLUMNS)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    results = _compute_contamination(
        docs, benchmark, window_words, min_percent, shard_bytes
    )
    contaminated_keys = results.filter("contaminated").select(DOC_KEY_COLUMNS)
    return lookup_join(
        with_document_keys(docs), contaminated_keys, DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: int,
    shard_bytes: int,
) -> DataFrame:
    shard_results = []
    for items in _iter_benchmark_shards(benchmark, shard_bytes):
        matches = make_batch_udf(
            _BenchmarkScanner(items, window_words).scan, _SCAN_RESULT_SCHEMA
        )(encode_utf8("text"))
        shard_result = (
            with_document_keys(docs)
            .select(*DOC_KEY_COLUMNS, "doc_id", matches.alias("found"))
            .select(*DOC_KEY_COLUMNS, "doc_id", "found.*")
        )
        # Materialise immediately so that only one shard is in memory at a time.
        shard_results.append(write_scratch_table(shard_result, "contamination"))
    merged_arrays = [
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in ("hit_words", "items")
    ]
    hit_count = size("hit_words").cast("bigint")
    return (
        reduce(DataFrame.union, shard_results)
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", "n_words")
        .agg(*merged_arrays)
        .withColumn(
            "contaminated",
            (hit_count > 0) & (hit_count * 100 >= col("n_words") * min_percent),
        )
    )


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    num_shards = total_bytes // shard_bytes + 1
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        yield [(item_id, bytes(text)) for item_id, text in shard_items.collect()]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_and_pad_words(words: list[bytes]) -> bytes:
    """Join the words with single spaces and pad both ends, so that only whole words can match."""
    return b" ".join([b"", *words, b""])


class _BenchmarkScanner:
    """Scans texts against one benchmark shard. The search tables are built lazily in each task."""

    def __init__(
        self, items: list[tuple[str | None, bytes]], window_words: int
    ) -> None:
        self._items = items
        self._window_words = window_words
        self._owners: dict[bytes, list] = defaultdict(list)
        self._search: WuManber | None = None

    def scan(self, texts: list[bytes]) -> list[tuple]:
        """Return the word count, matched word indices and matched item IDs for each text."""
        self._search = self._search or self._build()
        # Matches cannot span texts: each boundary has two consecutive spaces, which no pattern contains.
        texts = [_join_and_pad_words(_words(text)) for text in texts]
        offsets = compute_offsets(texts).tolist()
        matches = defaultdict(list)
        for start, pattern in self._search.find(b"".join(texts)):
            row = bisect_right(offsets, start) - 1
            matches[row].append((start - offsets[row], pattern))
        return [
            (text.count(b" ") - 1, *self._hits(text, matches[row]))
            for row, text in enumerate(texts)
        ]

    def _build(self) -> WuManber:
        for item_id, text in self._items:
            words = _words(text)
            for start in range(max(len(words) - self._window_words, 0) + bool(words)):
                self._owners[
                    _join_and_pad_words(words[start : start + self._window_words])
                ].append(item_id)
        return WuManber(self._owners)

    def _hits(
        self, text: bytes, matches: list[tuple[int, bytes]]
    ) -> tuple[list[int], list[str]]:
        hit_words = set()
        word_index = 0
        previous_start = 0
        for start, pattern in sorted(matches):
            word_index = word_index + text.count(b" ", previous_start, start)
            previous_start = start
            hit_words.update(range(word_index, word_index + pattern.count(b" ") - 1))
        item_ids = {
            item_id
            for pattern in {pattern for _, pattern in matches}
            for item_id in self._owners[pattern]
        }
        return sorted(hit_words), sorted(item_ids - {None})

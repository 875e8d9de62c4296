"""Multi-pattern byte string matching (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).

A cursor marks a possible match end. The preceding block of bytes is looked up in a shift table, which
gives how far the cursor can advance without skipping a match. When the shift is zero, the block's
hash selects a bucket of patterns to compare with the text.

The text is split into lanes with one cursor each, and all cursors advance in one vectorized step.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from laketrail.llm.documents import sliding_uint64

# Shifts are bounded by the shortest pattern's length, so short patterns get separate tables.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_SUFFIX_BYTES = 64
_TABLE_BITS = 22
_LANE_BYTES = 1024
_COMPARISONS_PER_BATCH = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """A matcher for a set of distinct, non-empty patterns."""

    def __init__(self, patterns: Iterable[bytes]) -> None:
        length_groups = defaultdict(list)
        for pattern in patterns:
            length_groups[bisect_right(_LENGTH_CLASSES, len(pattern))].append(pattern)
        self._tables = [_PatternTables(group) for group in length_groups.values()]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` for every match, including overlapping ones, in no particular order."""
        windows = sliding_uint64(text)
        for tables in self._tables:
            for start, pattern in tables.candidates(windows):
                if text.startswith(pattern, start):
                    yield start, pattern


class _PatternTables:
    """Shift table and hash buckets for patterns of similar length, built from their suffixes."""

    def __init__(self, patterns: list[bytes]) -> None:
        self._tail = min(_MAX_SUFFIX_BYTES, *map(len, patterns))
        self._block = min(8, self._tail, max(self._tail // 2, 3))
        num_blocks = self._tail - self._block + 1
        suffix_windows = sliding_uint64(
            b"".join(pattern[-self._tail :] for pattern in patterns)
        )

        self._shifts = np.full(2**_TABLE_BITS, num_blocks, np.uint8)
        for offset in range(num_blocks):
            hashes = self._hash(suffix_windows[offset :: self._tail])
            self._shifts[hashes] = num_blocks - 1 - offset

        order = np.argsort(hashes)
        self._buckets = hashes[order]
        self._patterns = [patterns[index] for index in order]
        self._lengths = np.array([len(pattern) for pattern in self._patterns])
        self._heads = self._hash(suffix_windows[:: self._tail])[order]

    def candidates(self, windows: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, pattern)`` where the first and last block hashes of a pattern's suffix match the text."""
        ends = self._stops(windows)
        last_hashes = self._hash(windows[ends - self._block])
        first_hashes = self._hash(windows[ends - self._tail])
        bucket_starts = np.searchsorted(self._buckets, last_hashes)
        bucket_sizes = (
            np.searchsorted(self._buckets, last_hashes, "right") - bucket_starts
        )
        offsets = np.cumsum(bucket_sizes) - bucket_sizes
        batch_bounds = np.flatnonzero(np.diff(offsets // _COMPARISONS_PER_BATCH)) + 1
        for batch in np.split(np.arange(len(ends)), batch_bounds):
            end_ids = np.repeat(batch, bucket_sizes[batch])
            pattern_ids = (
                bucket_starts[end_ids]
                + np.arange(len(end_ids))
                - (offsets[end_ids] - offsets[end_ids[:1]])
            )
            starts = ends[end_ids] - self._lengths[pattern_ids]
            is_match = (self._heads[pattern_ids] == first_hashes[end_ids]) & (
                starts >= 0
            )
            yield from zip(
                starts[is_match].tolist(),
                map(self._patterns.__getitem__, pattern_ids[is_match].tolist()),
            )

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the candidate match ends: cursor positions with a shift of zero."""
        cursors = np.arange(self._tail, len(windows) + 1, _LANE_BYTES)
        limits = np.minimum(cursors + _LANE_BYTES, len(windows) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(windows[cursors - self._block])]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        block = windows & np.uint64(2 ** (8 * self._block) - 1)
        return (block * _HASH_MULTIPLIER >> np.uint64(64 - _TABLE_BITS)).view(np.int64)

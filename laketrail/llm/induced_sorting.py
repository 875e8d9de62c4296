"""Block-wise suffix array construction by induced sorting (SA-IS) for texts larger than memory.

An LMS (leftmost S-type) suffix is smaller than both its neighbours in the text. Once the LMS suffixes
are sorted, an ascending and a descending pass sort all suffixes: each suffix popped from a priority
queue pushes the suffix that starts one symbol earlier. The LMS suffixes are sorted by ranking the LMS
substrings between them, using the same two passes, and recursively sorting the reduced text of ranks
(Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", 2009;
Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory", 2013).

Each suffix is packed into a 64-bit record holding its position and the length of its longest common
prefix (LCP) with the previous suffix in sort order. Queues and arrays spill to disk when they exceed
the memory budget. Apart from those, no step holds more than one block of records.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from laketrail.llm.spill import BucketQueue, SpillableArray, allocate_zeros

LCP_BITS = 16
MAX_LCP = 2**LCP_BITS - 2

_LCP_MASK = 2**LCP_BITS - 1
_BUDGET_BYTES_PER_RECORD = 512


def iter_sorted_suffixes(
    padded_text: np.ndarray, cap: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte string in descending order, as blocks of ``(positions, lcp)``.

    ``lcp`` is the number of leading bytes, up to ``cap``, that a suffix shares with the previous one.
    ``padded_text`` is the text followed by ``cap`` padding bytes. Each array and queue may keep
    ``budget`` bytes in memory.
    """
    if len(padded_text) > cap:
        for records in _RecursionLevel(
            padded_text, np.arange(257), budget, cap
        ).descending():
            yield records >> LCP_BITS, records & _LCP_MASK


class _RecursionLevel:
    """One level of the SA-IS recursion. LCP values are computed only if ``cap`` is nonzero.

    ``bounds`` partitions the alphabet into buckets, which serve as queue priorities. A bucket holds
    either a single symbol or several symbols whose total frequency is below the block size.
    """

    def __init__(
        self, padded_text: np.ndarray, bounds: np.ndarray, budget: int, cap: int = 0
    ) -> None:
        self.padded = padded_text
        self.text = padded_text[: len(padded_text) - cap]
        self.bounds = bounds
        self.budget = budget
        self.cap = cap
        self.block = max(budget // _BUDGET_BYTES_PER_RECORD, 16)

    def descending(self) -> Iterator[np.ndarray]:
        """Iterate over all suffix records in descending order, one block at a time."""
        return self._induce(self._sorted_valleys(), self.cap)

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP length of each pair of suffixes by direct comparison."""
        windows = sliding_window_view(self.padded, self.cap)
        mismatches = windows[left] != windows[right]
        first_mismatch = mismatches.argmax(axis=1)
        lengths = np.where(
            mismatches[np.arange(len(first_mismatch)), first_mismatch],
            first_mismatch,
            self.cap,
        )
        return np.minimum(lengths, len(self.text) - np.maximum(left, right))

    def _induce(self, lms_records: np.ndarray, cap: int) -> Iterator[np.ndarray]:
        l_type_records = SpillableArray(np.int64, self.budget)
        for records in _InductionPass(self, cap, upwards=True).run(lms_records):
            l_type_records.append(records)
        return _InductionPass(self, cap, upwards=False).run(
            l_type_records.finish()[::-1]
        )

    def _valleys(self) -> np.ndarray:
        """Find the LMS positions, where the symbol value has just decreased and next changes by increasing."""
        lms_positions = SpillableArray(np.int64, self.budget)
        pending_change = np.empty(0, np.int64)
        for start in range(0, len(self.text), self.block):
            symbols = self.text[start : start + self.block + 1]
            changes = np.concatenate(
                [
                    pending_change,
                    start + 1 + np.flatnonzero(symbols[1:] != symbols[:-1]),
                ]
            )
            is_decrease = self.text[changes] < self.text[changes - 1]
            lms_positions.append(changes[:-1][is_decrease[:-1] & ~is_decrease[1:]])
            pending_change = changes[-1:]
        return lms_positions.finish()

    def _sorted_valleys(self) -> np.ndarray:
        """Return the LMS suffix records in ascending order."""
        lms_positions = self._valleys()
        order, reduced_level = self._name_stretches(lms_positions)
        if reduced_level is not None:
            indexes = SpillableArray(np.int64, self.budget)
            for records in reduced_level.descending():
                indexes.append(records >> LCP_BITS)
            order = indexes.finish()[::-1]
        seeds = SpillableArray(np.int64, self.budget)
        for start in range(0, len(order), self.block):
            positions = lms_positions[order[start : start + self.block]]
            prev_positions = np.append(lms_positions[order[start - 1]], positions[:-1])
            seeds.append(
                positions << LCP_BITS
                | (self.common(prev_positions, positions) if self.cap else 0)
            )
        return seeds.finish()

    def _name_stretches(
        self, lms_positions: np.ndarray
    ) -> tuple[np.ndarray, _RecursionLevel | None]:
        """Rank the LMS substrings. Return their sorted indexes and, if any tie, the next recursion level."""
        order = self._order_stretches(lms_positions)
        ranks = allocate_zeros(len(lms_positions), order.dtype.type, self.budget)
        last_rank = -1
        for start in range(0, len(order), self.block):
            indexes = order[start : start + self.block]
            is_new = self._differ(
                lms_positions, np.append(order[start - 1], indexes[:-1]), indexes
            )
            is_new[0] |= start == 0
            ranks[indexes] = last_rank + np.cumsum(is_new)
            last_rank += int(is_new.sum())
        if last_rank + 1 == len(lms_positions):
            return order, None
        sampled_ranks = ranks[order[:: min(self.block, max(len(order) // 16, 256))]]
        bounds = np.unique(
            np.concatenate([sampled_ranks, sampled_ranks + 1, [last_rank + 1]])
        )
        return order, _RecursionLevel(ranks, bounds, self.budget)

    def _order_stretches(self, lms_positions: np.ndarray) -> np.ndarray:
        index_type = np.int32 if len(lms_positions) < 2**31 - 1 else np.int64
        # LMS positions are never adjacent, so position // 2 is a unique key.
        index_lookup = allocate_zeros(len(self.text) // 2 + 1, index_type, self.budget)
        for start in range(0, len(lms_positions), self.block):
            positions = lms_positions[start : start + self.block]
            index_lookup[positions >> 1] = np.arange(start, start + len(positions))
        order = SpillableArray(index_type, self.budget)
        for records in (
            self._induce(self._by_bucket(lms_positions), cap=0)
            if len(lms_positions)
            else ()
        ):
            positions = records >> LCP_BITS
            indexes = index_lookup[positions >> 1]
            order.append(indexes[lms_positions[indexes] == positions])
        return order.finish()[::-1]

    def _by_bucket(self, positions: np.ndarray) -> np.ndarray:
        """Return the suffix records sorted by the bucket of their first symbol."""
        sorted_records = SpillableArray(np.int64, self.budget)
        with closing(BucketQueue(self.budget)) as queue:
            for start in range(0, len(positions), self.block):
                block = positions[start : start + self.block]
                buckets, order = _sort_into_buckets(self.text[block], self.bounds)
                queue.push(buckets, block[order] << LCP_BITS)
            for bucket in range(len(self.bounds) - 1):
                while len(records := queue.pop(bucket, self.block)):
                    sorted_records.append(records)
        return sorted_records.finish()

    def _differ(
        self, lms_positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of LMS substrings differs. The last substring is always unique."""
        last = len(lms_positions) - 1
        left_starts = lms_positions[left]
        right_starts = lms_positions[right]
        left_ends = lms_positions[np.minimum(left + 1, last)]
        right_ends = lms_positions[np.minimum(right + 1, last)]
        differs = left_ends - left_starts != right_ends - right_starts
        pairs = np.flatnonzero(~differs)
        left_pos = left_starts[pairs]
        right_pos = right_starts[pairs]
        left_ends = left_ends[pairs]
        while len(pairs):
            mismatch = self.text[left_pos] != self.text[right_pos]
            differs[pairs[mismatch]] = True
            tied = np.flatnonzero(~mismatch & (left_pos < left_ends))
            pairs = pairs[tied]
            left_pos = left_pos[tied] + 1
            right_pos = right_pos[tied] + 1
            left_ends = left_ends[tied]
        return differs


class _InductionPass:
    """One pass over the buckets that merges sorted seeds with the suffixes they induce.

    The descending pass is the ascending pass with the alphabet reversed. The ascending pass yields
    only the induced (L-type) suffixes. These seed the descending pass, which yields all suffixes.
    """

    def __init__(self, level: _RecursionLevel, cap: int, upwards: bool) -> None:
        self._level = level
        self._cap = cap
        self._upwards = upwards
        self._top = int(level.bounds[-1]) - 1
        self._bounds = level.bounds if upwards else self._top + 1 - level.bounds[::-1]
        self._queue = BucketQueue(level.budget)
        # Per-bucket upper bound on the LCP between the last suffix pushed and the next one.
        self._ceilings = np.zeros(len(self._bounds), np.uint16)

    def run(self, seeds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of records in this pass's sort order."""
        with closing(self._queue):
            if self._upwards:
                # The empty suffix sorts first and induces the suffix that starts at the last symbol.
                last_position = np.array([len(self._level.text) - 1])
                initial_bucket, _ = _sort_into_buckets(
                    self._keys(last_position), self._bounds
                )
                self._queue.push(initial_bucket, last_position << LCP_BITS)
                self._ceilings[initial_bucket] = 1
            start, bounds = 0, self._bounds.tolist()
            for bucket, (low, high) in enumerate(zip(bounds, bounds[1:])):
                end = bisect_left(
                    seeds,
                    high,
                    start,
                    key=lambda seed: int(self._keys(seed >> LCP_BITS)),
                )
                if high - low == 1:
                    yield from self._one_symbol(bucket, seeds[start:end])
                else:
                    yield self._several_symbols(
                        bucket, seeds[start:end] >> LCP_BITS, high
                    )
                start = end

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        symbols = self._level.text[positions]
        return symbols if self._upwards else self._top - symbols

    def _one_symbol(self, bucket: int, seeds: np.ndarray) -> Iterator[np.ndarray]:
        """Stream a single-symbol bucket of any size. It is already sorted: queued records, then seeds."""
        key = int(self._bounds[bucket])
        block_size = self._level.block
        last_position = None
        while len(records := self._queue.pop(bucket, block_size)):
            self._push_predecessors(records, key)
            last_position = records[-1:] >> LCP_BITS
            yield records
        for start in range(0, len(seeds), block_size):
            records = seeds[start : start + block_size].copy()
            if self._cap and not self._upwards:
                # In reverse order each seed holds its LCP with the next seed, so shift the LCPs by one.
                shifted = np.append(seeds[start - 1], records[:-1])
                records = records & ~_LCP_MASK | shifted & _LCP_MASK
            if self._cap and start == 0:
                records[0] &= ~_LCP_MASK
                if last_position is not None:
                    records[:1] |= self._level.common(
                        last_position, records[:1] >> LCP_BITS
                    )
            self._push_predecessors(records, key + 1)
            if not self._upwards:
                yield records

    def _several_symbols(self, bucket: int, seeds: np.ndarray, high: int) -> np.ndarray:
        """Sort a multi-symbol bucket that fits in one block, including suffixes induced within the bucket."""
        queued = self._queue.pop(bucket, len(self._level.text)) >> LCP_BITS
        frontiers = [np.concatenate([queued, seeds])]
        successors = []
        min_keys = self._keys(frontiers[0]) + (
            np.arange(len(frontiers[0])) >= len(queued)
        )
        n_suffixes = 0
        while len(frontier := frontiers[-1]):
            keys = self._keys(frontier - 1)
            in_bucket = np.flatnonzero(
                (keys >= min_keys) & (keys < high) & (frontier > 0)
            )
            frontiers.append(frontier[in_bucket] - 1)
            successors.append(n_suffixes + in_bucket)
            n_suffixes = n_suffixes + len(frontier)
            min_keys = keys[in_bucket]

        positions = np.concatenate(frontiers)
        induced = np.arange(len(frontiers[0]), n_suffixes)
        keys = self._keys(positions).astype(np.int64)
        priority = np.repeat([0, 2, 1], [len(queued), len(seeds), len(induced)])
        order = (
            np.sort(
                ((keys - self._bounds[bucket]) * 3 + priority) << 32
                | np.arange(n_suffixes)
            )
            & 0xFFFFFFFF
        )
        if len(induced):
            # Break ties on the first symbol by successor rank. Each iteration resolves one frontier.
            ranks = np.empty(n_suffixes, np.int64)
            ranks[order] = np.arange(n_suffixes)
            slots = np.sort(ranks[induced])
            successor_indexes = np.concatenate(successors)
            for _ in successors[1:]:
                order[slots] = induced[
                    np.argsort(keys[induced] * n_suffixes + ranks[successor_indexes])
                ]
                ranks[order[slots]] = slots
        records = positions[order] << LCP_BITS
        self._push_predecessors(records, high)
        return records[priority[order] < 2] if self._upwards else records

    def _push_predecessors(self, records: np.ndarray, min_key: int) -> None:
        """Enqueue the suffix starting one symbol before each record, if its key is at least ``min_key``."""
        predecessors = (records >> LCP_BITS) - 1
        keys = self._keys(predecessors)
        sources = np.flatnonzero((keys >= min_key) & (predecessors >= 0))
        buckets, order = _sort_into_buckets(keys[sources], self._bounds)
        sources = sources[order]
        induced = predecessors[sources] << LCP_BITS
        if self._cap:
            induced |= self._induced_common(records, sources, buckets)
        self._queue.push(buckets, induced)

    def _induced_common(
        self, records: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of adjacent suffixes in a bucket: 1 + the minimum LCP between their source records."""
        range_min = _RangeMinimumTable(
            np.minimum((records & _LCP_MASK) + 1, self._cap).astype(np.uint16)
        )
        first_indexes = np.flatnonzero(np.diff(buckets, prepend=-1))
        starts = np.roll(sources, 1) + 1
        starts[first_indexes] = 0
        lcp = range_min.between(starts, sources + 1)
        lcp[first_indexes] = np.minimum(
            lcp[first_indexes], self._ceilings[buckets[first_indexes]]
        )

        last_indexes = np.roll(first_indexes - 1, -1)
        np.minimum(self._ceilings, range_min.overall, out=self._ceilings)
        self._ceilings[buckets[last_indexes]] = range_min.between(
            sources[last_indexes] + 1, len(records) + 1
        )
        return lcp


class _RangeMinimumTable:
    """Sparse table for range minimum queries. A sentinel just past the end acts as infinity."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values) + 1
        self.overall = values.min()
        self._table = np.full((size.bit_length(), size), _LCP_MASK, np.uint16)
        self._table[0, :-1] = values
        for level, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            np.minimum(
                row[: -(1 << level)], row[1 << level :], out=next_row[: -(1 << level)]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        """Return the minimum of each ``[start, end)`` range. Ranges must not be empty."""
        levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
        table = self._table.ravel()
        row_offsets = levels * self._table.shape[1]
        return np.minimum(
            table[row_offsets + starts], table[row_offsets + ends - (1 << levels)]
        )


def _sort_into_buckets(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' bucket ids in ascending order and the stable permutation that sorts them."""
    buckets = (
        keys
        if len(bounds) == bounds[-1] + 1
        else np.searchsorted(bounds, keys, "right") - 1
    )
    buckets = buckets.astype(np.min_scalar_type(len(bounds) - 2), copy=False)
    order = np.argsort(buckets, kind="stable")
    return buckets[order], order

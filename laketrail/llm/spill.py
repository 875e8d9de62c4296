"""Arrays and a priority queue that spill to disk when they exceed a memory budget.

Like Spark's own spill files, these are scoped to one task attempt, live in the executor's spill directory
and hold nothing that a retry needs. They are anonymous, so they are cleaned up however the task ends.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque
from typing import BinaryIO

import numpy as np


def create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in this worker's Spark spill directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def allocate_zeros(size: int, dtype: type, budget: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped from a file if it exceeds ``budget`` bytes."""
    if size * np.dtype(dtype).itemsize <= budget:
        return np.zeros(size, dtype)
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillableArray:
    """An append-only array that spills to disk once it exceeds ``budget`` bytes."""

    def __init__(self, dtype: type, budget: int) -> None:
        self._dtype, self._budget = dtype, budget
        self._held = bytearray()
        self._file: BinaryIO | None = None

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._held += values.astype(self._dtype, copy=False).tobytes()
        if len(self._held) > self._budget:
            self._file = self._file or create_spill_file()
            self._file.write(self._held)
            self._held.clear()

    def finish(self) -> np.ndarray:
        """Return all appended values. This instance cannot be used afterwards."""
        buffer, self._held = self._held, None
        if self._file is None:
            return np.frombuffer(buffer, self._dtype)
        with self._file as file:
            file.write(buffer)
            file.flush()
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketQueue:
    """A priority queue of 64-bit records with small integer priorities, FIFO within each priority.

    Records are pushed and popped in batches. Whenever the in-memory buffers exceed ``budget`` bytes they
    are spilled to disk, one run per priority, so each record is written and read at most once.
    """

    def __init__(self, budget: int) -> None:
        self._budget, self._held_bytes = budget, 0
        self._held: dict[int, bytearray] = defaultdict(bytearray)
        self._runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Add records, which must be sorted by priority."""
        starts = np.flatnonzero(np.diff(priorities, prepend=-1)).tolist()
        for priority, start, end in zip(
            priorities[starts].tolist(), starts, [*starts[1:], len(records)]
        ):
            self._held[priority] += records[start:end].data
        self._held_bytes += records.nbytes
        if self._held_bytes > self._budget:
            self._spill()

    def pop(self, priority: int, count: int) -> np.ndarray:
        """Remove and return up to ``count`` of the oldest records with the given priority."""
        runs = self._runs[priority]
        buffer = self._held[priority]
        from_disk = bytearray()
        requested_bytes = 8 * count
        while runs and len(from_disk) < requested_bytes:
            start, end = runs.popleft()
            self._file.seek(start)
            from_disk += self._file.read(
                min(end - start, requested_bytes - len(from_disk))
            )
            if self._file.tell() < end:
                runs.appendleft((self._file.tell(), end))
        from_memory = buffer[: requested_bytes - len(from_disk)]
        del buffer[: len(from_memory)]
        self._held_bytes -= len(from_memory)
        if not runs and not buffer:
            del self._runs[priority], self._held[priority]
        return np.frombuffer(from_disk + from_memory, np.int64)

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        if self._file:
            self._file.close()

    def _spill(self) -> None:
        self._file = self._file or create_spill_file()
        for priority, records in self._held.items():
            start = self._file.seek(0, os.SEEK_END)
            self._runs[priority].append((start, start + self._file.write(records)))
        self._held.clear()
        self._held_bytes = 0

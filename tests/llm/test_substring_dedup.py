"""Tests for induced sorting and substring deduplication, compared with naive sorting and window counting."""

import hashlib
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest

from laketrail.llm.induced_sorting import iter_sorted_suffixes
from laketrail.llm.queries import repeated_passages
from laketrail.llm.spill import BucketQueue
from laketrail.llm.substring_dedup import remove_repeated_substrings
from tests.helpers import assert_rows, collect_rows
from tests.llm.brute_force import without_repeats
from tests.llm.corpora import random_text, sample_rows


def sorted_suffix_blocks(text, max_lcp, budget):
    return iter_sorted_suffixes(
        np.frombuffer(text + bytes(max_lcp), np.uint8), max_lcp, budget
    )


def assert_matches_brute_force(documents, rows, window, **options):
    expected = without_repeats([text for _, text in rows], window)
    actual = collect_rows(
        remove_repeated_substrings(documents(rows), window, **options),
        "doc_id",
        "spans",
        "kept",
    )
    assert sorted(
        repr((doc_id, list(map(tuple, spans)), bytes(deduped)))
        for doc_id, spans, deduped in actual
    ) == sorted(repr((doc_id, *result)) for (doc_id, _), result in zip(rows, expected))


@pytest.mark.parametrize("budget", [64, 2**24], ids=["on_disk", "in_memory"])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\xffq", bytes(range(256))], ids=len
)
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet, budget):
    rng = random.Random(len(alphabet))
    for size, max_lcp in [(0, 1), (1, 3), (2, 3), (30, 1), (200, 7), (900, 200)]:
        text = bytes(rng.choices(alphabet, k=size))
        text += text[: size // 4] * 3
        expected = sorted(
            range(len(text)), key=lambda start: text[start:], reverse=True
        )
        prefixes = [text[start : start + max_lcp] for start in expected]
        actual = [
            pair
            for block in sorted_suffix_blocks(text, max_lcp, budget)
            for pair in zip(*block)
        ]
        assert actual == list(
            zip(expected, map(len, map(commonprefix, zip([b"", *prefixes], prefixes))))
        )


def test_sort_peak_memory_is_under_half_the_suffix_array_size():
    text = random_text(random.Random(1), 60_000).encode()
    blocks = sorted_suffix_blocks(text, 20, budget=2**17)
    count = 0
    previous_prefix = b"\xff"
    tracemalloc.start()
    for positions, _ in blocks:
        assert previous_prefix >= text[positions[0] :][:200]
        count = count + len(positions)
        previous_prefix = text[positions[-1] :][:200]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 8 * len(text) / 2


def test_bucket_queue_preserves_order_across_spills():
    queue = BucketQueue(budget=40)
    for start in range(0, 40, 4):
        queue.push(np.array([0, 3, 3, 3]), np.arange(start, start + 4))
    assert [*queue.pop(0, 3), *queue.pop(0, 99)] == list(range(0, 40, 4))
    assert list(queue.pop(3, 99)) == [record for record in range(40) if record % 4]
    assert not len(queue.pop(3, 1))
    queue.close()


def test_handles_window_boundaries_and_edge_cases(documents):
    rng = random.Random(2)
    exact, short, split_text, repeated = (
        random_text(rng, 99)[:size] for size in (200, 199, 300, 250)
    )
    rows = [(1, f"<{exact}>"), (2, f"[{exact}]"), (3, f"<{short}>"), (4, f"[{short}]")]
    rows += [
        (5, split_text[:150]),
        (6, split_text[150:]),
        (7, split_text),
        (8, "z" * 200),
        (9, "y" * 201),
    ]
    rows += [
        (10, f"{repeated}|{repeated}"),
        (11, "ü" * 100 + "é"),
        (12, "x" + "ü" * 100 + "è"),
        (13, None),
        (14, ""),
    ]
    rows += [
        (None, random_text(rng, 80)),
        (None, exact),
        *[(15, random_text(rng, 80))] * 2,
        (15, "other"),
    ]
    rows += [(16, random_text(rng, 100_000) + exact)]
    assert_matches_brute_force(documents, rows, window=200)


def test_removes_passage_repeated_in_different_contexts(documents, any_size):
    rng = random.Random(3)
    passage = random_text(rng, 9)[:18]
    rows = [
        (i, f"{random_text(rng, 4)}{passage}{random_text(rng, 4)}") for i in range(60)
    ]
    rows += [(100 + i, "".join(rng.choices("ab", [9, 1], k=70))) for i in range(8)]
    assert_matches_brute_force(documents, rows, window=20, memory_bytes=2**12)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents([])).isEmpty()


def test_repeated_passages_on_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    doc_ids, texts = zip(*sample_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (spans, deduped) in zip(
            doc_ids, texts, without_repeats(texts, 200)
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows(repeated_passages(spark, data_dir), expected)

"""Tests for SimHash near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random

import pytest

from laketrail.llm.queries import near_duplicates
from laketrail.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.helpers import assert_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import random_text, sample_rows


def signed(value):
    return value - (value >> 63 << 64)


def flip_random_bits(rng, value, num_bits, among=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(among, num_bits))


@pytest.mark.parametrize("cell_size", [16, 2048])
def test_spanning_edges_preserve_connected_components(frame, cell_size):
    rng = random.Random(1)
    fingerprints = {0, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_random_bits(rng, value, rng.choice([3, 4, 4, 5]))
            for _ in range(6)
        }
    fingerprints |= {
        flip_random_bits(rng, value, rng.randint(1, 7), among=range(40, 64))
        for _ in range(300)
    }
    signed_values = sorted(map(signed, fingerprints))

    edges = collect_rows(
        find_spanning_edges(
            frame("fingerprint bigint", zip(signed_values * 2)), cell_size=cell_size
        )
    )
    expected = brute_force.simhash_groups(
        {value: value % 2**64 for value in signed_values}
    )
    assert brute_force.connected_components(signed_values, edges) == expected


def test_groups_edge_case_documents(documents, any_size):
    long_text = random_text(random.Random(2), 40_000)
    rows = [
        (5, None),
        (4, ""),
        (6, " \t\n"),
        (7, "One  TWO"),
        (8, "one\x0btwo"),
        (9, "É"),
        (10, "é"),
        (11, "a\xa0b"),
    ]
    rows += [
        (12, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (None, "alone"),
        *[(20, "twice")] * 12,
    ]
    groups = [4, 4, 4, 7, 7, 9, 10, 11, 3, 3, 3, None, *[20] * 12]
    expected = [
        (doc_id, signed(brute_force.simhash(text)), group)
        for (doc_id, text), group in zip(rows, groups)
    ]
    assert_rows(find_near_duplicate_groups(documents(rows)), expected)


def test_deduplication_keeps_one_row_per_group(documents):
    docs_df = documents(
        [
            (2, "a b"),
            (1, "A b"),
            (None, "a b"),
            (3, "c"),
            (3, "c"),
            (3, "d"),
            (None, "e"),
            (4, None),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A b"), (3, "c"), (3, "d"), (None, "e"), (4, None)],
    )


def test_near_duplicates_on_sample_documents(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    groups = brute_force.simhash_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(near_duplicates(spark, sample_dir), expected)

"""Tests for multi-pattern search and contamination detection against a brute-force reference."""

import hashlib
import random

import pytest

from laketrail.llm.decontamination import drop_contaminated, find_contamination
from laketrail.llm.queries import benchmark_contamination
from laketrail.llm.wu_manber import WuManber
from tests.helpers import assert_rows, collect_rows
from tests.llm.brute_force import contamination
from tests.llm.corpora import random_text, sample_rows, with_clashing_columns

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("alphabet", [b"ab", b"\0a", bytes(range(256))], ids=len)
@pytest.mark.parametrize("size", [0, 5, 5000])
def test_wu_manber_finds_all_occurrences(alphabet, size):
    rng = random.Random(size)
    text = bytes(rng.choices(alphabet, k=size))
    patterns = {
        text[i:][:length] or b"a"
        for length in (1, 2, 7, 9, 20, 33, 90)
        for i in range(0, 5000, 203)
    }
    patterns |= {text[-40:] + b"\0", text[-40:] or b"b", b"x" + text[:50]}
    expected = [
        (i, pattern)
        for pattern in patterns
        for i in range(size)
        if text.startswith(pattern, i)
    ]
    assert sorted(WuManber(patterns).find(text)) == sorted(expected)


@pytest.mark.parametrize("shard_bytes", [150, 2**22])
def test_contamination_edge_cases(documents, frame, shard_bytes):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(20)]
    ngram = " ".join(words[3:16])
    items = [
        (2, " ".join(words)),
        (10, ngram),
        (10, ngram),
        (3, "Größe_x"),
        (None, "orphan"),
        (4, "?!"),
        (5, None),
    ]
    rows = [
        (1, ngram.upper().replace(" ", ",\n")),
        (2, " ".join(words[:12])),
        (3, f"x{ngram}"),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, f"{random_text(rng, 247)} {ngram}"),
        (7, f"{random_text(rng, 248)} {ngram}"),
        (8, "GRÖSSE x größe X"),
    ]
    rows += [
        (9, " ".join(words[:7])),
        (10, " ".join(words[7:14])),
        (None, "an orphan"),
        (1, "same id"),
    ]
    rows += [(11, f"{' '.join(words)} {random_text(rng, 200_000)} {ngram}")]

    benchmark = with_clashing_columns(frame(BENCHMARK_SCHEMA, items))
    actual = collect_rows(
        find_contamination(
            documents(rows + rows[:1]), benchmark, shard_bytes=shard_bytes
        )
    )
    expected = [
        (row[0], *result)
        for row, result in zip(rows, contamination([text for _, text in rows], items))
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert {row[0] for row in actual if row[-1]} == {1, 6, 8, None}


def test_drops_only_contaminated_rows(documents, frame, any_size):
    docs = documents(
        [
            (1, "leaked"),
            (1, "clean"),
            (None, "leaked"),
            (None, None),
            *[(2, "fine")] * 2,
        ]
    )
    clean_docs = drop_contaminated(docs, frame(BENCHMARK_SCHEMA, [(1, "leaked")]))
    assert clean_docs.columns == docs.columns
    assert_rows(
        clean_docs.select("doc_id", "text"),
        [(1, "clean"), (None, None), (2, "fine"), (2, "fine")],
    )


def test_empty_benchmark(documents, frame):
    assert collect_rows(
        find_contamination(documents([(1, "a b")]), frame(BENCHMARK_SCHEMA, []))
    ) == [(1, 2, [], [], False)]


def test_sample_documents_match_brute_force(spark, sample_dir):
    ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    results = contamination(
        texts, sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (num_words, hits, items, contaminated) in zip(ids, results)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_contamination(spark, sample_dir), expected)

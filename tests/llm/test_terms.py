"""Tests for batched term counts, compared with counting each text individually."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from laketrail.llm.terms import TokenizedTexts

LEXICON = ["tea", "tea-", "teap-", "étéé-", "teapots-", "unused"]
WORDS = strategies.sampled_from(["a", "tea", "teas", "teapot", "teapotstand", "étééte"])
TEXTS = strategies.lists(strategies.lists(WORDS).map(" ".join), max_size=6)


def expected_term_counts(text):
    words = text.split()
    return Counter(
        words
        + [
            word[:size] + "-"
            for size in range(3, 8)
            for word in words
            if len(word) > size
        ]
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_densities_match_per_text_counts(texts):
    expected = {
        (row_index, term_index): count / (count + 1 + len(text.split()) / 100)
        for row_index, text in enumerate(texts)
        for term_index, term in enumerate(LEXICON)
        if (count := expected_term_counts(text)[term])
    }
    row_indices, term_indices, densities = TokenizedTexts(
        pa.array(texts, pa.string())
    ).densities(LEXICON)
    assert list(zip(row_indices, term_indices)) == list(expected)
    assert list(densities) == pytest.approx(list(expected.values()))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_document_frequencies_match_per_text_counts(texts):
    term_counts = [expected_term_counts(text) for text in texts]
    expected = [
        (
            term,
            sum(counts[term] > 0 for counts in term_counts),
            sum(counts[term] > 1 for counts in term_counts),
        )
        for term in set().union(*term_counts)
    ]
    groups = TokenizedTexts(pa.array(texts, pa.string())).spread()
    assert sorted(
        row
        for terms, *doc_freqs in groups
        for row in zip(terms.to_pylist(), *doc_freqs)
    ) == sorted(expected)


def test_frequent_term_threshold_scales_with_text_length():
    terms, _, frequent_doc_counts = next(
        TokenizedTexts(pa.array(["a " * 1000 + "tea tea"])).spread()
    )
    assert dict(zip(terms.to_pylist(), frequent_doc_counts)) == {"a": 1, "tea": 0}

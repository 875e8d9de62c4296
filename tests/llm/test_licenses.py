"""Tests for patience alignment and license detection. Notices are embedded in synthetic text."""

import random
from itertools import combinations

from hypothesis import given, settings, strategies

from laketrail.llm.license_templates import TEMPLATES
from laketrail.llm.licenses import scan_licenses
from laketrail.llm.patience import align, longest_increasing_subsequence
from laketrail.llm.queries import document_licenses
from tests.helpers import collect_rows
from tests.llm.corpora import random_text, sample_rows

WORDS = strategies.lists(strategies.sampled_from("abcdef"), max_size=14)
MIT = TEMPLATES[0][1]


@given(strategies.permutations(range(8)))
@settings(deadline=None, database=None)
def test_finds_longest_increasing_subsequence(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert all(
        list(candidate) != sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(WORDS, WORDS)
@settings(deadline=None, database=None)
def test_alignment_is_monotonic_with_no_matches_in_gaps(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    for (a, b), (c, d) in zip([(-1, -1), *pairs], [*pairs, (len(text), len(template))]):
        assert a < c and b < d and not set(text[a + 1 : c]) & set(template[b + 1 : d])


def test_alignment_anchors_on_unique_words():
    text = "the the cat of the x dog of".split()
    assert align(text, "the cat the dog".split()) == [(1, 0), (2, 1), (4, 2), (6, 3)]


def test_identifies_each_license_template_at_any_offset(documents):
    rng = random.Random(1)
    cases = [(name, text, copies) for name, text in TEMPLATES for copies in (1, 2, 3)]
    texts = [
        f"İ {random_text(rng, rng.randrange(99))} {f'{text.upper()} ' * copies} the of"
        for _, text, copies in cases
    ]
    for row in scan_licenses(documents(enumerate(texts))).collect():
        name, text, copies = cases[row.doc_id]
        actual = [
            (m.license, m.coverage, texts[row.doc_id][m.start : m.end])
            for m in row.matches
        ]
        assert actual == [(name, 1.0, text.upper().rstrip("."))] * copies


def test_handles_edited_notices_scattered_words_and_edge_case_rows(documents):
    rng = random.Random(2)
    edited = MIT.replace("free of charge", "for nothing").replace("\n", "\n * note: ")
    scattered = " ".join(f"{word} {random_text(rng, 3)}" for word in MIT.split())
    rows = [
        (1, edited),
        (2, scattered),
        (3, MIT[:200]),
        (4, " ".join(MIT.split()[::-1])),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, f"{random_text(rng, 200_000)} {MIT}"),
        *[(None, "All rights reserved")] * 2,
    ]
    actual = collect_rows(
        scan_licenses(documents(rows)).orderBy("doc_id"), "license", "coverage"
    )
    assert actual[:2] == [("LicenseRef-All-Rights-Reserved", 1.0)] * 2
    assert actual[2][0] == "MIT" and 0.9 < actual[2][1] < 1
    assert actual[3:] == [(None, 0.0)] * 5 + [("MIT", 1.0)]


def test_empty_input(documents):
    assert scan_licenses(documents([])).isEmpty()


def test_detects_licenses_in_sample_documents(spark, sample_dir):
    notices = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        doc_id: {name for notice, name in notices.items() if notice in text}
        for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    actual = collect_rows(
        document_licenses(spark, sample_dir), "doc_id", "matches.license"
    )
    assert {doc_id: set(names) for doc_id, names in actual} == expected

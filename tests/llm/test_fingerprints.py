"""Tests for consistent weighted sampling against the exact generalised Jaccard similarity."""

import math
import random
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, nvl, sort_array

from laketrail.llm.fingerprints import (
    SAMPLES,
    fingerprint_terms,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.helpers import physical_plan, collect_rows
from tests.llm.corpora import random_text

TRIALS = 300
WEIGHTS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1, 0], [2, 0]),
    ([2, 1], [3, 1]),
    ([40, 1, 3], [7, 1, 9]),
    ([0.2, 0.9, 5], [0.6, 1, 0.01]),
    ([3, 2], [3, 2]),
    ([5, 0], [0, 5]),
]


def test_collision_rate_matches_generalised_jaccard(frame):
    rows = [
        (case, trial, side, f"{case} {trial} {term}", float(weight))
        for case, weight_pair in enumerate(WEIGHTS)
        for trial in range(TRIALS)
        for side, weights in enumerate(weight_pair)
        for term, weight in enumerate(weights)
    ]
    terms = frame("kind int, trial int, side int, term string, weight double", rows)
    pairs = fingerprint_terms(terms, ["kind", "trial", "side"]).groupBy("kind", "trial")
    estimates = collect_rows(
        pairs.agg(fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")))
    )
    for case, weight_pair in enumerate(WEIGHTS):
        jaccard = sum(map(min, *weight_pair)) / sum(map(max, *weight_pair))
        standard_error = math.sqrt(jaccard * (1 - jaccard) / (TRIALS * SAMPLES))
        assert (
            abs(mean(rate for kind, _, rate in estimates if kind == case) - jaccard)
            <= 4 * standard_error
        )


def test_pairwise_similarity_estimates_have_low_rmse(frame):
    rows = [
        (pair, side, f"shared{pair} shared{pair} {side}{pair}")
        for pair in range(1000)
        for side in "ab"
    ]
    pairs = fingerprint_texts(
        frame("pair int, side string, text string", rows), ["pair", "side"]
    ).groupBy("pair")
    estimates = collect_rows(
        pairs.agg(fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")))
    )
    assert math.sqrt(mean((rate - 0.5) ** 2 for _, rate in estimates)) < 0.07


def test_text_fingerprints_are_weighted_by_term_frequency(documents, frame):
    rng = random.Random(1)
    texts = [
        "a",
        " A\ta\nb ",
        "é É z",
        random_text(rng, 300),
        random_text(rng, 100_000),
    ]
    counts = [
        (doc_id, *count)
        for doc_id, text in enumerate(texts)
        for count in Counter(text.lower().split()).items()
    ]
    expected = fingerprint_terms(
        frame("doc_id bigint, term string, weight int", counts), ["doc_id"]
    )
    assert sorted(
        collect_rows(fingerprint_texts(documents(enumerate(texts))))
    ) == sorted(collect_rows(expected))


def test_handles_edge_case_rows_without_udfs_or_joins(documents):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (5, "b"),
        (5, "c"),
    ]
    result = fingerprint_texts(documents(rows))
    groups = collect_rows(
        result.groupBy("fingerprint").agg(
            sort_array(collect_list(nvl("doc_id", lit(0))))
        )
    )
    assert sorted(ids for _, ids in groups) == [[0, 4], [1, 2, 3], [5], [5]]
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "Join")
        if operator in physical_plan(result)
    ]


def test_empty_input(documents):
    assert fingerprint_texts(documents([])).isEmpty()

"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from laketrail.llm.deobfuscation import ALPHABET_SIZE, Deobfuscator
from laketrail.llm.queries import train_toxicity_model, toxicity_scores
from laketrail.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import sample_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
BENIGN_WORDS = "you are a good kind person and we will see the little book about it in all our schools".split()
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup1d!": "stupid!",
    "you are a l o s e r": "you are a loser",
    "i.d.i.o.t.": "idiot.",
    "STUUUUPIIID": "stupid",
    "fooooool": "fool",
    "f00l": "fool",
    "id*ot": "idiot",
    "iddiot": "idiot",
    "1 0 $ 3 r": "loser",
    "ｉｄｉｏｔ": "idiot",
    "stu pid": "stupid",
    "id iot": "idiot",
    "you are a lo  s\ter": "you are a loser",
    "$tu\np1d!": "stupid!",
    "i  d  i  o  t": "idiot",
    "f\to\to\tl": "fool",
    "l\no\r\ns\ne\nr": "loser",
    "(i d i o t)": "(idiot)",
    '"f o o l"': '"fool"',
}
TEXT_FRAGMENTS = [*OBFUSCATIONS, *"ol é😀＿.,?)'!-*10\n\x1c\x85\u2028", " a b "]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    word_lists = [
        rng.choices(BENIGN_WORDS, k=12) + [rng.choice(INSULTS)] * (doc_id % 4 == 0)
        for doc_id in range(600)
    ]
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)]


@pytest.fixture(scope="module")
def model(documents, frame, corpus):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in corpus] + [
        (None, 1),
        (1, None),
        (0, 1),
        (9999, 1),
    ]
    return ToxicityModel.train(
        documents([*corpus, (None, "idiot"), (700, None)]), frame(LABELS_SCHEMA, labels)
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.allclose(
        np.exp(-model.character_costs).reshape(-1, ALPHABET_SIZE).sum(axis=1),
        1,
        atol=1e-4,
    )


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_restores_obfuscated_text(model, disguise):
    assert (
        Deobfuscator(model.character_costs).restore(disguise) == OBFUSCATIONS[disguise]
    )


@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_batch_deobfuscation_matches_per_text_results(model, texts):
    deobfuscator = Deobfuscator(model.character_costs)
    expected = [
        " ".join(re.findall(r"[^\W\d_]+", deobfuscator.restore(text))) for text in texts
    ]
    assert (
        deobfuscator.plain_words([text.encode() for text in texts]).to_pylist()
        == expected
    )


def test_plain_text_is_only_lowercased(model, documents):
    text = "we will see 100 good schools, (all little) in 2024! a kind-person."
    assert collect_rows(
        documents([(1, text.upper()), (2, None)]).select(model.restore("text"))
    ) == [(text,), ("",)]


def test_drops_obfuscated_insults_and_keeps_clean_rows(model, documents):
    long_text = " ".join(BENIGN_WORDS * 20_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "a good book"),
        (3, "5 + 7 !!!"),
        (3, "5 + 7 !!!"),
        (4, long_text),
    ]
    clean_rows += [(5, "a1" * 50_000)]
    docs_df = documents(
        [
            *clean_rows,
            (6, f"{long_text} 1d10t"),
            *((7, f"see {insult}") for insult in OBFUSCATIONS),
        ]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_training_excludes_held_out_labels(documents, frame, corpus):
    labels = [
        (doc_id, int(doc_id % 4 == 0 and zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, _ in corpus
    ]
    trained_model = train_toxicity_model(
        documents(corpus), frame(LABELS_SCHEMA, labels)
    )
    assert collect_rows(
        documents([(1, "idiot")]).select(trained_model.score("text"))
    ) == [(0.0,)]


def test_held_out_precision_and_recall_on_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = dict(sample_rows(data_dir, "labels", "doc_id", "toxic"))
    scores = toxicity_scores(spark, data_dir).collect()
    assert len(scores) == len(sample_rows(data_dir, "documents", "doc_id"))
    for row in scores:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= THRESHOLD)
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.98 * (true_positives + outcomes.count((0, 1)))
    # The sample labels are noisy: about 1 in 14 documents labeled toxic contains no insult.
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))

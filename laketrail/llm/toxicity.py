"""Toxicity scoring for deobfuscated text.

Two logistic regressions use the deobfuscated text's words and stems as features. One uses term
density, which separates sustained abuse from incidental use of an ambiguous word. The other uses term
presence, so explicit insults are not diluted by a long non-toxic text. The score is the higher of the two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    log,
    struct,
    when,
    xxhash64,
)

from laketrail.llm.deobfuscation import Deobfuscator, train_character_model
from laketrail.llm.documents import (
    make_batch_udf,
    map_partition_batches,
    make_row_udf,
    encode_utf8,
)
from laketrail.llm.logistic import fit_logistic, sigmoid
from laketrail.llm.terms import TokenizedTexts
from laketrail.session import write_scratch_table_with_metrics

THRESHOLD = 0.7
MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# A candidate term must be associated with toxic texts by a G-test (p < 0.001) and exceed this odds ratio.
_MIN_G, _MIN_ODDS_RATIO = 10.83, 4
# Density features are about a third the size of presence features, so their weights need a tenth of the penalty.
_DENSITY_PENALTY, _PRESENCE_PENALTY = 0.01, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a lexicon, and two term weight vectors, each with the intercept last."""

    character_costs: np.ndarray
    lexicon: Sequence[str]
    density_weights: np.ndarray
    presence_weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityModel:
        """Train the character model on all ``docs`` and the classifier on those with a ``(doc_id, toxic)`` label.

        The classifier is fitted on up to ``max_examples`` labelled ids, sampled by hash, and has up
        to ``max_terms`` terms. Labels with a null id or value are ignored. Texts with the same words
        are deduplicated and count as toxic if any of their labels is toxic. Unless both classes are
        present, all scores are 0. Other columns are ignored.
        """
        costs = train_character_model(docs)
        examples = _build_training_examples(
            docs, labels, Deobfuscator(costs), max_examples
        )
        examples, total, num_toxic = write_scratch_table_with_metrics(
            examples, "examples", count("*"), count_if("toxic")
        )
        if not 0 < num_toxic < total:
            return cls(costs, [], np.array([-np.inf]), np.array([-np.inf]))
        lexicon = _select_candidate_terms(
            examples, num_toxic, total - num_toxic, max_terms
        )
        return cls(costs, lexicon, *_fit_weights(examples, lexicon))

    def restore(self, text: Column | str) -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null is treated as empty."""
        deobfuscator = Deobfuscator(self.character_costs)
        return make_row_udf(lambda data: deobfuscator.restore(data.decode()), "string")(
            encode_utf8(text)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty, non-toxic text."""
        deobfuscator = Deobfuscator(self.character_costs)
        lexicon = self.lexicon
        density_weights = self.density_weights
        presence_weights = self.presence_weights

        def score(texts: list[bytes]) -> np.ndarray:
            rows, term_ids, densities = TokenizedTexts(
                deobfuscator.plain_words(texts)
            ).densities(lexicon)
            density_logits = density_weights[-1] + np.bincount(
                rows, density_weights[term_ids] * densities, len(texts)
            )
            presence_logits = presence_weights[-1] + np.bincount(
                rows, presence_weights[term_ids], len(texts)
            )
            return sigmoid(np.maximum(density_logits, presence_logits))

        return make_batch_udf(score, "double")(encode_utf8(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns. Rows are scored independently."""
    scored = docs.select(struct("*").alias("row"), model.score("text").alias("score"))
    return scored.filter(col("score") < threshold).select("row.*")


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, limit: int
) -> DataFrame:
    """Return ``(words, toxic)`` for the distinct deobfuscated texts of up to ``limit`` labelled ids."""
    sampled_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            make_batch_udf(deobfuscator.plain_words, "string")(
                encode_utf8("text")
            ).alias("words"),
            "toxic",
        )
        .groupBy("words")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """For each batch and label, count the texts that contain each term and those that use it frequently."""
    for batch in batches:
        for is_toxic in (False, True):
            for terms, *counts in TokenizedTexts(
                batch["words"].filter(pc.equal(batch["toxic"], is_toxic))
            ).spread():
                for is_frequent, doc_counts in zip((False, True), counts):
                    ids = np.flatnonzero(doc_counts)
                    yield [
                        terms.take(ids),
                        np.full(len(ids), is_toxic),
                        np.full(len(ids), is_frequent),
                        doc_counts[ids],
                    ]


def _select_candidate_terms(
    examples: DataFrame, num_toxic: int, num_non_toxic: int, limit: int
) -> list[str]:
    """Select the terms whose presence or frequent use is most strongly associated with toxic texts."""
    counts = (
        map_partition_batches(
            examples,
            _count_terms,
            "term string, toxic boolean, frequent boolean, texts int",
        )
        .groupBy("term", "frequent")
        .agg(
            expr("sum(if(toxic, texts, 0)) AS toxic"),
            expr("sum(if(toxic, 0, texts)) AS harmless"),
        )
    )
    a = col("toxic").cast("double")
    b = col("harmless").cast("double")
    pooled_rate = (a + b) / (num_toxic + num_non_toxic)
    cells = [(a, pooled_rate * num_toxic), (b, pooled_rate * num_non_toxic)]
    cells += [
        (num_toxic - a, (1 - pooled_rate) * num_toxic),
        (num_non_toxic - b, (1 - pooled_rate) * num_non_toxic),
    ]
    g = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    has_higher_odds = a * (num_non_toxic - b) > _MIN_ODDS_RATIO * b * (num_toxic - a)
    candidates = (
        counts.filter(has_higher_odds & (g >= _MIN_G))
        .orderBy(g.desc(), "term")
        .limit(limit)
    )
    return sorted({row.term for row in candidates.collect()})


def _fit_weights(
    examples: DataFrame, lexicon: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the density and presence weights. The driver collects sparse features rather than the texts."""

    def extract_features(texts: list[str]) -> pa.Array:
        rows, term_ids, densities = TokenizedTexts(
            pa.array(texts, pa.string())
        ).densities(lexicon)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (term_ids, densities)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "values"])

    features_udf = make_batch_udf(
        extract_features, "terms array<int>, values array<double>"
    )
    table = examples.select(
        xxhash64("words").alias("order"),
        "toxic",
        features_udf("words").alias("features"),
    )
    table = table.select("order", "toxic", "features.*").toArrow().sort_by("order")
    term_ids = table["terms"].combine_chunks()
    values = table["values"].combine_chunks().flatten().to_numpy()
    coordinates = (
        term_ids.value_parent_indices().to_numpy(),
        term_ids.flatten().to_numpy(),
    )
    labels = table["toxic"].to_numpy()
    num_features = len(lexicon)
    return (
        fit_logistic(*coordinates, values, labels, num_features, _DENSITY_PENALTY),
        fit_logistic(
            *coordinates, np.ones(len(values)), labels, num_features, _PRESENCE_PENALTY
        ),
    )

"""Term counting for batches of texts whose words are separated by single spaces.

A term is a whole word or a stem (a word prefix followed by a hyphen). Terms are built once per
distinct word in the batch; all per-occurrence work uses integer ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEM_LENGTHS = range(3, 8)
# A term reaches half the maximum density when it occurs about once per this many words.
_HALF_DENSE_WORDS = 100


class TokenizedTexts:
    """Dictionary-encoded words of ``texts``, which must not contain nulls."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.split_pattern(texts, " ")
        encoded = tokens.flatten().dictionary_encode()
        token_counts = tokens.value_lengths().to_numpy()
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._rows = np.repeat(np.arange(len(texts)), token_counts)
        self._lengths = token_counts * (pc.binary_length(texts).to_numpy() > 0)

    def densities(
        self, lexicon: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(row, term_id, density)`` for the lexicon terms in each text, sorted by row and term id.

        Density ranges from 0 to 1. It increases with term frequency and decreases with text length.
        """
        lexicon_array = pa.array(lexicon, self._vocabulary.type)
        rows, term_ids, counts = self._count(
            [pc.index_in(terms, lexicon_array) for terms in self._terms()]
        )
        return (
            rows,
            term_ids,
            counts / (counts + 1 + self._lengths[rows] / _HALF_DENSE_WORDS),
        )

    def spread(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield groups of terms with each term's document frequency and the number of texts that use it often."""
        thresholds = np.maximum(1, self._lengths // (2 * _HALF_DENSE_WORDS))
        for terms in self._terms():
            encoded = terms.dictionary_encode()
            rows, term_ids, counts = self._count([encoded.indices])
            doc_counts, frequent_doc_counts = (
                np.bincount(ids, minlength=len(encoded.dictionary))
                for ids in (term_ids, term_ids[counts > thresholds[rows]])
            )
            yield encoded.dictionary, doc_counts, frequent_doc_counts

    def _terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length, with nulls for words that are too short."""
        words = self._vocabulary
        word_lengths = pc.utf8_length(self._vocabulary)
        yield pc.if_else(pc.greater(word_lengths, 0), words, None)
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_rpad(
                pc.utf8_slice_codeunits(words, 0, stem_length), stem_length + 1, "-"
            )
            yield pc.if_else(pc.greater(word_lengths, stem_length), stems, None)

    def _count(
        self, id_mappings: list[pa.Array]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(row, term_id, count)``. Each mapping assigns every vocabulary word a term id or null."""
        packed_keys = []
        for id_mapping in id_mappings:
            term_ids = id_mapping.fill_null(-1).to_numpy().take(self._codes)
            matches = np.flatnonzero(term_ids >= 0)
            packed_keys.append(self._rows[matches] << 32 | term_ids[matches])
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        return *np.divmod(unique_keys, 2**32), counts

"""Detect licenses in documents by word-level alignment against templates. No shuffle is required."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from laketrail.llm.documents import make_row_udf, encode_utf8
from laketrail.llm.license_templates import TEMPLATES
from laketrail.llm.patience import align

# Maximum span of a match, as a multiple of the template's word count.
MAX_STRETCH = 1.5

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, end: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.9,
) -> DataFrame:
    """Detect licenses and return ``(doc_id, license, coverage, matches)`` for each row.

    A passage matches a ``(license, text)`` template if at least ``min_coverage`` of the template's
    words align with it, ignoring case and punctuation. When matches overlap, the one with the highest
    score (aligned words minus unaligned words in the template and the passage) is kept. ``matches``
    lists all retained matches, best first, with spans in code points. ``license`` and ``coverage``
    come from the best match.

    Text with no match, including null or empty text, gets a null license, coverage 0 and no matches.
    Rows are scanned independently, regardless of id. Other columns are ignored, and empty input
    produces empty output.
    """
    compiled = [
        _LicenseTemplate(name, text, min_coverage)
        for name, text in templates
        if _WORD_PATTERN.search(text)
    ]
    matches = make_row_udf(
        lambda text: _find_license_matches(text.decode(), compiled), _MATCHES_SCHEMA
    )(encode_utf8("text"))
    best_match = get("matches", 0)
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        best_match["license"].alias("license"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
        "matches",
    )


def _lower_preserving_length(text: str) -> str:
    """Lowercase the text without changing its length. Only the dotted capital I would otherwise expand."""
    return text.replace("İ", "i").lower()


def _find_license_matches(text: str, templates: list[_LicenseTemplate]) -> list[tuple]:
    text = _lower_preserving_length(text)
    words = _WORD_PATTERN.findall(text)
    vocabulary = set(words)
    candidates = [
        (-template.score(alignment), index, alignment)
        for index, template in enumerate(templates)
        if template.may_be_among(vocabulary)
        for alignment in template.occurrences(words)
    ]
    if not candidates:
        return []
    word_offsets = [word.start() for word in _WORD_PATTERN.finditer(text)]
    matched_mask, matches = bytearray(len(words)), []
    for _, index, alignment in sorted(candidates):
        first, last, template = alignment[0], alignment[-1], templates[index]
        if not any(matched_mask[first : last + 1]):
            matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
            coverage = len(alignment) / len(template.words)
            matches.append(
                (
                    template.name,
                    coverage,
                    word_offsets[first],
                    word_offsets[last] + len(words[last]),
                )
            )
    return matches


class _LicenseTemplate:
    """A tokenized license template. An alignment lists the indexes of the document words that match it."""

    def __init__(self, name: str, text: str, min_coverage: float) -> None:
        self.name = name
        self.words = _WORD_PATTERN.findall(_lower_preserving_length(text))
        self._counts, self._vocabulary = Counter(self.words), frozenset(self.words)
        self._needed = max(1, math.ceil(min_coverage * len(self.words) - 1e-9))
        self._longest = int(MAX_STRETCH * len(self.words))

    def may_be_among(self, vocabulary: set[str]) -> bool:
        """Check whether ``vocabulary`` has enough template words to match. The overlap bounds the coverage."""
        return sum(map(self._counts.get, self._vocabulary & vocabulary)) >= self._needed

    def score(self, alignment: list[int]) -> int:
        """Return the number of aligned words minus the unaligned words in the template and the passage."""
        return 3 * len(alignment) - len(self.words) - (alignment[-1] + 1 - alignment[0])

    def occurrences(self, words: list[str]) -> Iterator[list[int]]:
        """Yield alignments from sliding windows that overlap enough for any match to fit within one.

        Few words are unique in a long text, but most are within a template-sized window.
        """
        step = self._longest // 2 + 1
        windows = [
            (start, start + self._longest + step)
            for start in range(0, len(words), step)
        ]
        while windows:
            start, end = windows.pop()
            window = words[start:end]
            if sum(map(self._vocabulary.__contains__, window)) < self._needed:
                continue
            alignment = self._densest(
                [start + index for index, _ in align(window, self.words)]
            )
            if len(alignment) >= self._needed:
                yield alignment
            # Even a partial alignment can mask an adjacent match, so search both sides of it.
            windows += [(start, alignment[0]), (alignment[-1] + 1, end)]

    def _densest(self, alignment: list[int]) -> list[int]:
        """Return the largest slice of the alignment that fits within the maximum match span."""
        ends = [
            bisect_left(alignment, position + self._longest) for position in alignment
        ]
        best_start = max(range(len(alignment)), key=lambda index: ends[index] - index)
        return alignment[best_start : ends[best_start]]

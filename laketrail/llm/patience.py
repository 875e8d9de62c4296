"""Patience alignment of two sequences of words.

Words that occur exactly once in both sequences are candidate anchors, and the longest chain of anchors
with the same order in both is kept. The gaps between anchors are aligned recursively, because a word
that is common overall is often unique within a gap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence

IndexPair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[IndexPair]:
    """Return the index pairs of matching words in ``text`` and ``template``, increasing in both indexes."""
    pairs: list[IndexPair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        low, high = gaps.pop()
        anchors = _find_anchors(
            text, range(low[0] + 1, high[0]), template, range(low[1] + 1, high[1])
        )
        if anchors:
            pairs += anchors
            gaps += zip([low, *anchors], [*anchors, high])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[IndexPair]) -> list[IndexPair]:
    """Return a longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(piles, pair[1], key=lambda node: node[0][1])
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence, node = [], piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[str],
    text_range: range,
    template: Sequence[str],
    template_range: range,
) -> list[IndexPair]:
    """Return the next anchors within a gap, or an empty list if the two ranges have no word in common."""
    if not text_range or not template_range:
        return []
    # Extend an existing anchor with adjacent matching words. The text boundaries do not count as anchors.
    if text_range.start > 0 and (
        run := _find_matching_run(text, text_range, template, template_range)
    ):
        return run
    if text_range.stop < len(text) and (
        run := _find_matching_run(
            text, text_range[::-1], template, template_range[::-1]
        )
    ):
        return run[::-1]

    text_index = _index_word_positions(text, text_range)
    template_index = _index_word_positions(template, template_range)
    shared = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    unique = [
        (text_pos[0], template_pos[0])
        for text_pos, template_pos in shared
        if len(text_pos) == len(template_pos) == 1
    ]
    if unique or not shared:
        return longest_increasing_subsequence(unique)
    # No shared word is unique (e.g. the text contains the template twice), so anchor on the rarest word.
    text_pos, template_pos = min(
        shared, key=lambda positions: (len(positions[1]), len(positions[0]))
    )
    nearest = -1 if text_range.start == 0 and text_range.stop < len(text) else 0
    return [(text_pos[nearest], template_pos[nearest])]


def _find_matching_run(
    text: Sequence[str],
    text_range: range,
    template: Sequence[str],
    template_range: range,
) -> list[IndexPair]:
    run = []
    for text_idx, template_idx in zip(text_range, template_range):
        if text[text_idx] != template[template_idx]:
            break
        run.append((text_idx, template_idx))
    return run


def _index_word_positions(words: Sequence[str], indexes: range) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for index in indexes:
        positions[words[index]].append(index)
    return positions

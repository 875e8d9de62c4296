"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def without_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple], bytes]]:
    """Return, for each text, the maximal spans covered by duplicate windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def simhash(text: str | None) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of ``text``."""
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def simhash_groups(hashes: dict[int, int]) -> dict[int, int]:
    """Map each ID to the smallest ID in its cluster, linking fingerprints within Hamming distance 4."""
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    return connected_components(list(hashes), edges)


def contamination(texts: list[str | None], benchmark: list[tuple]) -> list[tuple]:
    """Return each text's word count, matched word positions, matched item IDs and contamination flag."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]] |= (
                set() if item_id is None else {str(item_id)}
            )
    results = []
    for words in map(tokenize, texts):
        hits, item_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    hits.update(range(i, i + size))
                    item_ids |= ngram_index[words[i : i + size]]
        results.append(
            (
                len(words),
                sorted(hits),
                sorted(item_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def remove_duplicate_lines(
    texts: list[str | None], min_chars: int = 0
) -> list[tuple[str | None, list[tuple]]]:
    """Deduplicate lines in input order, returning each remaining text and its maximal removed runs."""
    suffixes_by_line, results = defaultdict(list), []
    for text in texts:
        lines, runs = [] if text is None else text.split("\n"), []
        for i, line in enumerate(lines):
            length = max(
                (
                    _common_prefix_length(lines[i:], suffix)
                    for suffix in suffixes_by_line[line]
                ),
                default=0,
            )
            is_new_run = length and (not runs or i + length > sum(runs[-1]))
            run_text = "".join(lines[i : i + length])
            if is_new_run and run_text.strip() and len(run_text) >= min_chars:
                runs.append((i, length))
            suffixes_by_line[line].append(lines[i:])
        removed_indices = {
            i for start, length in runs for i in range(start, start + length)
        }
        results.append(
            (
                text
                and "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                runs,
            )
        )
    return results


def _common_prefix_length(left: list, right: list) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )

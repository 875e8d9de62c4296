"""Deobfuscation of leetspeak, inserted spaces and repeated characters with a noisy-channel model.

Each run of identical characters in a possibly obfuscated word has several candidate spellings, which
form a lattice. The Viterbi algorithm finds the path that minimises the channel (obfuscation) cost plus
the cost of the decoded letters under a character language model. Costs are negative log probabilities.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.llm.documents import map_partition_batches, encode_utf8

# The model's alphabet: 0 for any run of non-letters, 1 to 26 for a to z, and hash buckets for all
# other letters. The fixed size caps the model at 10 MB regardless of the corpus.
ALPHABET_SIZE = 40
NGRAM_ORDER = 4

# Maps digits and symbols to the letters they can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Separators inserted between letters to obfuscate a word.
FILLER_CHARS = ".-_*~/"

_WORD_GAP_COST = 1.5
_COMMON_SIGN_COST = 2.5
_RARE_SIGN_COST = 6.0
_LOOKALIKE_COST = 2.5
_FILLER_COST = 0.5
_STRETCH_COST = 1.0
_DOUBLING_COST = 7.0
# Consecutive short words are common, so merging two requires strong evidence.
_SPLIT_COST = 5.0
_REMEMBERED_WORDS = 300_000
_REMEMBERED_SEGMENTS = 50_000
_CHARS_PER_BATCH = 2**20
# Trailing punctuation that never affects how a word's letters are decoded.
_CLOSING_PUNCTUATION = ".,;:?)\"'"
# Sentinels for whitespace within a spaced-out word and between short fragments. Neither occurs in normalised text.
_TIE = "\N{FULLWIDTH LOW LINE}"
_LOOSE_TIE = "\N{FULLWIDTH TILDE}"

_LETTER_PATTERN = r"[^\W\d_]"
_WORD = re.compile(f"{_LETTER_PATTERN}+")
_DOUBLED = re.compile(r"(.)\1")
_SIGN = f"[{re.escape(''.join(LOOKALIKES))}]"
_FILLER = f"[{re.escape(FILLER_CHARS)}]"
_OBFUSCATION_PATTERN = re.compile(
    rf"({_LETTER_PATTERN})(?:\1|{_SIGN}|{_FILLER}++(?:\w|{_SIGN}))|{_SIGN}{_FILLER}?{_LETTER_PATTERN}|[ {_LOOSE_TIE}]"
)
_OPENING_PUNCTUATION_PATTERN = r"[(\[{<\"'`“”‘’„‚«»‹›¿¡*_]"
_SPACED_CHARS_PATTERN = re.compile(
    rf" ({_OPENING_PUNCTUATION_PATTERN}*\S(?: \S){{2,}}[^\w\s]*+)(?!\S)"
)
# Up to three letters or lookalikes, at least one of them a letter.
_FRAGMENT_PATTERN = (
    rf"(?=\S{{0,2}}?{_LETTER_PATTERN})[\w{re.escape(''.join(LOOKALIKES))}]{{1,3}}+"
)
_SPLIT_WORD_PATTERN = re.compile(
    rf" ({_OPENING_PUNCTUATION_PATTERN}*+{_FRAGMENT_PATTERN}(?: {_FRAGMENT_PATTERN})+[^\w\s]*+)(?!\S)"
)
# A sequence of unambiguous letters, or a run of one character.
_SEGMENT_PATTERN = re.compile(rf"((?:({_LETTER_PATTERN})(?!\2))+|(.)\3*)", re.DOTALL)


def normalise(text: str) -> str:
    """Apply NFKC normalisation to fold full-width and other compatibility forms, then lowercase the text."""
    return unicodedata.normalize("NFKC", text).lower()


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Return the cost of each symbol given the previous three, trained on the full ``text`` of all ``docs``.

    Each n-gram order is interpolated with the next lower one, so an empty corpus gives uniform costs.
    """
    partition_counts = map_partition_batches(
        docs.select(encode_utf8("text").alias("text")),
        _count_ngrams,
        "gram int, count bigint",
    )
    totals = (
        partition_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[ALPHABET_SIZE] * order).sum(axis=0)
        backoff_weight = 1 + np.count_nonzero(order_counts, axis=-1, keepdims=True)
        probs = (order_counts + backoff_weight * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + backoff_weight
        )
    return -np.log(probs).astype(np.float32).ravel()


def _encode_char(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    return (
        27 + ord(char) % (ALPHABET_SIZE - 27)
        if char.isalpha() and ord(char) < 2**16
        else 0
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    symbol_table = np.array(
        [_encode_char(chr(code_point)) for code_point in range(2**16)], np.uint8
    )
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for batch in batches:
        text = " ".join(
            ["", *(normalise(text.decode()) for text in batch["text"].to_pylist()), ""]
        )
        symbols = symbol_table.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        for start in range(0, len(symbols), _CHARS_PER_BATCH):
            history = np.pad(
                symbols[max(start - NGRAM_ORDER + 1, 0) : start],
                (max(NGRAM_ORDER - 1 - start, 0), 0),
            )
            ngrams = _encode_ngrams(
                np.append(history, symbols[start : start + _CHARS_PER_BATCH])
            )
            counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield [observed_ngrams, counts[observed_ngrams]]


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its history as one integer. The history resets at word boundaries."""
    num_ngrams = len(symbols) - NGRAM_ORDER + 1
    history = np.zeros(num_ngrams, np.int32)
    for offset in range(NGRAM_ORDER - 1):
        symbol = symbols[offset : offset + num_ngrams]
        history = (history * ALPHABET_SIZE + symbol) * (symbol > 0)
    return history * ALPHABET_SIZE + symbols[NGRAM_ORDER - 1 :]


class MemoCache(dict):
    """Memoises a single-argument function. The cache is cleared when it would exceed ``limit`` entries."""

    def __init__(self, function: Callable, limit: int = _REMEMBERED_WORDS) -> None:
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._limit:
            self.clear()
        self[key] = result = self._function(key)
        return result


_SYMBOL_CACHE = MemoCache(_encode_char)


def _join_fragments(text: str) -> str:
    """Normalise the text and join each run of single characters or short fragments to decode it as one lattice."""
    text = " ".join(["", *normalise(text).split()])
    text = _SPACED_CHARS_PATTERN.sub(
        lambda match: " " + match[1].replace(" ", _TIE), text
    )
    return _SPLIT_WORD_PATTERN.sub(
        lambda match: " " + match[1].replace(" ", _LOOSE_TIE), text
    )


class Deobfuscator:
    """Finds the most likely original spelling of words under a character language model."""

    def __init__(self, costs: np.ndarray) -> None:
        self._costs = costs
        self._arcs = MemoCache(_arcs, _REMEMBERED_SEGMENTS)
        self._words_in = MemoCache(self._restored_words)

    def restore(self, text: str) -> str:
        """Return the normalised, deobfuscated text with whitespace collapsed to single spaces."""
        return " ".join(map(self._restore_word, _join_fragments(text).split()))

    def plain_words(self, texts: list[bytes]) -> pa.Array:
        """Deobfuscate each UTF-8 text as ``restore`` does and return its runs of letters, joined by single spaces.

        Each distinct token in the batch is processed only once.
        """
        tokens = pc.utf8_split_whitespace(
            pa.array([_join_fragments(text.decode()) for text in texts], pa.string())
        )
        encoded = pc.ascii_rtrim(
            tokens.flatten(), _CLOSING_PUNCTUATION
        ).dictionary_encode()
        restored = [
            (
                word + " "
                if word.isalpha() and not _DOUBLED.search(word)
                else self._words_in[word]
            )
            for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        words = pa.ListArray.from_arrays(
            tokens.offsets, pa.array(restored, pa.string()).take(encoded.indices)
        )
        return pc.ascii_rtrim(pc.binary_join(words, ""), " ")

    def _restored_words(self, token: str) -> str:
        return " ".join([*_WORD.findall(self._restore_word(token)), ""])

    def _restore_word(self, token: str) -> str:
        word = token.replace(_TIE, " ")
        return self._decode(word) if _OBFUSCATION_PATTERN.search(word) else word

    def _decode(self, word: str) -> str:
        """Viterbi-decode a word. Each state is an n-gram history, stored with its best cost and a backpointer."""
        costs = self._costs.data
        num_states = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
        paths: dict[int, tuple] = {0: (0.0, None)}
        for segment, _, _ in _SEGMENT_PATTERN.findall(word + "\n"):
            next_paths: dict[int, tuple] = {}
            for spelling, symbols, channel_cost in self._arcs[segment]:
                for state, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        if ngram := state * ALPHABET_SIZE + symbol:
                            cost = cost + costs[ngram]
                            state = symbol and ngram % num_states
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (spelling, backpointer)
            paths = next_paths

        # The appended newline ensures that every path ends in state 0, the empty history.
        spellings, (_, (_, backpointer)) = [], paths[0]
        while backpointer:
            spelling, backpointer = backpointer
            spellings.append(spelling)
        return "".join(reversed(spellings))


def _arcs(segment: str) -> list[tuple[str, bytes, float]]:
    return [
        (spelling, bytes(map(_SYMBOL_CACHE.__getitem__, spelling)), cost)
        for spelling, cost in _get_candidate_spellings(segment)
    ]


def _get_candidate_spellings(segment: str) -> list[tuple[str, float]]:
    """Return the candidate spellings of a segment with their channel costs."""
    char = segment[0]
    if char.isalpha():
        if segment[1:2] != char:
            return [(segment, 0.0)]
        if len(segment) == 2:
            return [(segment, 0.0), (char, _DOUBLING_COST)]
        return [(segment, 0.0), (char * 2, _STRETCH_COST), (char, _STRETCH_COST)]
    if char == _LOOSE_TIE:
        return [(" ", 0.0), ("", _SPLIT_COST)]
    if char == " ":
        return [(segment, _WORD_GAP_COST), ("", 0.0)]
    # The model treats all non-letters as one class, so add a cost for the specific character.
    literal_cost = _COMMON_SIGN_COST if char in ".,!-(" else _RARE_SIGN_COST
    candidates = [(segment, literal_cost)]
    for letter in LOOKALIKES.get(char, ""):
        candidates += [
            (letter * repeats, _LOOKALIKE_COST * len(segment))
            for repeats in (1, 2)[: len(segment)]
        ]
    if char in FILLER_CHARS:
        candidates.append(("", min(literal_cost, _COMMON_SIGN_COST) + _FILLER_COST))
    return candidates

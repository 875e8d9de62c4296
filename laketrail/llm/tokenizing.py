"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across the space before a word or the punctuation after it, so
texts are split at those boundaries, each distinct word is encoded once per task, and the ids are
reassembled. Other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laketrail.llm.documents import compute_offsets

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256
_VISIBLE = 1
_LETTER = 3
_PUNCTUATION = 5
_BLANK = 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[ord("!") : ord("~") + 1] = _VISIBLE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(b".,;:!?*#%&$")] = _PUNCTUATION
_BYTE_CLASSES[ord(" ")] = _BLANK


class Encoder:
    """A tokenizer whose definition is read on the driver and lazily loaded on the executors."""

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cuts_words = _can_split_words(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self._token_bytes = np.empty(0, np.int64)
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as little-endian uint32 token ids, without adding special tokens."""
        self._load()
        if not self._cuts_words:
            return [self._encode(text.decode()).tobytes() for text in texts]
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.large_binary())

        data = b"".join(texts)
        offsets = compute_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        encoded = pa.concat_arrays(
            [self._words, _to_binary_array(data, boundaries)]
        ).dictionary_encode()
        num_cached, self._words = len(self._words), encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )

        ids = self._ids.take(encoded.indices[num_cached:])
        _, id_offsets, values = ids.buffers()
        bounds = np.frombuffer(id_offsets, np.int64)[
            np.searchsorted(boundaries, offsets)
        ].tolist()
        return [
            values[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])
        ]

    def _load(self) -> None:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            # A byte-level vocabulary represents each byte as one character.
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._token_bytes = np.array([len(token or "") for token in tokens])

    def _encode(self, *texts: str) -> np.ndarray:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Space-prefixed words never merge, so they are joined to save calls."""
        decoded = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        is_joinable = np.array(
            [word[0] == " " and not (word[1:2] or " ").isspace() for word in decoded],
            bool,
        )
        joinable = decoded[is_joinable].tolist()
        batches = [
            "".join(joinable[i : i + _WORDS_PER_CALL])
            for i in range(0, len(joinable), _WORDS_PER_CALL)
        ]
        ids = self._encode(*decoded[~is_joinable], *batches)

        order = np.argsort(is_joinable, kind="stable")
        word_ends = np.cumsum(pc.binary_length(words).to_numpy()[order])
        id_ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        return _to_binary_array(
            ids.tobytes(), np.append(0, id_ends) * ID_TYPE.itemsize
        ).take(np.argsort(order))


def _can_split_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(_is_plain_word(token) for token in added_tokens)
    )


def _is_plain_word(token: dict) -> bool:
    """Return whether an added token matches the same way before and after splitting a text into words."""
    content = token["content"].encode()
    is_unsplit = (
        len(_find_word_boundaries(content, compute_offsets([content]))) == 2
        and content[:1] in b"<["
    )
    is_context_dependent = any(
        token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        content.isascii()
        and b" " not in content
        and is_unsplit
        and not is_context_dependent
    )


def _find_word_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the concatenated texts can be split, including each text's start and end."""
    classes = np.concatenate(
        [[0], _BYTE_CLASSES[np.frombuffer(data, np.uint8)], [0, 0]],
        dtype=np.uint8,
        casting="unsafe",
    )
    before = classes[:-2]
    current = classes[1:-1]
    after = classes[2:]
    is_boundary = (current == _BLANK) & ((before | after) & _VISIBLE > 0) | (
        current == _PUNCTUATION
    ) & (before == _LETTER)
    # Don't split before a text's last byte: its lookahead byte belongs to the next text.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

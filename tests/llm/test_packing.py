"""Tests for tokenization and packing, compared with the reference tokenizer and sequential bin packing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from laketrail.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from laketrail.llm.queries import TOKENIZER_FILENAME, packed_pieces
from laketrail.llm.tokenizing import Encoder
from tests.helpers import assert_rows, collect_rows
from tests.llm.corpora import random_text, sample_rows, with_clashing_columns

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    ".",
    "!",
    "é",
    "😀",
    "12",
    "<|endoftext|>",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "word_bpe_49k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path), Tokenizer.from_file(path)


def encode_token_ids(tokenizer, text, *suffix_ids):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    )


def sequential_bin_loads(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            loads[-1] += large_lengths.pop(len(candidates) - 1)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_fit_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_fit_load)] += length
    return sorted(loads)


def packed_bin_loads(packed_df):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(texts=TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.encode([text.encode() for text in texts]) == [
        encode_token_ids(tokenizer, text).tobytes() for text in texts
    ]


def test_packing_matches_sequential_bin_packing(frame, any_size):
    rng = random.Random(1)
    lengths = [
        rng.choice([rng.randint(1, 30), rng.randint(1, 9), 30, 15, 10])
        for _ in range(600)
    ]
    pieces_df = frame(
        PIECES_SCHEMA, [(i % 50 or None, 0, length) for i, length in enumerate(lengths)]
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity=30)
    assert packed_bin_loads(packed_df) == sequential_bin_loads(lengths, 30)
    assert_rows(
        packed_df.select(*pieces_df.columns, "rank"),
        [(*row, "own rank") for row in collect_rows(pieces_df)],
    )


def test_rejects_oversized_and_null_length_pieces(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame(PIECES_SCHEMA, [(1, 0, 31), (2, 0, None), (3, 0, 30)]), capacity=30
        )


def test_documents_round_trip_through_packed_sequences(documents, tokenizer_file):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 7),
        (4, " a" * 8),
        (None, "no id"),
        (6, random_text(random.Random(2), 900)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed_df = pack_pieces(
        tokenize_and_split(documents(rows), tokenizer_file, end_id=2, capacity=8),
        capacity=8,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 8
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: encode_token_ids(tokenizer, text, 2).tolist() for doc_id, text in rows
    }


def test_packed_pieces_on_sample_documents(spark, sample_dir, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = encode_token_ids(tokenizer, text, 2)
        end_offsets = list(range(len(token_ids), 0, -1024))[::-1]
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_df = packed_pieces(spark, sample_dir)
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    loads = packed_bin_loads(packed_df)
    assert max(loads) <= 1024 and len(loads) <= 1.01 * sum(loads) / 1024

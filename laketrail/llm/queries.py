"""Queries that run each operator on its table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    crc32,
    lead,
    length,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    when,
)

from laketrail.llm.chat import format_conversations, parse_marked_turns, unescape
from laketrail.llm.decontamination import find_contamination
from laketrail.llm.documents import map_partition_batches
from laketrail.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from laketrail.llm.html_extraction import extract_main_text
from laketrail.llm.licenses import scan_licenses
from laketrail.llm.line_dedup import find_repeated_lines
from laketrail.llm.packing import tokenize_and_split, pack_pieces
from laketrail.llm.simhash import find_near_duplicate_groups
from laketrail.llm.substring_dedup import remove_repeated_substrings
from laketrail.llm.toxicity import THRESHOLD, ToxicityModel
from laketrail.sources.tables import read_table, read_tables

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

_CHAT_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean"""
_DIGESTS_PER_BATCH = 10_000


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what remains of each document after removing every 200-byte passage that occurs more than once."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and count the items it matches."""
    return find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their locations."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into sequences of 1,024 tokens."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that appear in an earlier document, and report the removed runs."""
    return find_repeated_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from model training."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    score = train_toxicity_model(docs, labels).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    return ToxicityModel.train(docs, labels.filter(~_is_held_out()))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with a checksum of their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    pieces = tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def compare_fingerprints(versions: DataFrame) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``edited`` version and to the next text by ``turn`` in its ``block``.

    All other columns are preserved. Input that is already partitioned by ``block`` is not shuffled.
    """
    with_metadata = versions.withColumns(
        {"n_chars": length("text").cast("bigint"), "edited_sha256": sha2("edited", 256)}
    )
    key_columns = with_metadata.drop("text", "edited").columns
    texts = with_metadata.select(
        *key_columns, posexplode(array("text", "edited")).alias("edits", "text")
    )
    original, edited = (
        F.max(when(col("edits") == variant, col("fingerprint"))) for variant in (0, 1)
    )
    return (
        fingerprint_texts(texts, by=[*key_columns, "edits"])
        .groupBy(key_columns)
        .agg(original.alias("fingerprint"), edited.alias("edited_fingerprint"))
        .withColumn(
            "following",
            lead("fingerprint").over(Window.partitionBy("block").orderBy("turn")),
        )
        .withColumn(
            "near_edited", fingerprint_similarity("fingerprint", "edited_fingerprint")
        )
        .withColumn("near_next", fingerprint_similarity("fingerprint", "following"))
        .drop("following")
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format the conversations, then hash their parsed turns and the text selected by the loss mask.

    Single-part conversations are hashed without a shuffle. Hashing is order-dependent, so the parts
    of longer conversations are moved to one partition, sorted and hashed incrementally.
    """
    parts = format_conversations(conversations).withColumn(
        "conv_id", col("conv_id").cast("bigint")
    )
    sorted_parts = (
        parts.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partition_batches(
        parts.filter("is_whole").union(sorted_parts),
        _digest_batches,
        _CHAT_DIGEST_SCHEMA,
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        (conv_id, *_digest_conversation(conv_parts))
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield list(zip(*rows))


def _digest_conversation(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        for role, text in parse_marked_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for turn in part["turns"]:
            if turn["loss"]:
                text = unescape(part["text"][turn["text_start"] : turn["text_end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        formatted_chars += len(part["text"])
        rewrites_history |= part["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )

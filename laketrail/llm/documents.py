"""Shared helpers for document operators: document keys and Arrow UDFs over full texts.

Documents are rows with an integer ``doc_id`` and a string ``text``; either may be null. Operators read
only these two columns, or pass the others through in a struct, to avoid column name collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

DOC_KEY_COLUMNS = ["doc", "version"]
MAX_LONG = 2**63 - 1

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Return ``(doc, version, doc_id, text, row)``, where ``row`` is a struct of all columns of ``docs``.

    ``doc`` and ``version`` are never null, so they are safe join keys. They sort documents by ID,
    nulls last, and distinguish different texts with the same ID.
    """
    return docs.select(
        coalesce(col("doc_id").cast("bigint"), lit(MAX_LONG)).alias("doc"),
        xxhash64(isnull("doc_id"), "text").alias("version"),
        "doc_id",
        "text",
        struct("*").alias("row"),
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as valid UTF-8 bytes, treating null as empty."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def make_batch_udf(
    function: Callable[..., Collection], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on batches of a few megabytes, passing each column as a list."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = function(*(column.to_pylist() for column in columns))
        _release_memory()
        return pa.array(results, arrow_type)

    _limit_batch_size(SparkSession.active())
    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return arrow_udf(apply, spark_type).asNondeterministic()


def make_row_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Create a UDF like ``make_batch_udf``, but call ``function`` once per row."""
    return make_batch_udf(lambda *columns: list(map(function, *columns)), result_type)


def map_partition_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``function``, which yields batches as lists of columns."""
    arrow_schema = pa.schema(to_arrow_type(DataType.fromDDL(schema)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
        _release_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def compute_offsets(texts: list[bytes]) -> np.ndarray:
    """Return the start offset of each text in their concatenation, followed by the total length."""
    return np.cumsum([0, *map(len, texts)])


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight-byte window at each offset of ``data`` as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless the session already sets it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

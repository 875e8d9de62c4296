"""Five-stage pipeline from raw documents to packed training sequences. Part of ``laketrail.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their names.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketrail.llm.decontamination import drop_contaminated
from laketrail.llm.line_dedup import drop_repeated_lines
from laketrail.llm.queries import build_packing_layout, train_toxicity_model
from laketrail.llm.simhash import drop_near_duplicates
from laketrail.llm.toxicity import drop_toxic
from laketrail.session import write_scratch_table
from laketrail.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score each document independently and drop those scoring 0.7 or more. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents with only duplicates.

    Null and empty texts are kept. Rows with the same id and text count as one document and get the same result.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. A null text is treated as empty and takes one token."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs

"""Base class for streaming jobs with checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(ABC):
    """A job that stores its tables under ``output`` and its checkpoint under ``<output>/progress/``.

    Spark may replay the last micro-batch after a restart. Appends and merges are tagged with the
    batch ID and skipped if already committed; upserts simply rewrite the same values. The tables
    and checkpoint must stay in sync, so use a new ``output`` to reprocess from scratch.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. ``trigger`` options are passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/progress")
            .foreachBatch(
                lambda batch_df, batch_id: self.write(batch_df, f"batch-{batch_id}")
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: str) -> None:
        """Write one micro-batch of ``transform`` output to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

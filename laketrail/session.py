"""Spark session setup, library configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import struct

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.laketrail.rowsPerTask"
MAX_BROADCAST_BYTES_KEY = "spark.laketrail.maxBroadcastBytes"

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries retain state for events of any age, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC. Master, memory and partitions are left to spark-submit."""
    options = {**JOB_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def balanced_rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the rows per task for an even split of ``row_count``, capped at ``rows_per_task``."""
    return min(rows_per_task(spark), max(row_count // shuffle_partitions(spark), 100))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a lookup table is broadcast.

    Defaults to the smaller of 128 MiB and 1/16 of the driver heap, where the table is built.
    """
    number, unit = re.match(
        r"(\d+)([kmgt]?)", spark.conf.get("spark.driver.memory", "1g").lower()
    ).groups()
    heap_bytes = int(number) * 1024 ** ("kmgt".index(unit or "m") + 1)
    return int(
        spark.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(min(128 * 1024 * 1024, heap_bytes // 16))
        )
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and survive executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode, where the executor
    shares the driver's disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="laketrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/laketrail/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Return the checkpointed ``df``, followed by the values of ``metrics`` observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_rows(
        df.observe(observation, struct(*metrics).alias("values"))
    )
    return checkpointed_df, *observation.get["values"]


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    More expensive than a checkpoint, but enables column pruning and gives the optimizer the actual size.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table_with_metrics(
    df: DataFrame, prefix: str, *metrics: Column
) -> tuple[Any, ...]:
    """Return ``df`` as a scratch table, followed by the values of ``metrics`` observed during the write."""
    observation = Observation()
    scratch_df = write_scratch_table(
        df.observe(observation, struct(*metrics).alias("values")), prefix
    )
    return scratch_df, *observation.get["values"]


def write_bucketed_table(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Write ``df`` as a bucketed scratch table so that later joins on ``keys`` avoid reshuffling it."""
    spark = df.sparkSession
    table_name = f"laketrail_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, prefix)
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the bucket spec. Dropping the external table removes only its catalog entry, not the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df

"""Human-readable reports, written as a CSV file in a dedicated folder or printed to the console."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from laketrail.functions.schema import quoted
from laketrail.sources.storage import Storage, path_basename

log = logging.getLogger(__name__)

# Write nulls as empty fields and empty strings as "". Preserve surrounding whitespace and microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Report:
    """A named DataFrame and its output sort order."""

    name: str
    rows: DataFrame
    order: Sequence[str | Column]


def write_report(report: Report, output: str) -> None:
    """Write ``<output>/<name>/<name>.csv``, atomically replacing any existing file.

    The output is a single sorted file regardless of size. The sort spills to disk if needed.
    """
    storage = Storage(report.rows.sparkSession)
    folder = f"{output}/{report.name}"
    with storage.draft_folder(folder) as staging_dir:
        sorted_df = report.rows.repartition(1).sortWithinPartitions(*report.order)
        sorted_df.write.options(**_CSV_OPTIONS).csv(f"{staging_dir}/rows")
        (part_file,) = storage.glob(f"{staging_dir}/rows/*.csv")
        storage.publish(part_file, f"{folder}/{report.name}.csv")
    log.info("Wrote report %s", folder)


def read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a saved report, distinguishing nulls from empty strings."""
    # Unquoted empty fields are always null; a unique sentinel stops quoted ones from being read as null too.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(f"{folder}/{path_basename(folder)}.csv")
    )


def print_rows(df: DataFrame) -> None:
    """Print all rows without truncation, fetching one partition at a time."""
    cells = [
        coalesce(col(quoted(name)).cast("string"), lit("NULL")) for name in df.columns
    ]
    print(" | ".join(df.columns))
    for (line,) in df.select(concat_ws(" | ", *cells)).toLocalIterator():
        print(line)


def print_report(report: Report) -> None:
    """Print the report name followed by its sorted rows."""
    print(f"\n{report.name}")
    print_rows(report.rows.orderBy(*report.order))

"""Commands that run the streaming jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from laketrail.cli import options
from laketrail.sources.audit_files import stream_lines
from laketrail.sources.snapshots import read_folder
from laketrail.streaming.alerts import (
    DenialAlertStream,
    DenialsAfterErrorsStream,
    NewAccessStream,
)
from laketrail.streaming.base import StreamingJob
from laketrail.streaming.ingest import AuditIngestStream, DeduplicationStream
from laketrail.streaming.summaries import HostSummaryStream, UserResourceStream


def register(subparsers: options.Commands) -> None:
    """Register the streaming subcommands."""
    handlers = (
        stream_ingest,
        stream_dedup,
        stream_usage,
        stream_hosts,
        stream_denial_alerts,
        stream_denials_after_errors,
        stream_new_accesses,
    )
    parsers = {
        handler: options.add_command(subparsers, handler) for handler in handlers
    }
    for parser in parsers.values():
        parser.add_argument(
            "--input", required=True, help="folder that the files land in"
        )
        parser.add_argument(
            "--output", required=True, help="folder for the job's tables and progress"
        )
        parser.add_argument(
            "--every", help="such as '5 minutes'; without it, catch up once and stop"
        )
        parser.add_argument(
            "--batch-files",
            type=int,
            help="the most files to take into one micro-batch",
        )
    parsers[stream_denials_after_errors].add_argument(
        "--logs", required=True, help="folder of log documents"
    )
    parsers[stream_new_accesses].add_argument(
        "--history", required=True, help="folder of indexed events"
    )
    options.add_path_field_option(parsers[stream_ingest])
    options.add_lookup_options(parsers[stream_ingest])
    options.add_lookup_options(parsers[stream_new_accesses])


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Enrich JSON audit files as they land, storing each line exactly once."""
    job = AuditIngestStream(
        spark,
        args.output,
        options.build_table_lookup(spark, args),
        path_field=args.path_field,
    )
    _run_streaming_job(
        job, args, stream_lines(spark, args.input, _get_rate_limit_options(args))
    )


def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate raw events, keeping the first delivery of each."""
    _run_streaming_job(
        DeduplicationStream(spark, args.output),
        args,
        _read_parquet_stream(spark, args.input, args),
    )


def stream_usage(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the report of resource access by user."""
    _run_streaming_job(
        UserResourceStream(spark, args.output),
        args,
        _read_parquet_stream(spark, args.input, args),
    )


def stream_hosts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update hourly allocation and load per host."""
    _run_streaming_job(
        HostSummaryStream(spark, args.output),
        args,
        _read_parquet_stream(spark, args.input, args),
    )


def stream_denial_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on users who are denied five times within ten minutes."""
    _run_streaming_job(
        DenialAlertStream(spark, args.output),
        args,
        _read_parquet_stream(spark, args.input, args),
    )


def stream_denials_after_errors(spark: SparkSession, args: Namespace) -> None:
    """Find the denials that follow a logged error on the same host."""
    streams = (
        _read_parquet_stream(spark, path, args) for path in (args.input, args.logs)
    )
    _run_streaming_job(DenialsAfterErrorsStream(spark, args.output), args, *streams)


def stream_new_accesses(spark: SparkSession, args: Namespace) -> None:
    """Alert when a user accesses a table for the first time."""
    lookup = options.build_table_lookup(spark, args)
    history_df = read_folder(spark, args.history)
    _run_streaming_job(
        NewAccessStream(spark, args.output, lookup, history_df),
        args,
        _read_parquet_stream(spark, args.input, args),
    )


def _get_rate_limit_options(args: Namespace) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(args.batch_files)} if args.batch_files else {}


def _read_parquet_stream(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    """Read a Parquet folder as a stream, inferring the schema from its existing files."""
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .options(**_get_rate_limit_options(args))
        .parquet(path)
    )


def _run_streaming_job(job: StreamingJob, args: Namespace, *streams: DataFrame) -> None:
    if args.every:
        job.start(*streams, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(*streams)

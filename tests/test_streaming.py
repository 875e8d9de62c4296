"""Test streaming jobs with late data, restarts and replayed batches. All input is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from laketrail.streaming.alerts import (
    DenialAlertStream,
    DenialsAfterErrorsStream,
    NewAccessStream,
)
from laketrail.streaming.ingest import AuditIngestStream, DeduplicationStream
from laketrail.streaming.summaries import HostSummaryStream, UserResourceStream
from tests.helpers import assert_rows, at
from tests.odd_tables import TABLE_SCHEMAS


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run_with_a_crash(spark, table, tmp_path, monkeypatch):
    """Run a job on two input batches, crashing after the first is written but before it is checkpointed."""

    def stage_batch(batch):
        for name, rows in batch.items():
            table(name, rows).write.mode("append").parquet(f"{tmp_path}/{name}")
        return [
            spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(f"{tmp_path}/{name}")
            for name in batch
        ]

    def run(job, first_batch, second_batch):
        def write_then_fail(df, batch_id, write=job.write):
            write(df, batch_id)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(job, "write", write_then_fail)
            job.catch_up(*stage_batch(first_batch))
        job.catch_up(*stage_batch(second_batch))
        return job.read()

    return run


def test_each_line_is_ingested_or_quarantined_exactly_once(
    spark, lookup, output, run_with_a_crash
):
    standard_line = '{"id": 1, "resource_path": "/w/sales/f"}'
    new_field_line = '{"id": 2, "db": 2024, "novel": 1}'
    job = AuditIngestStream(spark, output, lookup)
    events = run_with_a_crash(
        job,
        {
            "audit_lines": [
                ("a", 1, standard_line),
                ("a", 2, '{"id": 3, "cut'),
                ("a", 3, " "),
            ]
        },
        {"audit_lines": [("b", 1, standard_line), ("b", 2, new_field_line)]},
    )
    expected = [
        ("a", 1, "sales", None),
        ("b", 1, "sales", None),
        ("b", 2, "2024", new_field_line),
    ]
    assert_rows(
        events.select("file_path", "event_id", "db_name", "source_line"), expected
    )
    assert_rows(job.quarantine.read(), [("a", 2, '{"id": 3, "cut')])


def test_duplicates_are_dropped_regardless_of_lateness(spark, output, run_with_a_crash):
    def make_batch(*arrivals):
        return {
            "audit_raw": [
                {"event_id": n, "landed_at": at(days=day)} for n, day in arrivals
            ]
        }

    job = DeduplicationStream(spark, output)
    events = run_with_a_crash(
        job, make_batch((1, 2), (1, 1), (1, 1)), make_batch((1, 900), (2, 900))
    )
    assert_rows(
        events.select("event_id", "landed_at"), [(1, at(days=1)), (2, at(days=900))]
    )


def test_late_event_updates_first_access_time(spark, output, run_with_a_crash):
    summary = run_with_a_crash(
        UserResourceStream(spark, output),
        {"audit_index": [{"event_time": at(5)}, {"user_name": "ann"}]},
        {"audit_index": [{"event_time": at(days=-900)}]},
    )
    assert_rows(
        summary,
        [
            (None, None, None, 2, at(days=-900), at(5)),
            ("ann", None, None, 1, None, None),
        ],
    )


def test_metrics_are_quarantined_by_per_document_indexing_delay(
    spark, output, run_with_a_crash
):
    def make_doc(doc_id, cpu_pct, ts, indexed_at):
        return {
            "doc_id": doc_id,
            "cpu_pct": cpu_pct,
            "ts": ts,
            "indexed_at": indexed_at,
        }

    job = HostSummaryStream(spark, output)
    hourly = run_with_a_crash(
        job,
        {
            "metric_docs": [
                make_doc(1, 10, at(1), at(2)),
                make_doc(2, None, at(2), at(2)),
                make_doc(3, 99, None, at(3)),
            ]
        },
        {
            "metric_docs": [
                make_doc(4, 30, at(3), at(123)),
                make_doc(5, 99, at(3), at(123, microseconds=1)),
            ]
        },
    )
    assert_rows(hourly, [(None, at(), 3, None, None, 20.0)])
    assert_rows(job.set_aside.read().select("doc_id"), [(3,), (5,)])


def test_late_denial_triggers_alert_but_duplicate_does_not(
    spark, output, run_with_a_crash
):
    def make_denials(user, *minutes):
        return [
            {"user_name": user, "event_id": n, "event_time": at(n), "allowed": 0}
            for n in minutes
        ]

    alerts = run_with_a_crash(
        DenialAlertStream(spark, output),
        {
            "audit_raw": make_denials("ann", 1, 2, 3, 9, 10, 9000)
            + make_denials("bob", 21, 22, 23, 24)
        },
        {"audit_raw": make_denials("ann", 0) + make_denials("bob", 24)},
    )
    assert_rows(alerts, [("ann", at(0), at(10), 5, at(0), at(9))])


def test_denials_and_errors_match_regardless_of_arrival_order(
    spark, output, run_with_a_crash
):
    def make_batch(denial_minutes, error_minutes):
        denials = [
            {"doc_id": n, "host": "w1", "event_time": at(n), "allowed": 0}
            for n in denial_minutes
        ]
        errors = [
            {"host": {"name": "w1"}, "ts": at(n), "log_level": "Fatal"}
            for n in error_minutes
        ]
        return {"audit_index": denials, "log_docs": errors}

    job = DenialsAfterErrorsStream(spark, output)
    matches = run_with_a_crash(
        job, make_batch([16, 200, 500], [1, 100, 190]), make_batch([115, 216], [16, 17])
    )
    expected = [(16, 2, at(16)), (115, 1, at(100)), (200, 1, at(190))]
    assert_rows(matches.select("doc_id", "error_count", "last_error_at"), expected)


def test_only_granted_accesses_without_history_raise_alerts(
    spark, table, lookup, output, run_with_a_crash
):
    def make_event(event_id, user, allowed=1):
        event = {
            "event_id": event_id,
            "event_time": at(event_id),
            "resource_path": "/w/sales/f",
        }
        return event | {"user_name": user, "allowed": allowed}

    history = table(
        "audit_index",
        [{"user_name": "bob", "db_name": "sales", "table_name": "orders"}],
    )
    alerts = run_with_a_crash(
        NewAccessStream(spark, output, lookup, history),
        {
            "audit_raw": [
                make_event(5, "ann"),
                make_event(6, "bob"),
                make_event(7, "eve", allowed=0),
                make_event(8, ""),
            ]
        },
        {"audit_raw": [make_event(5, "ann"), make_event(1, "ann")]},
    )
    assert_rows(alerts, [("ann", "sales", "orders", 2, at(1))])


def track_file_reads(stored_table, monkeypatch):
    """Patch the table's ``read`` and return a list that accumulates the input files of each later call."""
    files, original_read = [], stored_table.read

    def read_and_track(*partitions):
        files.extend(original_read(*partitions).inputFiles())
        return original_read(*partitions)

    monkeypatch.setattr(stored_table, "read", read_and_track)
    return files


def test_late_duplicate_reads_one_extra_partition_and_file_count_stays_low(
    spark, table, output, monkeypatch
):
    def write_batch(*ids):
        job.write(
            table("audit_raw", [{"event_id": n, "landed_at": at()} for n in ids]),
            f"batch-{ids}",
        )

    job = DeduplicationStream(spark, output, ids_per_range=10)
    write_batch(*range(40))
    for event_id in range(40, 49):
        write_batch(event_id)
    files = track_file_reads(job.events, monkeypatch)
    write_batch(3, 49)
    assert sorted(file.split("/")[-2] for file in files) == [
        "id_range=0",
        "id_range=4",
        "id_range=4",
    ]
    assert_rows(job.read().select("event_id"), zip(range(50)))


@pytest.mark.parametrize("stream", [DenialAlertStream, DenialsAfterErrorsStream])
def test_late_denial_reads_only_its_date_partition(
    spark, table, output, monkeypatch, stream
):
    def write_batch(*days):
        denial = {"doc_id": 1, "user_name": "ann", "host": "w1", "allowed": 0}
        events = table(
            "audit_index", [denial | {"event_time": at(600, days=day)} for day in days]
        )
        logs = [] if stream is DenialAlertStream else [table("log_docs", [])]
        job.write(job.transform(events, *logs), f"batch-{days}")

    job = stream(spark, output)
    write_batch(*range(9))
    files = track_file_reads(
        job.denials if stream is DenialAlertStream else job.signals, monkeypatch
    )
    write_batch(0, 9)
    assert {file.split("/")[-2] for file in files} == {
        "event_date=2025-05-05",
        "event_date=2025-05-14",
    }

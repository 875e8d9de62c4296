"""End-to-end tests for the CLI commands. The audit lines and credentials are synthetic test data."""

import pytest

from laketrail.cli import options
from laketrail.cli.main import build_parser, main
from laketrail.sources.indexes import FolderIndexes
from laketrail.sources.snapshots import read_folder
from tests.helpers import assert_rows, at, write_lines

EVENT_LINES = [
    '{"id": 1, "user": "ann", "evtTime": "2025-05-05 09:00:00", "resource_path": "/w/sales/f", "tags": [1]}',
    '{"id": 2, "user": "ann", "evtTime": "2025-05-05 10:00:00", "resource_path": "/w/sales/g"}',
    '{"id": 3, "user": "bob", "database": "hr", "tbl": "staff"}',
    "",
    '{"id": 4, "user": "cut',
]
SEARCH_ARGS = ["reports", "--index", "audit", "--nodes", "a.example"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory containing audit and mapping files."""
    write_lines(tmp_path / "audit/05/hdfs [0].json", *EVENT_LINES)
    write_lines(
        tmp_path / "mapping.csv",
        "Table_Path,db_name,table_name,owner",
        "/w/sales/,007,orders,x",
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_ingest_and_reports_end_to_end(spark, run, tmp_path, capsys):
    store_args = "--index audit --index-format folder --index-root ~/indexes"
    assert (
        run(f"ingest --audit-path ~/audit --mapping-path ~/mapping.csv {store_args}")
        == 0
    )
    index_df = read_folder(spark, f"{tmp_path}/indexes/audit")
    assert "tags" in index_df.columns and not {"database", "tbl"} & set(
        index_df.columns
    )
    assert_rows(index_df.select("broken_line").dropna(), [(EVENT_LINES[-1],)])

    for top_n in (1, 2):
        run(f"reports --output ~/reports --top-n {top_n} {store_args}")
    reports = {
        file.parent.name: file.read_text().splitlines()
        for file in tmp_path.glob("reports/*/*.csv")
    }
    assert len(list(tmp_path.glob("reports/**/*.csv"))) == 3
    assert reports["top_users"] == ["user,total_events", "ann,2", "bob,1"]
    assert reports["resource_access_frequency"][1:] == [
        "007,orders,2",
        "hr,staff,1",
        ",,1",
    ]
    assert (
        "ann,007,orders,2,2025-05-05 09:00:00,2025-05-05 10:00:00"
        in reports["user_resource_summary"]
    )

    run(f"reports {store_args}")
    assert (
        "ann | 007 | orders | 2 | 2025-05-05 09:00:00 | 2025-05-05 10:00:00"
        in capsys.readouterr().out
    )


def test_ingest_fails_on_invalid_mapping_before_writing(run, tmp_path, capsys):
    write_lines(tmp_path / "bad.csv", "table_path", "/w")
    store_args = "--index audit --index-format folder --index-root ~/indexes"
    assert (
        run(f"ingest --audit-path ~/audit --mapping-path ~/bad.csv {store_args}") == 1
    )
    assert "db_name, table_name" in capsys.readouterr().err
    assert not (tmp_path / "indexes").exists()


def test_host_metrics_are_printed_in_order_appended_or_skipped(
    spark, frame, run, tmp_path, capsys
):
    indexes = FolderIndexes(spark, f"{tmp_path}/ix")
    store_args = "--index-format folder --index-root ~/ix"
    hosts_df = frame(
        "host struct<name: string>", [({"name": "w2"},), ({"name": "w1"},)]
    )
    indexes.append("metrics-hadoop.datanode", hosts_df)
    indexes.append("logs-hadoop.datanode", hosts_df.filter("host.name = 'w2'"))

    run(f"host-metrics --logs logs-* {store_args}")
    assert capsys.readouterr().out.splitlines()[-2:] == [
        "w1 | NULL | NULL | NULL",
        "w2 | NULL | NULL | 1",
    ]
    run(f"host-metrics --metrics metrics-archive.* --output-index summary {store_args}")
    assert "No metric documents" in capsys.readouterr().out
    assert not (tmp_path / "ix/summary").exists()
    run(f"host-metrics --logs logs-archive.* --output-index summary {store_args}")
    assert_rows(
        indexes.read("summary").select("host", "log_count"),
        [("w1", None), ("w2", None)],
    )


def test_incremental_ingest_resolves_names_from_updated_catalog(
    spark, table, run, tmp_path, capsys
):
    ingest_command = (
        "ingest-new --audit-path ~/audit --catalog ~/catalog --output ~/out"
    )
    run("create-catalog --mapping-path ~/mapping.csv --catalog ~/catalog --buckets 2")
    run(ingest_command)
    table("mapping_edits", [(1, at(), False, "/w/sales", "new", "t")]).write.parquet(
        f"{tmp_path}/edits"
    )
    run("edit-catalog --input ~/edits --catalog ~/catalog")
    write_lines(tmp_path / "audit/06/hdfs.json", "", EVENT_LINES[0])
    run(ingest_command)
    events_df = read_folder(spark, f"{tmp_path}/out/events").select(
        "load_no", "line_no", "db_name"
    )
    assert_rows(events_df, [(1, 1, "007"), (1, 2, "007"), (1, 3, "hr"), (2, 2, "new")])
    run("reports --index events --index-format folder --index-root ~/out")
    assert "ann | 3" in capsys.readouterr().out


def test_validation_accounts_for_every_line(run, capsys):
    run("validate --audit-path ~/audit --output ~/out")
    assert capsys.readouterr().out.endswith(".json | 5 | 1 | 3 | 1 | 5\n")


def test_load_mappings_reports_rejected_files(spark, run, tmp_path):
    write_lines(tmp_path / "other.csv", "table_path,db_name", "/w,d")
    write_lines(tmp_path / "windows.csv", "table_path,db_name,table_name\r", "/w,d,t\r")
    run("load-mappings --input ~/*.csv --output ~/out")
    assert_rows(
        read_folder(spark, f"{tmp_path}/out/rows").select("table_name"),
        [("orders",), ("t",)],
    )
    assert_rows(
        read_folder(spark, f"{tmp_path}/out/refused").select("missing_columns"),
        [("table_name",)],
    )


def test_query_and_maintenance_commands_read_standardised_events(
    spark, run, tmp_path, capsys
):
    for _ in range(2):
        run(
            "standardise --audit-path ~/audit --mapping-path ~/mapping.csv --data-dir ~/data"
        )
    assert (
        read_folder(spark, f"{tmp_path}/data/audit_index.parquet")
        .select("doc_id")
        .distinct()
        .count()
        == 6
    )
    run("query top_users --data-dir ~/data")
    assert capsys.readouterr().out.splitlines() == [
        "user_name | total_events",
        "ann | 4",
        "bob | 2",
    ]

    run("compact --input ~/data/audit_index.parquet --output ~/compact")
    run("backfill --input ~/compact --output ~/named --mapping-path ~/mapping.csv")
    run("daily-summary --input ~/named --output ~/daily --load 1")
    daily_df = read_folder(spark, f"{tmp_path}/daily").select(
        "user_name", "access_count", "last_event"
    )
    assert_rows(daily_df, [("ann", 2, at(600)), ("bob", 1, None)])


def test_saved_denial_model_scores_new_events(spark, table, run, odd_dir, tmp_path):
    table("audit_index", [{"doc_id": 1, "user_name": "never seen"}]).write.parquet(
        f"{tmp_path}/new"
    )
    run(f"train-denial-model --input {odd_dir}/audit_index.parquet --model ~/model")
    run("score-denials --input ~/new --model ~/model --output ~/scored")
    assert 0 < read_folder(spark, f"{tmp_path}/scored").first().denial_probability < 1


def test_upsert_creates_table_if_missing(spark, table, run, tmp_path):
    table(
        "audit_raw", [{"event_id": 1, "resource_path": "/w/sales"}] * 2
    ).write.parquet(f"{tmp_path}/raw")
    run("upsert --input ~/raw --output ~/index --load one --mapping-path ~/mapping.csv")
    assert_rows(
        read_folder(spark, f"{tmp_path}/index").select("event_id", "db_name"),
        [(1, "007")],
    )


def test_query_reads_upserted_and_appended_indexes(spark, table, run, tmp_path, capsys):
    table("audit_raw", [{"event_id": 1, "host": "w1", "allowed": 0}] * 2).write.parquet(
        f"{tmp_path}/raw"
    )
    run(
        "upsert --input ~/raw --output ~/ix/audit --load one --mapping-path ~/mapping.csv"
    )
    for index_name, cpu_pct in (
        ("metrics-hadoop.a", 10),
        ("metrics-hadoop.b", 30),
        ("metrics-system", 99),
    ):
        metrics_df = table(
            "metric_docs", [{"host": {"name": "w1"}, "cpu_pct": cpu_pct}]
        )
        FolderIndexes(spark, f"{tmp_path}/ix").append(index_name, metrics_df)
    table_args = "--table audit_index=audit --table metric_docs=metrics-hadoop.*"
    run(f"query activity_by_host {table_args} --index-format folder --index-root ~/ix")
    assert capsys.readouterr().out.splitlines()[1:] == [
        "w1 | 1 | 1 | 0 | 2 | 20.0 | NULL"
    ]


@pytest.mark.parametrize(
    ("command", "stored"),
    [
        ("ingest-new --audit-path ~/gateway --output ~/out", "out/events"),
        ("stream-ingest --input ~/gateway --output ~/out", "out/events"),
        (
            "standardise --audit-path ~/gateway --data-dir ~/out",
            "out/audit_index.parquet",
        ),
    ],
    ids=["ingest-new", "stream-ingest", "standardise"],
)
def test_ingest_commands_support_nested_path_field(
    spark, run, tmp_path, command, stored
):
    write_lines(
        tmp_path / "gateway/a.json", '{"id": 1, "resource": {"uri": "/w/sales/f"}}'
    )
    run(f"{command} --path-field resource.uri --mapping-path ~/mapping.csv")
    assert_rows(
        read_folder(spark, f"{tmp_path}/{stored}").select("db_name"), [("007",)]
    )


def test_host_load_counts_each_file_once_and_treats_missing_indexes_as_empty(
    run, capsys
):
    store_args = "--index-format folder --index-root ~/ix"
    for _ in range(2):
        run(
            f"ingest --new-files --audit-path ~/audit --mapping-path ~/mapping.csv --index audit {store_args}"
        )
    run(f"host-load --index audit missing {store_args}")
    counts = [
        line.split(" | ")[1:3] for line in capsys.readouterr().out.splitlines()[-2:]
    ]
    assert counts == [["007", "2"], ["hr", "1"]]


def test_incident_timelines_rerun_overwrites_output(spark, run, odd_dir, tmp_path):
    for _ in range(2):
        run(f"incident-timelines --data-dir {odd_dir} --output ~/out")
    entries_df = read_folder(spark, f"{tmp_path}/out").select("incident_id", "entry_no")
    assert entries_df.count() == entries_df.distinct().count() > 0
    assert all("/incident_id=" in file for file in entries_df.inputFiles())


def test_streaming_commands_process_available_files(spark, table, run, tmp_path):
    run("stream-ingest --input ~/audit --output ~/out --mapping-path ~/mapping.csv")
    events_df = read_folder(spark, f"{tmp_path}/out/events")
    assert_rows(
        events_df.select("event_id", "db_name"), [(1, "007"), (2, "007"), (3, "hr")]
    )

    table("audit_index", [{"user_name": "ann"}] * 2).repartition(2).write.parquet(
        f"{tmp_path}/landing"
    )
    run("stream-usage --input ~/landing --output ~/usage --batch-files 1")
    assert_rows(
        read_folder(spark, f"{tmp_path}/usage/summary"),
        [("ann", None, None, 2, None, None)],
    )


def test_search_options_are_passed_to_connector(spark, monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv(options.PASSWORD_ENV_VAR, "made-up")
    args = build_parser().parse_args(
        [*SEARCH_ARGS, "--username", "ann", "--wan-only", "--id-field", "event_id"]
    )
    expected = {
        "es.nodes.wan.only": "true",
        "es.mapping.id": "event_id",
        "es.net.http.auth.pass": "made-up",
    }
    assert expected.items() <= options.build_index_store(spark, args).options().items()


def test_object_store_credentials_apply_only_when_both_keys_are_set():
    # Dummy keys for this test.
    def get_config(*credential_args):
        return options.get_object_store_config(
            build_parser().parse_args([*SEARCH_ARGS, *credential_args])
        )

    assert (
        get_config("--access-key", "made-up")
        == get_config("--secret-key", "made-up")
        == {}
    )
    assert (
        get_config("--access-key", "a", "--secret-key", "b")[
            "spark.hadoop.fs.s3a.secret.key"
        ]
        == "b"
    )


def test_search_format_requires_nodes(capsys):
    with pytest.raises(SystemExit):
        main(["reports", "--index", "audit"])
    assert "needs --nodes" in capsys.readouterr().err

"""Test batch jobs with reruns, restarts and late-arriving data. All audit lines are synthetic."""

from laketrail.jobs.catalog import Catalog
from laketrail.jobs.daily import DailySketches, DailySummary
from laketrail.jobs.incremental import IncrementalIngest
from laketrail.jobs.index_upkeep import EventIndex, backfill_names, compact_index
from laketrail.jobs.ingest import ingest_files, enrich_parsed_events
from laketrail.jobs.retention import RetainedIndex
from laketrail.jobs.standardise import append_standard_events
from laketrail.sources.audit_files import parse_lines
from laketrail.sources.indexes import FolderIndexes
from tests.helpers import assert_rows, at, collect_rows, write_lines

NESTED_EVENT_JSON = '{"id": 1, "resource": {"path": "\\/w\\/sales\\/f"}}'


def test_ingest_selects_files_by_glob_and_appends_on_rerun(spark, lookup, tmp_path):
    for day in (8, 9, 10):
        write_lines(tmp_path / f"audit/{day:02}/hdfs.json", f'{{"id": {day}}}')
    store = FolderIndexes(spark, f"{tmp_path}/indexes")
    for glob in ("0*/*.json", "{09,1*}"):
        ingest_files(spark, f"{tmp_path}/audit/{glob}", lookup, store, "audit")
    stored = store.read("audit").select("event_id", "resource_path")
    assert_rows(stored, [(8, None), (9, None), (9, None), (10, None)])


def test_nested_path_is_used_only_when_no_record_has_top_level_path(
    spark, lookup, tmp_path
):
    stringified_line = '{"id": 2, "resource": "{\\"path\\": \\"/w/sales\\"}"}'
    write_lines(tmp_path / "audit/gateway.json", NESTED_EVENT_JSON, stringified_line)
    write_lines(tmp_path / "audit/hdfs.json", '{"id": 3, "resource_path": null}')
    store = FolderIndexes(spark, f"{tmp_path}/indexes")
    ingest_files(spark, f"{tmp_path}/audit/gateway.json", lookup, store, "nested")
    ingest_files(spark, f"{tmp_path}/audit", lookup, store, "mixed")
    assert_rows(
        store.read("nested").select("event_id", "db_name"), [(1, "sales"), (2, None)]
    )
    assert_rows(store.read("mixed").select("db_name"), [(None,)] * 3)
    assert "resource" in store.read("nested").columns


def test_explicit_schema_preserves_source_line_on_mismatch(spark, lookup, tmp_path):
    lines = [
        '{"id": 1, "result": 1}',
        '{"id": 2, "result": "n/a"}',
        '{"id": 3, "novel": 1}',
    ]
    store = FolderIndexes(spark, f"{tmp_path}/indexes")
    path = write_lines(tmp_path / "audit.json", *lines)
    ingest_files(spark, path, lookup, store, "audit", schema="result int")
    assert_rows(
        store.read("audit").select("result", "source_line"),
        [(1, None), (None, lines[1]), (None, lines[2])],
    )


def test_event_enrichment_is_independent_of_other_records(frame, lookup):
    uppercase_key_line = '{"id": 1, "DB": "own", "resource_path": "/w/sales"}'
    for lines in ([uppercase_key_line], [uppercase_key_line, '{"db": "other"}']):
        enriched = enrich_parsed_events(
            parse_lines(frame("line_text string", zip(lines))), lookup
        )
        assert collect_rows(enriched.filter("event_id = 1"), "db_name", "DB_") == [
            ("sales", "own")
        ]


def test_events_from_all_services_are_mapped_to_standard_schema(
    spark, frame, lookup, tmp_path
):
    lines = [
        '{"service": "hdfs", "resource_path": "/w/sales/a", "evtTime": "2025-05-05 00:01:00.000"}',
        '{"service": "gateway", "resource": {"path": "\\/w\\/sales\\/b"}, "eventTime": "2025-05-05T00:02:00Z"}',
        '{"service": "hive", "db": "hr", "resource_path": "/w/sales/c", "event_time": "2025-05-05 00:03:00"}',
        '{"service": "impala", "dbname": 7, "tablename": "t", "resource": "7/t", "access_time": 1746403440000}',
        '{"service": "cut off on purpo',
    ]
    append_standard_events(
        frame("line_text string", zip(lines)),
        lookup,
        f"{tmp_path}/index",
        f"{tmp_path}/bad",
    )
    stored = spark.read.parquet(f"{tmp_path}/index").orderBy("event_time")
    assert collect_rows(
        stored, "service", "event_time", "resource_path", "db_name", "table_name"
    ) == [
        ("hdfs", at(1), "/w/sales/a", "sales", "orders"),
        ("gateway", at(2), "/w/sales/b", "sales", "orders"),
        ("hive", at(3), "/w/sales/c", "hr", "orders"),
        ("impala", at(4), None, "7", "t"),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/bad")) == [(lines[-1],)]


def test_retention_deletes_expired_partitions_and_preserves_summary(
    spark, table, tmp_path
):
    times = [at(), at(1439, days=1), at(days=2), None]
    documents = table(
        "audit_index", [{"event_time": time, "host": "kept"} for time in times]
    )
    index = RetainedIndex(spark, str(tmp_path))
    index.add(documents, load_no=1)
    assert index.expire(7, at(days=8).date()) == []
    assert {
        partition.name[-5:]
        for partition in tmp_path.glob("events/data/*/event_date=2*")
    } == {"05-07"}

    restarted = RetainedIndex(spark, str(tmp_path))
    restarted.add(documents, load_no=1)
    assert restarted.expire(7, at(days=8).date()) == []
    assert_rows(restarted.events.read().drop("event_date"), collect_rows(documents)[2:])
    summary = restarted.summary_with_stored_counts().select(
        "first_event", "access_count", "stored_count"
    )
    assert_rows(summary, zip(times, [1, 1, 1, 1], [0, 0, 1, 1]))

    (undeleted_path,) = restarted.expire(6, at(days=8).date())
    assert (
        undeleted_path.endswith("2025-05-07") and restarted.events.read().count() == 1
    )


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, table, lookup, tmp_path
):
    lines = [
        ("a", 1, NESTED_EVENT_JSON),
        ("a", 2, "broken"),
        ("b", 1, '{"id": 1}'),
        ("c", 1, '{"new": true}'),
    ]
    ingest = IncrementalIngest(spark, str(tmp_path), lookup)
    ingest.run(table("audit_lines", lines[:2]))
    ingest.write_events(
        ingest.plan(table("audit_lines", lines[:3])), table("audit_lines", lines)
    )

    restarted = IncrementalIngest(spark, str(tmp_path), lookup)
    restarted.run(table("audit_lines", lines))
    version = restarted.events.version()
    restarted.run(table("audit_lines", lines))
    assert restarted.events.version() == version
    stored = restarted.events.read().select("file_path", "load_no", "event_id", "new")
    assert_rows(stored, [("a", 1, 1, None), ("b", 2, 1, None), ("c", 2, None, True)])


def test_late_and_replayed_edits_do_not_overwrite_newer_edits(spark, table, tmp_path):
    mapping = [(n, f"/w/{name}", "db", name, None) for n, name in enumerate("abc")]
    Catalog(spark, str(tmp_path)).create_from(
        table("table_mapping", mapping), buckets=3
    )
    newer = [
        (1, at(20), True, "/w/a", None, None),
        (2, at(20), False, "/w/b/", None, "renamed"),
    ]
    older = [
        (n, at(10), False, path, "db", "late")
        for n, path in enumerate(["/w/a", "/w/b", "/w"], start=3)
    ]

    catalog = Catalog(spark, str(tmp_path))
    for edits in (newer, older, newer):
        catalog.merge(table("mapping_edits", edits))
    expected = [
        ("/w/b", None, "renamed", 2),
        ("/w/c", "db", "c", None),
        ("/w", "db", "late", 5),
    ]
    assert_rows(catalog.read(), expected)
    assert collect_rows(catalog.as_mapping().orderBy("seq"), "table_path") == [
        row[:1] for row in expected
    ]


def test_upsert_moves_events_between_date_partitions_and_is_idempotent(
    spark, table, lookup, tmp_path
):
    existing = [
        {"doc_id": n, "event_id": n, "event_time": at(days=n), "user_name": "old"}
        for n in (1, 2)
    ]
    incoming = [
        {
            "event_id": 1,
            "event_time": at(days=5),
            "resource_path": "/w/sales",
            "landed_at": at(1),
        },
        *[
            {"event_id": 3, "user_name": "new", "landed_at": at(minute)}
            for minute in (1, 2, 2)
        ],
    ]
    index = EventIndex(spark, str(tmp_path))
    index.create_from(table("audit_index", existing))
    index.upsert(table("audit_raw", incoming), lookup, "first")
    assert_rows(
        index.read_with_outcome("first").select(
            "event_id", "user_name", "db_name", "outcome"
        ),
        [
            (1, None, "sales", "updated"),
            (2, "old", None, "kept"),
            (3, "new", None, "inserted"),
        ],
    )
    expected = collect_rows(index.read())
    for load_id in ("first", "again under another name"):
        index.upsert(table("audit_raw", incoming), lookup, load_id)
        assert_rows(index.read(), expected)


def test_backfill_is_idempotent(table, lookup, tmp_path):
    documents = [
        {"doc_id": 1, "resource_path": "/w/sales/f", "db_name": "", "host": "kept"},
        {"doc_id": 2, "resource_path": "/elsewhere"},
    ]
    result = backfill_names(table("audit_index", documents), lookup, str(tmp_path))
    expected = [("kept", "", "orders", True), (None, None, None, False)]
    assert_rows(result.select("host", "db_name", "table_name", "changed"), expected)
    assert_rows(
        backfill_names(result, lookup, str(tmp_path)),
        [(*row[:-1], False) for row in collect_rows(result)],
    )


def test_compaction_partitions_by_date_and_overwrites_on_rerun(table, tmp_path):
    documents = [
        {"doc_id": n, "event_id": 7, "event_time": at(), "indexed_at": at(-n)}
        for n in (1, 2)
    ]
    for _ in range(2):
        stored = compact_index(
            table("audit_index", [*documents, {"doc_id": 3}, {"doc_id": 4}]),
            str(tmp_path),
        )
    expected = [(1, at().date(), 2), (3, None, 1), (4, None, 1)]
    assert_rows(stored.select("doc_id", "event_date", "copies"), expected)
    assert any("/event_date=2025-05-05/" in file for file in stored.inputFiles())


def test_late_load_is_merged_into_daily_summary_exactly_once(spark, table, tmp_path):
    loads = {1: [at(30), at(days=1), None], 2: [at(10), None]}
    for load_no in (1, 2, 2, 1):
        events = table("audit_index", [{"event_time": time} for time in loads[load_no]])
        DailySummary(spark, str(tmp_path)).merge(events, load_no)
    summary = (
        DailySummary(spark, str(tmp_path))
        .read()
        .select("access_count", "first_event", "last_load")
    )
    assert_rows(summary, [(2, at(10), 2), (1, at(days=1), 1), (2, None, 2)])


def test_sketches_count_distinct_users_across_loads(spark, table, tmp_path):
    loads = {1: [("ann", 0), ("", 0), (None, 7)], 2: [("ann", 0), ("bob", 6)]}
    sketches = DailySketches(spark, str(tmp_path))
    for load_no in (1, 2, 2):
        events = [
            {"user_name": user, "event_time": at(days=day)}
            for user, day in loads[load_no]
        ]
        sketches.merge(table("audit_index", events), load_no)
    counts = sketches.rolling_distinct().orderBy("event_date")
    assert collect_rows(counts, "event_count", "approx_users", "approx_paths") == [
        (3, 2, 0),
        (4, 3, 0),
        (2, 1, 0),
    ]


def test_file_backlog_is_fully_ingested_in_bounded_loads(spark, lookup, tmp_path):
    for day in range(3):
        write_lines(
            tmp_path / "audit" / f"day {day}.json",
            f'{{"id": {day}, "resource_path": "/w/sales/f"}}',
        )
    job = IncrementalIngest(spark, str(tmp_path / "out"), lookup)
    for _ in range(2):
        job.run_on_files(str(tmp_path / "audit"), files_per_load=2)
    stored = job.events.read().selectExpr("int(id)", "db_name", "int(load_no)")
    assert_rows(stored, [(0, "sales", 1), (1, "sales", 1), (2, "sales", 2)])

"""Test readers, writers and updatable tables. All audit lines and credentials are synthetic."""

import csv
import gzip
from datetime import date
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from laketrail.session import new_scratch_path, get_checkpoint_dir
from laketrail.sources import audit_files
from laketrail.sources.indexes import (
    ExportedIndexes,
    FolderIndexes,
    SearchIndexes,
    TableIndexes,
)
from laketrail.sources.mapping_csv import MappingError, read_mapping
from laketrail.sources.reports import Report, read_report, write_report
from laketrail.sources.snapshots import ConcurrentWriteError, KeyedTable, SnapshotTable
from tests.helpers import assert_rows, at, collect_rows, settings, write_lines

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.files.openCostInBytes": "0",
}
MONDAY = date(2025, 5, 5)
TUESDAY = date(2025, 5, 6)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "anything").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = [f"line {n}" if n % 7 else "" for n in range(1, 500)]
    write_lines(tmp_path / "deep/er/plain.json", *texts)
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(b"line 1\nline 2"))
    with settings(spark, SMALL_PARTITION_CONF):
        lines = audit_files.read_numbered_lines(spark, str(tmp_path)).drop("file_path")
        assert_rows(lines, [*enumerate(texts, start=1), (1, "line 1"), (2, "line 2")])


def test_only_integer_ids_become_event_ids(frame):
    texts = ['{"id": 7}', '{"id": "8"}', '{"id": 9.5}', '{"id": null}', "broken", " "]
    parsed = audit_files.parse_lines(
        frame("line_text string", [(text,) for text in texts])
    )
    expected = [
        (7, "7", True),
        (None, "8", True),
        (None, "9.5", True),
        (None, None, True),
    ]
    assert_rows(
        parsed.select("event_id", "id", "is_event"), [*expected, (None, None, False)]
    )


def test_colliding_field_names_are_suffixed(frame):
    text = '{"User": "upper", "user": "lower", "line_text": "own", "db": 2024}'
    parsed = audit_files.parse_lines(frame("line_text string", [(text,)]))
    assert collect_rows(parsed, "user", "User_", "line_text_", "db") == [
        ("lower", "upper", "own", "2024")
    ]


def test_read_mapping_preserves_row_order_and_string_values(spark, tmp_path):
    rows = [f"x,{n:03},/w/{n},t" for n in range(300)]
    path = write_lines(
        tmp_path / "mapping.csv", "note,DB_NAME,Table_Path,table_name", *rows
    )
    with settings(spark, SMALL_PARTITION_CONF):
        mapping = read_mapping(spark, path).orderBy("seq").drop("seq")
        assert collect_rows(mapping) == [
            (f"/w/{n}", f"{n:03}", "t") for n in range(300)
        ]


def test_read_mapping_distinguishes_quoted_empty_string_from_null(spark, tmp_path):
    path = write_lines(
        tmp_path / "mapping.csv", "table_path,db_name,table_name\r", '/w,"",\r'
    )
    assert collect_rows(read_mapping(spark, path).drop("seq")) == [("/w", "", None)]


def test_append_does_not_read_existing_data_files(spark, frame, tmp_path):
    store = FolderIndexes(spark, str(tmp_path))
    store.append("audit", frame("id int", [(1,)]))
    for file in tmp_path.glob("audit/*.parquet"):
        file.write_text("made up for the test, and unreadable")
    store.append("audit", frame("id int, new string", [(2, "b")]))
    assert store.read("audit").columns == ["id", "new"]


def test_mapping_error_lists_missing_columns_in_order(spark, tmp_path):
    with pytest.raises(MappingError, match="db_name, table_path$"):
        read_mapping(
            spark, write_lines(tmp_path / "mapping.csv", "table_name, db_name", "t,d")
        )


@pytest.fixture(params=["folder", "table"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderIndexes(spark, str(tmp_path))
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return TableIndexes(spark, tmp_path.name)


def test_index_append_supports_schema_evolution(store, frame):
    store.append("audit", frame("id int, old string", [(1, "a")]))
    store.append("audit", frame("new string, id string", [("b", "two")]))
    stored = store.read("audit").select("id", "id_text", "old", "new")
    assert_rows(stored, [(1, None, "a", None), (None, "two", None, "b")])


def test_index_pattern_reads_matching_indexes_or_returns_empty(store, frame):
    names = [
        "metrics-hadoop.a-default",
        "metrics-hadoop.b",
        "metrics-system.c",
        "metrics-hadoop-summary",
    ]
    for doc_id, index in enumerate(names):
        store.append(index, frame("id int", [(doc_id,)]))
    assert_rows(store.read("metrics-hadoop.*"), [(0,), (1,)])
    assert store.read("logs-*").isEmpty()


def test_index_pattern_treats_only_asterisk_as_wildcard(frame):
    documents = frame("index_name string", [("a_%.1",), ("ab%.1",), ("a_%x1",)])
    assert collect_rows(ExportedIndexes(documents).read("a_%.*")) == [("a_%.1",)]


@pytest.mark.parametrize(
    ("username", "password"), [("ann", "made-up"), ("ann", None), (None, "made-up")]
)
def test_search_auth_requires_username_and_password(spark, username, password):
    store = SearchIndexes(
        spark, "a.example,b.example", username=username, password=password
    )
    assert store.options()["es.port"] == "9200"
    assert any("auth" in name for name in store.options()) == bool(
        username and password
    )
    assert "made-up" not in repr(store)


def test_search_indexes_are_read_and_appended_through_the_connector():
    session, documents = Mock(), Mock()
    store = SearchIndexes(
        session, "a.example", port=9201, settings={"es.nodes.wan.only": "true"}
    )
    options = {"es.nodes": "a.example", "es.port": "9201", "es.nodes.wan.only": "true"}
    options |= {
        "es.index.auto.create": "true",
        "es.index.read.missing.as.empty": "true",
    }
    assert store.read("metrics-*") is session.read.load.return_value
    session.read.load.assert_called_once_with("metrics-*", format="es", **options)
    store.append("audit", documents)
    documents.write.save.assert_called_once_with(
        "audit", format="es", mode="append", **options
    )


def test_report_round_trips_and_overwrites_previous_output(
    spark, frame, tmp_path, any_size
):
    names = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "back\\slash",
        "#hash",
        "null",
        "é\r",
    ]
    expected = [(name, at(microseconds=n)) for n, name in enumerate(names * 3)]
    df = frame("name string, time timestamp_ntz", expected[::-1])
    write_report(Report("names", df.limit(2), ["time"]), str(tmp_path))
    write_report(Report("names", df, ["time"]), str(tmp_path))
    assert_rows(read_report(spark, f"{tmp_path}/names", df.schema), expected)

    (csv_path,) = (tmp_path / "names").glob("[!.]*")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["name", "time"]
    assert [name for name, _ in records] == [name or "" for name, _ in expected]


def test_merge_fails_when_concurrent_write_commits_first(spark, frame, tmp_path):
    writer, concurrent_writer = (
        SnapshotTable(spark, str(tmp_path), partition_by="day") for _ in range(2)
    )

    def commit_concurrent_write(df):
        concurrent_writer.append(frame("day date, n bigint", [(MONDAY, 2)]))
        return df

    with pytest.raises(ConcurrentWriteError):
        writer.merge(
            frame("day date, n bigint", [(MONDAY, 1)]), commit_concurrent_write
        )
    assert_rows(writer.read(), [(MONDAY, 2)])


def test_append_is_idempotent_per_batch_id(spark, frame, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for batch_id in ("a/1", "*", "a/1"):
        table.append(frame("batch string", [(batch_id,)]), batch_id)
    assert_rows(table.read(), [("a/1",), ("*",)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost on the way"):
        table.replace(
            spark.range(4).filter(
                assert_true(col("id") < 3, "lost on the way").isNull()
            ),
            "b",
        )
    assert collect_rows(table.read()) == [(0,)]
    assert not table.has_batch("b")


def test_merge_rewrites_only_affected_partitions(spark, frame, tmp_path):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    table = SnapshotTable(spark, str(tmp_path), partition_by="day")
    table.merge(
        frame("day date, n bigint", [(MONDAY, 1), (TUESDAY, 2), (None, 3)]), sum_by_day
    )
    table.merge(frame("day date, n bigint", [(TUESDAY, 10), (None, 10)]), sum_by_day)
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 12), (None, 13)])
    assert len(superseded := table.superseded_folders()) == 2
    assert not any(str(MONDAY) in folder for folder in superseded)


def test_compaction_preserves_upserts_including_null_keys(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3)
    for value, keys in enumerate([("a", "b", None), (None,), ("b",), ("c",)]):
        table.upsert(frame("key string, value int", [(key, value) for key in keys]))
    assert_rows(table.read(), [("a", 0), (None, 1), ("b", 2), ("c", 3)])

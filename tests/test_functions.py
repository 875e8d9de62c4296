"""Test column expressions and schema helpers."""

import csv
import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from laketrail.functions import paths, records, schema, times
from laketrail.functions.events import is_one_of
from laketrail.functions.statistics import pearson_correlation
from tests.helpers import assert_rows, collect_rows, settings

# Synthetic test data; most of these lines are intentionally malformed.
EDGE_CASE_JSON_LINES = [
    "{}",
    " { \t} \r",
    '{"n": 1} ',
    '{"n": "not a number", "s": 5}',
    '{"s": "}"}',
    '{"s": {"deep": {}}, "s": "twice"}',
    '{"n": 1}{"n": 2}',
    '{"n": 1},{"n": 2}',
    '{"n": 1} junk}',
    '{"n": 1}}',
    '{"s": {}',
    '{"s": {"n": 1}',
    '{"s": "x{}',
    '{"n": 1,}',
    "{'n': 1}",
    '{"n": NaN}',
    '{"n": 007}',
    '{"s": "bad \\x escape", "n": 1}',
    '{"other": "bad \\u12", "n": 1}',
    '{"s": "raw\ttab"}',
    '[{"n": 1}]',
    '[{"n": 1}',
    '"{}"',
    "null",
    "}",
    "",
]


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_mutated_json_lines(count):
    # Intentionally corrupt a synthetic record at a random position.
    rng = Random(0)
    record = '{"n": 12, "s": "a\\"b\\u00e9", "x": [1.5, {"y": null}], "t": true}'
    for _ in range(count):
        offset = rng.randrange(len(record) + 1)
        yield record[:offset] + rng.choice(["", *'{}[]",:\\ 0']) + record[
            offset + rng.randint(0, 2) :
        ]


def test_json_object_validation_matches_strict_parser(frame):
    lines = [*EDGE_CASE_JSON_LINES, *generate_mutated_json_lines(1500)]
    line_col = col("line")
    json_schema = StructType.fromDDL("n int, s string, x array<double>")
    parsed = records.with_parsed_json(
        frame("line string", [(text,) for text in lines]), line_col, json_schema
    )
    result = parsed.select(
        line_col, records.is_json_object(line_col), col("parsed").isNotNull()
    )
    assert_rows(
        result, [(text, *[parse_json_object(text) is not None] * 2) for text in lines]
    )


def test_type_mismatch_does_not_affect_other_fields(frame):
    lines = frame(
        "line string", [('{"n": "x", "s": 5}',), ('{"n": {"a": [1]}, "s": "kept"}',)]
    )
    parsed = records.with_parsed_json(
        lines, col("line"), StructType.fromDDL("n int, s string")
    )
    assert collect_rows(parsed, "parsed.*", "has_misfit") == [
        (None, "5", True),
        (None, "kept", True),
    ]


def test_infer_json_fields_returns_type_of_last_value_per_key(frame):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    lines = frame(
        "line string",
        [
            (text,)
            for text in (*EDGE_CASE_JSON_LINES, *generate_mutated_json_lines(300))
        ],
    )
    for text, fields in collect_rows(
        lines.withColumn("fields", records.infer_json_fields(col("line")))
    ):
        expected = [
            (key, json_types.get(type(v), "number"))
            for key, v in (parse_json_object(text) or {}).items()
        ]
        assert sorted(map(tuple, fields or [])) == sorted(expected), text


def test_parse_csv_fields_matches_csv_reader(frame):
    lines = ["a,b", ",", '"a,b","say ""x""",', ' a , "b" ', '"",""""', "007,é"]
    parsed = frame("line string", [(text,) for text in lines]).select(
        records.parse_csv_fields(col("line"))
    )
    assert [fields for (fields,) in collect_rows(parsed)] == list(csv.reader(lines))


def test_path_expressions(frame):
    expected = [
        ("/a/b//", "/a/b", "/a/b/", 2, "/a/b"),
        ("/a/dt=1/f.parquet", "/a/dt=1/f.parquet", "/a/dt=1", 3, "/a"),
        ("/a//x.parquet/y", "/a//x.parquet/y", "/a//x.parquet", 3, "/a"),
        ("/a.parquet\n", "/a.parquet\n", "", 1, "/a.parquet\n"),
        ("k=v", "k=v", "", 1, ""),
        ("/", "", "", 0, ""),
        (None, None, None, None, None),
    ]
    functions = (
        paths.strip_trailing_slashes,
        paths.parent_of,
        paths.depth_of,
        paths.table_folder_of,
    )
    df = frame("path string", [row[:1] for row in expected])
    assert (
        collect_rows(
            df.select("path", *(function(col("path")) for function in functions))
        )
        == expected
    )


def test_parse_time_text_accepts_only_valid_timestamps_in_supported_formats(frame):
    valid = {
        "2025-05-05 17:54:33": datetime(2025, 5, 5, 17, 54, 33),
        "2024-02-29T00:00:00.000001Z": datetime(2024, 2, 29, 0, 0, 0, 1),
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2025-05-05 24:00:00",
        "2025-05-05 23:59:60",
        "0000-01-01 00:00:00",
        "2025-05-05 17:54:33.1234567",
        "2025-05-05 17:54:33+01:00",
        "2025-05-05 17:54:33\n",
        "2025-05-05",
    ]
    expected = valid | dict.fromkeys(invalid)
    df = frame("text string", [(text,) for text in expected])
    assert_rows(
        df.withColumn("time", times.parse_time_text(col("text"))), expected.items()
    )


def test_out_of_range_epoch_millis_parse_to_null(frame):
    expected = {
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        253_402_300_800_000: None,
        2**63 - 1: None,
    }
    df = frame("millis bigint", [(millis,) for millis in expected])
    assert_rows(
        df.withColumn("time", times.parse_epoch_millis(col("millis"))), expected.items()
    )


def test_time_arithmetic_ignores_session_time_zone_dst(spark):
    in_dst_gap = times.moment("2025-03-09 02:30:00")
    before_gap = times.moment("2025-03-09 01:30:00")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = spark.range(1).select(
            times.hour_start(in_dst_gap), times.micros_between(before_gap, in_dst_gap)
        )
        assert collect_rows(result) == [(datetime(2025, 3, 9, 2), 3_600_000_000)]


def test_is_one_of_is_case_insensitive_for_ascii_only(frame):
    kelvin_sign = "\u212a"
    df = frame("word string", [("KILL",), ("kill ",), (f"{kelvin_sign}ill",)])
    assert collect_rows(df.filter(is_one_of("word", ["kill"]))) == [("KILL",)]


def test_pearson_is_null_for_a_constant_series(frame):
    pairs = frame(
        "k int, x double, y double",
        [(1, 0.1, y) for y in (1, 2, 3)] + [(2, 1, 4), (2, 3, 0)],
    )
    assert_rows(
        pairs.groupBy("k").agg(pearson_correlation("x", "y")), [(1, None), (2, -1.0)]
    )


def test_find_column_resolves_dotted_names_in_struct_flat_and_map_columns(frame):
    for ddl, value in [
        ("Host struct<Name: string>", {"Name": "w1"}),
        ("`host.name` string", "w1"),
        ("host map<string, string>", [("name", "w1")]),
    ]:
        df = frame(ddl, [(value,)])
        assert collect_rows(df.select(schema.find_column(df.schema, "host.name"))) == [
            ("w1",)
        ]
    assert schema.find_column(StructType.fromDDL("host string"), "host.name") is None


def test_columns_with_conflicting_types_are_preserved_as_strings(frame):
    df = frame("A struct<x: int>, b string, c int", [({"x": 1}, "high", 3)])
    conformed = schema.conform_to_schema(df, StructType.fromDDL("a string, b int"))
    assert conformed.first().asDict() == {
        "a": '{"x":1}',
        "b": None,
        "b_text": "high",
        "c": 3,
    }


@pytest.mark.parametrize(
    ("arriving", "values", "stored", "expected"),
    [
        (
            "string",
            ["1", "n/a", "007", None],
            "bigint",
            [(1, None), (None, "n/a"), (None, "007"), (None, None)],
        ),
        ("double", [3.0, 9.5], "bigint", [(3, None), (None, "9.5")]),
        ("string", ["[1]", "plain"], "array<int>", [([1], None), (None, "plain")]),
    ],
)
def test_only_values_without_lossless_cast_move_to_text_column(
    frame, arriving, values, stored, expected
):
    df = frame(f"result {arriving}", zip(values))
    conformed = schema.conform_to_schema(df, StructType.fromDDL(f"result {stored}"))
    assert collect_rows(conformed, "result", "result_text") == expected

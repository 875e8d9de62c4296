"""Test the generic operators against brute-force results on random data with a skewed key."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, when

from laketrail.operators import intervals, ranking
from laketrail.operators.joins import Lookup, blocked_join
from laketrail.operators.prefix_join import PrefixIndex
from laketrail.operators.series import Series
from laketrail.operators.skew import HotKeySalter
from laketrail.session import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tests.helpers import assert_rows, at, physical_plan, collect_rows, settings

READINGS_SCHEMA = "id int, key string, time timestamp_ntz, value bigint"


def generate_readings(count, seed):
    rng = Random(seed)
    keys = ["hot", "hot", "hot", None, None, "", "a", f"only{seed}"]
    times = [at(quarter / 4) for quarter in range(40)]
    return [
        (n, rng.choice(keys), rng.choice(times), rng.randint(-5, 5))
        for n in range(count)
    ]


def test_salting_splits_only_hot_keys(spark):
    key = when(col("id") % 3 == 0, None).otherwise(col("id") % 1000)
    df = spark.range(60_000, numPartitions=4).withColumn("key", key)
    with settings(spark, {ROWS_PER_TASK_KEY: "2000"}):
        salter = HotKeySalter.find(df, ["key"])
    bucket_counts = collect_rows(
        salter.scatter(df, "salt", by=["id"]).groupBy("key", "salt").count()
    )
    assert max(size for _, _, size in bucket_counts) <= 2000
    assert {key for key, salt, _ in bucket_counts if salt} == {None}


def test_lookup_is_broadcast_only_below_size_limit(spark, frame):
    names_df = frame("key string, name string", [("a", "x" * 5000)])
    for limit, expect_broadcast in (("6000", True), ("5000", False)):
        with settings(
            spark,
            {
                MAX_BROADCAST_BYTES_KEY: limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            joined = Lookup.store(names_df, ["key"]).join(
                frame(READINGS_SCHEMA, generate_readings(5, 1))
            )
            assert ("Broadcast" in physical_plan(joined)) == expect_broadcast


def test_lookup_joins(frame, any_size):
    readings = generate_readings(100, 1)
    names = {"hot": "H", "": "empty", None: "never matched"}
    lookup = Lookup.store(frame("key string, name string", names.items()), ["key"])
    matched = [(n, names[key]) for n, key, *_ in readings if key in ("hot", "")]
    unmatched = [(n, None) for n, key, *_ in readings if key not in ("hot", "")]
    df = frame(READINGS_SCHEMA, readings)
    assert_rows(lookup.join(df, "left").select("id", "name"), matched + unmatched)
    assert_rows(lookup.join(df, "inner").select("id", "name"), matched)
    assert_rows(lookup.join(df, "left_semi").select("id"), [row[:1] for row in matched])
    assert_rows(
        lookup.join(df, "left_anti").select("id"), [row[:1] for row in unmatched]
    )


def test_blocked_join_returns_each_pair_once(frame, any_size):
    left, right = ([row[:2] for row in generate_readings(40, seed)] for seed in (1, 2))
    joined = blocked_join(
        frame("a int, key string", left), frame("b int, key string", right), ["key"]
    )
    assert_rows(
        joined,
        [
            (k, a, b)
            for a, k in left
            for b, right_key in right
            if k is not None and k == right_key
        ],
    )


def test_blocked_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(2000, numPartitions=1).withColumn("key", floor(col("id") / 2000))
    pairs = blocked_join(df, df.toDF("other", "key"), ["key"])
    rows_per_task = [
        count for _, count in collect_rows(pairs.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 2000**2
    assert max(rows_per_task) < 2000**2 / 2


@pytest.mark.parametrize(
    ("limit", "is_broadcast"),
    [("1000000", True), ("20000", False), ("-1", False)],
    ids=["all_fits", "only_the_keys_fit", "nothing_fits"],
)
def test_prefix_index_returns_all_matches_in_rank_order(
    spark, frame, limit, is_broadcast
):
    rng = Random(3)

    def random_text(max_length):
        return "".join(
            rng.choices("aaa/é\uff5a\U0001f600", k=rng.randint(1, max_length))
        )

    keys = list(dict.fromkeys(random_text(12) for _ in range(150)))
    texts = [
        None,
        "",
        *keys,
        *(rng.choice(keys)[: rng.randint(0, 12)] + random_text(4) for _ in range(400)),
    ]
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: limit, ROWS_PER_TASK_KEY: "9"}):
        index = PrefixIndex(
            frame("rank int, key string", enumerate(keys)), "key", "rank"
        )
        result = index.with_matches(
            frame("id int, text string", enumerate(texts)), col("text")
        )
    assert index.is_broadcast == is_broadcast
    expected = [
        [key for key in keys if (text or "").startswith(key)] or None for text in texts
    ]
    assert sorted(collect_rows(result, "id", "matches.key")) == list(
        enumerate(expected)
    )


def test_running_totals_and_previous_points(frame, any_size):
    readings = generate_readings(150, 4)
    totals = Counter()
    for _, key, time, value in readings:
        totals[key, time] += value
    series = Series.over_time(["key"], "time")
    points = series.points(
        frame(READINGS_SCHEMA, readings), F.sum("value").alias("value")
    )

    def get_earlier_points(key, time):
        return sorted(
            (t, value) for (k, t), value in totals.items() if k == key and t < time
        )

    assert_rows(
        series.running(points, total=(F.sum, col("value"))).select(
            "key", "time", "total"
        ),
        [
            (*point, total + sum(value for _, value in get_earlier_points(*point)))
            for point, total in totals.items()
        ],
    )
    assert_rows(
        series.previous(points, "value").select("key", "time", "previous"),
        [(*point, max(get_earlier_points(*point), default=None)) for point in totals],
    )


def test_as_of_join(frame, any_size):
    points = {(key, time): value for _, key, time, value in generate_readings(60, 5)}
    left_rows = (
        [row[:3] for row in generate_readings(150, 6)]
        + [(-1, "hot", None)]
        + [(-2, "hot", at(3))] * 40
    )

    def get_value_as_of(key, time):
        candidates = [
            (t, value)
            for (k, t), value in points.items()
            if k == key and time and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined = Series.over_time(["key"], "time").as_of(
        frame("id int, key string, time timestamp_ntz", left_rows),
        frame(
            "key string, time timestamp_ntz, value int",
            [(*point, v) for point, v in points.items()],
        ),
        "value",
    )
    assert_rows(
        joined,
        [(n, key, time, get_value_as_of(key, time)) for n, key, time in left_rows],
    )


def test_descending_ranks_are_shared_by_ties(frame, any_size):
    values = (
        [value for *_, value in generate_readings(60, 7)]
        + [2**63 - 1, -(2**63), 10**12, 10**12 + 1]
        + [0] * 30
    )
    ranked = ranking.with_descending_ranks(
        frame("value bigint", [(v,) for v in values]), rank="value"
    )
    assert_rows(
        ranked,
        [(value, 1 + sum(other > value for other in values)) for value in values],
    )


def test_exact_percentiles(frame):
    rng = Random(8)
    values = {
        "wide": [rng.randint(-(10**9), 10**9) for _ in range(201)],
        "narrow": [10**9 + rng.randrange(50) for _ in range(200)],
        None: [7],
    }
    df = frame(
        "key string, value bigint",
        [(key, value) for key in values for value in values[key]],
    )
    histogram = df.groupBy("key", "value").count()
    assert_rows(
        ranking.exact_percentiles(histogram, ["key"], "value", median=50, tail=99),
        [
            (k, *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in (50, 99)))
            for k, v in values.items()
        ],
    )


def test_deduplicate_keeps_latest_row_per_key_and_all_null_key_rows(frame, any_size):
    readings = [*generate_readings(50, 9), (50, "single", at(), 0)]
    expected = [(n, 1) for n, key, *_ in readings if key is None]
    for key in {row[1] for row in readings} - {None}:
        versions = [(time, n) for n, row_key, time, _ in readings if row_key == key]
        expected.append((max(versions)[1], len(versions)))
    deduplicated = ranking.deduplicate_keep_latest(
        frame(READINGS_SCHEMA, readings), "key", ["time", "id"]
    )
    assert_rows(deduplicated.select("id", "copies"), expected)


def test_top_n_applies_partial_limit_before_shuffle(frame):
    top_df = ranking.top_n_per_key(
        frame(READINGS_SCHEMA, generate_readings(50, 1)), ["key"], ["id"], 2, "place"
    )
    assert "Partial" in physical_plan(top_df)


@pytest.mark.parametrize("minutes_per_step", [10, 700, 20_000])
def test_overlap_join_across_interval_lengths(frame, minutes_per_step):
    rng = Random(minutes_per_step)

    def generate_intervals():
        for interval_id in range(40):
            start = rng.randrange(20)
            length = rng.choice([None, -1, 0, 1, 2, 6, 7])
            end = None if length is None else at((start + length) * minutes_per_step)
            yield interval_id, at(start * minutes_per_step), end

    left = list(generate_intervals())
    right = list(generate_intervals())
    far_future = at(days=9999)
    joined = intervals.overlap_join(
        frame("a int, a_from timestamp_ntz, a_to timestamp_ntz", left),
        ("a_from", "a_to"),
        frame("b int, b_from timestamp_ntz, b_to timestamp_ntz", right),
        ("b_from", "b_to"),
    )
    expected = [
        (a, b)
        for a, a_from, a_to in left
        for b, b_from, b_to in right
        if max(a_from, b_from) < min(a_to or far_future, b_to or far_future)
    ]
    assert_rows(joined.select("a", "b"), expected)

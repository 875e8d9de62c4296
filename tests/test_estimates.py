"""Test sketches against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_list, desc, lit, sort_array

from laketrail.plans.security import peers
from laketrail.plans.security import queries as security
from laketrail.plans.security.risk import DenialRiskModel, split_recent
from laketrail.plans.telemetry import hosts, templates
from laketrail.plans.usage import queries as usage
from laketrail.plans.usage import trends
from laketrail.sources.tables import read_table
from tests.comparison import run_sql
from tests.helpers import assert_rows, at, collect_rows

EXACT_WEEKLY_COUNTS_SQL = """
    SELECT d.db_name, d.event_date, count(*) AS events,
           count(DISTINCT user_name) AS users, count(DISTINCT resource_path) AS paths
    FROM (SELECT DISTINCT db_name, event_time::DATE AS event_date FROM audit_index) d
    JOIN audit_index e ON e.db_name IS NOT DISTINCT FROM d.db_name
        AND e.event_time::DATE BETWEEN d.event_date - 6 AND d.event_date
    GROUP BY 1, 2
"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def compute_roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        (score.rank()[is_positive].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = [
        tuple(row.values())
        for row in run_sql(EXACT_WEEKLY_COUNTS_SQL, data_dir).to_pylist()
    ]
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(usage.approx_distinct_users(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for db_name, event_date, expected_count, *exact_distinct in exact:
        event_count, *approx_distinct = estimates[db_name, event_date]
        assert event_count == expected_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05)


def test_percentile_rank_error_is_within_half_a_percent(frame):
    rng = Random(1)
    samples = {
        "w1": sorted(int(rng.paretovariate(1) * 1000) for _ in range(20_000)),
        None: [0],
    }
    rows = [(host, mb) for host in samples for mb in samples[host]] + [
        ("w1", -1),
        ("w1", None),
        ("w2", -1),
    ]
    metrics = frame("host string, mb bigint", rng.sample(rows, len(rows))).selectExpr(
        "struct(host AS name) AS host",
        "struct(struct(struct(mb) AS allocated) AS application) AS hadoop",
    )
    result = collect_rows(hosts.allocation_percentiles(metrics))
    assert {row[0] for row in result} == set(samples)
    for host, count, *estimates, max_value in result:
        values = samples[host]
        assert (count, max_value) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    events = read_table(spark, f"{data_root}/{scale}", "audit_index")
    forecast = trends.access_rate_forecast(events).toPandas()
    history = events.where(
        col("event_time").cast("date") < forecast.hour_start.min().date()
    )
    weight = 1 / forecast.db_name.map(
        dict(collect_rows(history.groupBy("db_name").count()))
    )

    def weighted_squared_error(prediction):
        return (weight * (prediction - forecast.actual_count) ** 2).sum()

    assert (forecast.groupby("db_name").size() == 24).all()
    assert (forecast.forecast_count >= 0).all()
    assert weighted_squared_error(forecast.forecast_count) < weighted_squared_error(
        forecast.naive_count
    )


def test_forecast_learns_weekday_pattern_despite_prior_week_outage(table):
    weekdays = [0, 1, 3, 4, 7, 8, 9]
    events = [
        {"db_name": "", "event_time": at(9 * 60, days=day)} for day in weekdays
    ] * 20
    events += [
        {"db_name": "", "event_time": at(0, days=5)},
        {"db_name": ""},
        {"event_time": at(days=99)},
    ]
    events += [{"db_name": "only on the last day", "event_time": at(days=9)}]
    forecast = trends.access_rate_forecast(table("audit_index", events)).orderBy(
        "hour_start"
    )
    expected = [
        (20, 0, pytest.approx(20)) if hour == 9 else (0, 0, 0) for hour in range(24)
    ]
    assert (
        collect_rows(forecast, "actual_count", "naive_count", "forecast_count")
        == expected
    )


def test_forecast_has_no_leakage_from_holdout_day(spark, odd_dir):
    events = read_table(spark, odd_dir, "audit_index").where("db_name IS NOT NULL")
    augmented = events.union(events.orderBy(desc("event_time")).limit(3))
    before, after = (
        trends.access_rate_forecast(df).drop("actual_count")
        for df in (events, augmented)
    )
    assert_rows(after, collect_rows(before))


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.7)])
def test_denial_risk_meets_minimum_auc_on_holdout(spark, data_root, scale, least_area):
    scored = security.denial_risk_model(spark, f"{data_root}/{scale}").toPandas()
    assert scored.doc_id.is_unique
    assert compute_roc_auc(scored.denied == 1, scored.denial_probability) >= least_area


def test_denial_risk_learns_restricted_table_and_blocked_user(table):
    rng = Random(5)
    events = [{"allowed": 0}, {"event_time": at(days=99), "allowed": 2}]
    for _ in range(1500):
        user = rng.choice(["ann", "bob", "", None])
        table_name = rng.choice(["pay", "a", "b", None])
        denied = rng.random() < (0.8 if table_name == "pay" or user is None else 0.01)
        time = at(days=rng.randrange(14))
        events.append(
            {
                "event_time": time,
                "user_name": user,
                "table_name": table_name,
                "allowed": 1 - denied,
            }
        )
    train_df, test_df = split_recent(table("audit_index", events))
    scored = DenialRiskModel.fit(train_df).transform(test_df).toPandas()
    assert set(scored.event_time) == {at(days=day) for day in (10, 11, 12, 13)}
    assert compute_roc_auc(scored.denied == 1, scored.denial_probability) >= 0.85


def test_reloaded_denial_risk_model_scores_unlabelled_edge_cases(
    spark, odd_dir, tmp_path
):
    train_df, test_df = split_recent(read_table(spark, odd_dir, "audit_index"))
    DenialRiskModel.fit(train_df).save(str(tmp_path))
    model = DenialRiskModel.load(spark, str(tmp_path))
    scores = collect_rows(
        model.transform(test_df.drop("allowed", "denied")), "denial_probability"
    )
    assert len(scores) == test_df.count() > 0
    assert all(0 < probability < 1 for (probability,) in scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_users_match_nearest_centroid(spark, data_root, scale):
    users = security.user_behaviour_clusters(spark, f"{data_root}/{scale}").toPandas()
    features = users.filter(like="_share")
    centroids = features.groupby(users.cluster_id).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(users)), centroids.index.get_indexer(users.cluster_id)
    ]
    assert set(centroids.index) == {0, 1, 2, 3}
    assert (
        assigned_distances.sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.95


def test_four_user_types_form_four_clusters(table):
    behaviours = {
        "writer": {"access_type": "DROP"},
        "refused": {"allowed": 0},
        "owl": {"event_time": at(20 * 60)},
        "robot": {"app_id": ""},
    }
    events = [{"event_time": at()}] * 10 + [
        {"user_name": "rare", "event_time": at()}
    ] * 9
    for user_type, overrides in behaviours.items():
        for noise_count in range(3):
            baseline = {
                "user_name": f"{user_type}{noise_count}",
                "event_time": at(6 * 60),
            }
            events += (
                [baseline | overrides] * 10
                + [baseline] * noise_count
                + [baseline | {"event_time": None}]
            )
    users = peers.behaviour_clusters(
        peers.behaviour_profiles(table("audit_index", events))
    )
    clusters = collect_rows(
        users.groupBy("cluster_id").agg(sort_array(collect_list("user_name")))
    )
    assert sorted(names for _, names in clusters) == [
        [f"{k}{n}" for n in range(3)] for k in sorted(behaviours)
    ]


def test_clustering_handles_fewer_distinct_profiles_than_clusters(frame):
    profiles = frame("user_name string, write_share double", [("a", 0.5), ("b", 0.5)])
    assert_rows(peers.behaviour_clusters(profiles).select("cluster_id"), [(0,), (0,)])


def test_cross_team_accesses_rank_above_crawlers_and_case_variants(table):
    rng, accesses = Random(2), []
    for user in range(60):
        accesses += [
            (f"u{user}", f"team{user % 4}", f"t{rng.randrange(8)}") for _ in range(30)
        ]
    accesses += [
        ("u9", "TEAM1", "t0"),
        *(("crawler", f"team{n % 5}", f"t{n // 5}") for n in range(1000)),
    ]
    anomalies = {(f"u{user}", f"team{(user + 1) % 4}", "t0") for user in range(5)}
    invalid_rows = [(None, "team0", "t0"), ("u0", "", "t0"), ("u0", "team0", None)]
    columns = ("user_name", "db_name", "table_name")
    events = table(
        "audit_index",
        [dict(zip(columns, row)) for row in (*accesses, *anomalies, *invalid_rows)],
    )
    ranked = collect_rows(
        peers.unusual_access_scores(events).orderBy(desc("unusual_score")), *columns
    )
    assert set(ranked[: len(anomalies)]) == anomalies
    assert sorted(ranked) == sorted({*accesses, *anomalies})


def test_peer_likelihood_distinguishes_users_with_same_top_tables(table):
    accesses = [
        (f"u{user}", "core", name)
        for user in range(60)
        for name in ("ledger", "rates") * 6
    ]
    accesses += [
        (f"u{user}", "core", f"team{user % 2}_{n}")
        for user in range(60)
        for n in range(6)
    ] * 2
    accesses += [(f"u{user}", "core", "special") for user in (1, *range(0, 60, 2))]
    accesses += [(f"outsider{n}", "elsewhere", f"t{n}") for n in range(100)]
    events = table(
        "audit_index",
        [dict(zip(("user_name", "db_name", "table_name"), row)) for row in accesses],
    )
    scores = peers.unusual_access_scores(events).where("table_name = 'special'")
    likelihoods = dict(collect_rows(scores, "user_name", "peer_likelihood"))
    assert 2 * likelihoods.pop("u1") < min(likelihoods.values())


def test_detects_random_accesses_injected_into_sample_data(spark, frame, data_root):
    columns = ["user_name", "db_name", "table_name"]
    events = (
        read_table(spark, f"{data_root}/sf0.1", "audit_index").select(columns).dropna()
    )
    rng = Random(3)
    observed = sorted(collect_rows(events.distinct()))
    tables = sorted({row[1:] for row in observed})
    injected = {
        (rng.choice(observed)[0], *rng.choice(tables)) for _ in range(200)
    } - set(observed)
    combined = events.union(
        frame("user_name string, db_name string, table_name string", injected)
    )
    scores = peers.unusual_access_scores(
        combined.withColumn("allowed", lit(1))
    ).toPandas()
    is_injected = pd.Series(
        [row in injected for row in scores[columns].itertuples(index=False, name=None)]
    )
    assert compute_roc_auc(is_injected, scores.unusual_score) >= 0.85


def test_extracts_templates_from_log_messages(table):
    rng = Random(4)
    names = ["ann", "bob", "eve", "kim", "lee"]
    generators = {
        "block <*> sent to <*>": lambda: f"block b_{rng.random()}  sent to 10.0.0.{rng.randrange(99)}",
        "login of <*> refused": lambda: f"login of {rng.choice(names)} refused",
        "sha256 check passed": lambda: "sha256 check passed",
        "sha256 check failed": lambda: "sha256 check failed",
        "": lambda: rng.choice([None, "", " "]),
    }
    expected = list(enumerate(rng.choices(list(generators), k=300)))
    logs = table(
        "log_docs",
        [{"doc_id": n, "message": generators[template]()} for n, template in expected],
    )
    assert_rows(templates.assign_templates(logs).select("doc_id", "template"), expected)


def test_rare_truncated_lines_do_not_affect_common_templates(table):
    common = ["disk check on volume passed", "disk check on volume failed"]
    # These messages are intentionally truncated.
    truncated = [
        f"disk check on volume {fragment}"
        for fragment in ("pas", "pa", "pa", "fai", "fai", "f", "f")
    ]
    logs = table(
        "log_docs",
        [
            {"doc_id": n, "message": line}
            for n, line in enumerate(common * 500 + truncated)
        ],
    )
    counts = templates.assign_templates(logs).groupBy("template").count()
    assert_rows(
        counts, [(common[0], 500), (common[1], 500), ("disk check on volume <*>", 7)]
    )


def test_template_mining_covers_every_line_of_multiline_messages(table):
    trace = "".join(f"\r\n\tat frame {depth} of job" for depth in range(300))
    messages = [f"task {n} crashed badly{trace}\ncaused by disk {n}" for n in range(12)]
    logs = table(
        "log_docs",
        [{"doc_id": n, "message": message} for n, message in enumerate(messages)],
    )
    result = templates.assign_templates(logs).select(
        "template", "detail_templates", "line_count"
    )
    assert_rows(
        result,
        [("task <*> crashed badly", "at frame <*> of job\ncaused by disk <*>", 302)]
        * 12,
    )

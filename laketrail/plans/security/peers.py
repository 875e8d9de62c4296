"""Peer group analysis: group users by behaviour and score anomalous accesses."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expm1,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from laketrail.functions.events import (
    TABLE_KEY_COLUMNS,
    all_not_null,
    has_table,
    is_denied,
    is_write,
)
from laketrail.operators.joins import Lookup, lookup_join
from laketrail.session import checkpoint_rows, checkpoint_with_metrics

# Smoothing priors, weighted as one extra peer: the probability of using an arbitrary database, and of
# using a given table in a database already in use. They keep scores finite for tables no peer accesses.
UNRELATED_DATABASE_PROBABILITY = 0.1
SAME_DATABASE_PROBABILITY = 0.5
# A peer group of this size gets half the weight of a very large one.
PEER_GROUP_PRIOR_WEIGHT = 10


def behaviour_profiles(events: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute each user's share of writes, denials, night-time accesses and application accesses."""
    conditions = {
        "write_share": is_write(),
        "denied_share": is_denied(),
        "night_share": ~hour("event_time").between(6, 19),
        "app_share": col("app_id").isNotNull(),
    }
    total = count("*")
    return (
        events.filter(all_not_null("user_name", "event_time"))
        .groupBy("user_name")
        .agg(
            total.alias("event_count"),
            *(
                (count_if(cond) / total).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .filter(col("event_count") >= min_events)
    )


def behaviour_clusters(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the profiles' ``*_share`` columns."""
    profiles, row_count = checkpoint_with_metrics(profiles, count("*"))
    if row_count == 0:
        return profiles.withColumn("cluster_id", lit(0))
    feature_columns = [name for name in profiles.columns if name.endswith("_share")]
    features = profiles.withColumn("features", array_to_vector(array(*feature_columns)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_id"
    ).fit(features)
    return model.transform(features).drop("features")


def unusual_access_scores(
    events: DataFrame, num_table_hashes: int = 12, num_database_hashes: int = 4
) -> DataFrame:
    """Score each observed user-table pair by how likely similar users are to access that table.

    A user belongs to several peer groups (``circle``), each a weighted MinHash bucket over all their
    tables or all their databases: two users share a bucket with a probability equal to the similarity
    of their usage. Each group gives a leave-one-out estimate, the fraction of its other members who
    access the table, so a user's own access never counts as evidence. For the table or database that
    defines a group, the group's weight is scaled by that resource's share of the user's accesses.
    ``peer_likelihood`` is the weighted mean over the groups, and ``unusual_score`` is its surprisal
    in bits. Users are never compared pairwise.

    Loaders and crawlers access most tables. To compensate, a member who accesses ten times as many
    tables as the others contributes a tenth of the weight, and their own likelihood is that of at least
    one access in ten trials. The user's share of all tables is a lower bound on the likelihood.
    """
    access_counts = checkpoint_rows(
        events.filter(has_table() & col("user_name").isNotNull())
        .groupBy("user_name", *TABLE_KEY_COLUMNS)
        .agg(
            count("*").alias("access_count"),
            count_if(is_denied()).alias("denied_count"),
        )
    )
    # Normalise case so a common table is not scored as unusual when one service logs it in upper case.
    normalised = access_counts.withColumns(
        {"db": lower("db_name"), "table": lower("table_name")}
    )
    table_usage = checkpoint_rows(
        normalised.groupBy("user_name", "db", "table").agg(
            F.sum("access_count").alias("uses")
        )
    )
    memberships = Lookup.store(
        _peer_group_memberships(table_usage, num_table_hashes, num_database_hashes),
        ["user_name"],
    )

    peer_stats = memberships.join(normalised)
    for name, resource_keys in (
        ("database_votes", ["db"]),
        ("table_votes", ["db", "table"]),
    ):
        member_accesses = memberships.join(
            table_usage.select("user_name", *resource_keys).distinct()
        )
        weighted_counts = member_accesses.groupBy("circle", *resource_keys).agg(
            F.sum("weight").alias(name)
        )
        peer_stats = lookup_join(
            peer_stats, weighted_counts, ["circle", *resource_keys]
        )

    user_weight = col("weight")
    group_size = col("members")
    database_prob = (
        col("database_votes") - user_weight + UNRELATED_DATABASE_PROBABILITY
    ) / group_size
    table_prob = (
        col("table_votes") - user_weight + SAME_DATABASE_PROBABILITY * database_prob
    ) / group_size
    likelihood = -expm1(log1p(-table_prob) / user_weight)
    defines_group = col("circle").isin(xxhash64("db", "table"), xxhash64("db"))
    group_weight = (
        col("draws")
        * group_size
        / (group_size + PEER_GROUP_PRIOR_WEIGHT)
        * when(defines_group, col("share")).otherwise(1)
    )
    table_coverage = (F.max("own_tables") - 1) / max(
        1, table_usage.select("db", "table").distinct().count()
    )
    return (
        peer_stats.groupBy(*access_counts.columns)
        .agg(
            greatest(
                F.sum(group_weight * likelihood) / F.sum(group_weight), table_coverage
            ).alias("peer_likelihood")
        )
        .withColumn("unusual_score", -log2("peer_likelihood"))
    )


def _assign_peer_groups(
    table_usage: DataFrame, resource_id: Column, num_hashes: int
) -> DataFrame:
    """Return ``num_hashes`` rows of ``(user_name, circle, share)`` per user, using weighted MinHash.

    For each seed (``race``), a resource hashes to an exponential variate that is the same for all
    users. It is divided by the square root of the user's access count, and the resource with the
    minimum value identifies the peer group.
    """
    resource_usage = table_usage.groupBy("user_name", resource_id.alias("circle")).agg(
        F.sum("uses").alias("uses")
    )
    exp_variate = -log(
        (shiftrightunsigned(xxhash64("race", "circle"), 11) + 0.5) / 2.0**53
    )
    weighted_hash = exp_variate / sqrt("uses")
    return (
        resource_usage.withColumn("race", explode(lit(list(range(num_hashes)))))
        .groupBy("user_name", "race")
        .agg(
            min_by("circle", weighted_hash).alias("circle"),
            (min_by("uses", weighted_hash) / F.sum("uses")).alias("share"),
        )
        .drop("race")
    )


def _peer_group_memberships(
    table_usage: DataFrame, num_table_hashes: int, num_database_hashes: int
) -> DataFrame:
    """Return each user's peer groups, with the group size (``members``) and the user's ``weight``.

    ``draws`` is the number of hashes that assigned the user to the group.
    """
    memberships = checkpoint_rows(
        _assign_peer_groups(table_usage, xxhash64("db", "table"), num_table_hashes)
        .union(_assign_peer_groups(table_usage, xxhash64("db"), num_database_hashes))
        .groupBy("user_name", "circle", "share")
        .agg(count("*").alias("draws"))
        .join(
            table_usage.groupBy("user_name").agg(count("*").alias("own_tables")),
            "user_name",
        )
    )
    group_sizes = memberships.groupBy("circle").agg(
        count("*").alias("members"), F.sum("own_tables").alias("tables")
    )
    avg_peer_tables = try_divide(col("tables") - col("own_tables"), col("members") - 1)
    weight = least(avg_peer_tables / col("own_tables"), lit(1.0))
    return (
        lookup_join(memberships, group_sizes, ["circle"])
        .withColumn("weight", weight)
        .drop("tables")
    )

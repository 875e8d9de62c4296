"""Group co-occurrence operators that avoid enumerating all pairs in very large groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from laketrail.operators.graphs import DirectedEdges
from laketrail.operators.joins import Lookup, blocked_join, lookup_join
from laketrail.session import checkpoint_rows, rows_per_task


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return ``(a, b, shared, size_a, size_b)`` for items ``a < b`` that share at least two groups.

    ``memberships`` holds distinct ``(group, item)`` rows; an item's size is its number of groups.

    With groups ordered by size, such a pair always shares a group that is not the largest for
    either item. Each item's largest group is therefore excluded from candidate generation (prefix
    filtering: Chaudhuri, Ganti and Kaushik, 2006), so a group containing every item yields no
    candidates. Only the smaller of the two excluded groups can be shared; it is checked afterwards.
    """
    memberships = checkpoint_rows(memberships.toDF("group", "item"))
    with_group_sizes = lookup_join(
        memberships, memberships.groupBy("group").count(), ["group"], "inner"
    )
    item_stats = with_group_sizes.groupBy("item").agg(
        count("*").alias("size"), F.max(struct("count", "group")).alias("largest")
    )
    prefixes = checkpoint_rows(
        lookup_join(memberships, item_stats, ["item"], "inner")
        .filter(col("group") != col("largest.group"))
        .select("group", struct("item", "size", "largest"))
    )
    a_has_smaller_group = col("a.largest") <= col("b.largest")
    candidates = checkpoint_rows(
        blocked_join(
            prefixes.toDF("group", "a"), prefixes.toDF("group", "b"), ["group"]
        )
        .filter(col("a.item") < col("b.item"))
        .groupBy("a", "b")
        .count()
        .withColumn("group", least("a.largest", "b.largest")["group"])
        .withColumn(
            "item", when(a_has_smaller_group, col("b.item")).otherwise(col("a.item"))
        )
    )
    return (
        lookup_join(
            candidates, memberships.withColumn("left_out", lit(1)), ["group", "item"]
        )
        .select(
            col("a.item").alias("a"),
            col("b.item").alias("b"),
            (col("count") + coalesce("left_out", lit(0))).alias("shared"),
            col("a.size").alias("size_a"),
            col("b.size").alias("size_b"),
        )
        .filter(col("shared") >= 2)
    )


class GroupEdges:
    """Directed edges from each sender to every receiver in its groups, excluding self-loops.

    Both inputs hold distinct ``(group, node)`` rows and are read several times. Each pair has one
    edge, regardless of how many groups it shares.

    Regular groups are materialized as pairs. For skewed groups, which have too many pairs for one
    task, nodes with the same set of skewed groups form an equivalence class. Shares then propagate
    from senders to their class, between classes, and on to the receivers.
    """

    def __init__(self, senders: DataFrame, receivers: DataFrame) -> None:
        senders, receivers = senders.toDF("group", "sender"), receivers.toDF(
            "group", "receiver"
        )
        skewed_groups = Lookup.store(_find_skewed_groups(senders, receivers), ["group"])
        if skewed_groups.rows.isEmpty():
            routes = [(1, [_find_linked_pairs(senders, receivers)])]
        else:
            pairs = _find_linked_pairs(
                *(skewed_groups.join(df, "left_anti") for df in (senders, receivers))
            )
            skewed_memberships = (
                skewed_groups.join(df, "left_semi") for df in (senders, receivers)
            )
            routes = _build_signed_routes(checkpoint_rows(pairs), *skewed_memberships)
        self._routes = [
            (sign, [DirectedEdges.store(hop) for hop in hops]) for sign, hops in routes
        ]

    def spread(self, shares: DataFrame) -> DataFrame:
        """Return ``(node, share)`` rows that sum, per node, to the shares of its in-neighbours."""
        return reduce(
            DataFrame.union,
            (_propagate_shares(shares, sign, hops) for sign, hops in self._routes),
        )

    def degrees(self) -> DataFrame:
        """Return the out- and in-degree of every non-isolated node as ``(node, outgoing, incoming)``."""
        counts = []
        for sign, hops in self._routes:
            reversed_hops = [hop.turned() for hop in reversed(hops)]
            for direction, (first, *rest) in (
                ("incoming", hops),
                ("outgoing", reversed_hops),
            ):
                counts.append(
                    _propagate_shares(first.arrivals(), sign, rest).toDF(
                        "node", direction
                    )
                )
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
        ).fillna(0)
        totals = combined.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("outgoing", "incoming"))
        )
        return totals.filter(col("outgoing") + col("incoming") > 0)

    def receiver_sets(self) -> tuple[DataFrame, DataFrame]:
        """Return the ``(sender, set)`` and ``(set, receiver)`` mappings. Node ids must be integers.

        A sender's sets are disjoint and contain its out-neighbours, and possibly the sender itself.
        """
        (_, (direct,)), *other_routes = self._routes
        pairs = (
            direct.pairs()
            .toDF("sender", "receiver")
            .withColumn("set", array(col("sender").cast("long")))
        )
        sender_sets = pairs.select("sender", "set").distinct()
        set_members = pairs.select("set", "receiver")
        for _, (to_class, between_classes, from_class) in other_routes[:1]:
            class_edges = between_classes.pairs().toDF(
                "set", "other"
            ), from_class.pairs().toDF("other", "receiver")
            sender_sets = sender_sets.union(to_class.pairs())
            set_members = set_members.union(
                blocked_join(*class_edges, ["other"]).select("set", "receiver")
            )
        return sender_sets, set_members


def _find_linked_pairs(senders: DataFrame, receivers: DataFrame) -> DataFrame:
    pairs = blocked_join(senders, receivers, ["group"]).filter(
        col("sender") != col("receiver")
    )
    return pairs.select("sender", "receiver").distinct()


def _find_skewed_groups(senders: DataFrame, receivers: DataFrame) -> DataFrame:
    sender_roles = senders.select("group", lit(True).alias("sends"))
    roles = sender_roles.union(receivers.select("group", lit(False)))
    pair_count = count_if("sends").cast("double") * count_if(~col("sends"))
    group_sizes = roles.groupBy("group").agg(pair_count.alias("pairs"))
    return group_sizes.filter(
        col("pairs") > rows_per_task(senders.sparkSession)
    ).select("group")


def _build_signed_routes(
    pairs: DataFrame, senders: DataFrame, receivers: DataFrame
) -> list[tuple[int, list[DataFrame]]]:
    """Build ``(sign, hops)`` routes whose signed sum counts every linked pair exactly once.

    The routes are the regular ``pairs`` not also covered by a skewed group, the path through the
    equivalence classes, and a negative route that cancels the self-loops introduced by that path.
    """
    sender_classes, sender_groups = _build_equivalence_classes(senders, "sender")
    receiver_classes, receiver_groups = _build_equivalence_classes(
        receivers, "receiver"
    )
    keys = ["sender_class", "receiver_class"]
    class_edges = Lookup.store(
        blocked_join(sender_groups, receiver_groups, ["group"]).select(keys).distinct(),
        keys,
    )

    def with_classes(df: DataFrame) -> DataFrame:
        return receiver_classes.join(sender_classes.join(df), like=df)

    uncovered = class_edges.join(with_classes(pairs), "left_anti")
    self_pairs = sender_classes.rows.select("sender", col("sender").alias("receiver"))
    self_loops = class_edges.join(with_classes(self_pairs), "left_semi")
    class_members = receiver_classes.rows.select("receiver_class", "receiver")
    return [
        (1, [uncovered.select("sender", "receiver")]),
        (1, [sender_classes.rows, class_edges.rows, class_members]),
        (-1, [self_loops.select("sender", "receiver")]),
    ]


def _build_equivalence_classes(
    memberships: DataFrame, role: str
) -> tuple[Lookup, DataFrame]:
    """Return each node's class, identified by a 128-bit digest of its groups, and each group's classes."""
    digest = array(*(bit_xor(xxhash64(lit(seed), "group")) for seed in (0, 1)))
    classes = Lookup.store(
        memberships.groupBy(role).agg(digest.alias(f"{role}_class")), [role]
    )
    return classes, classes.join(memberships, "inner").drop(role).distinct()


def _propagate_shares(
    shares: DataFrame, sign: int, hops: Sequence[DirectedEdges]
) -> DataFrame:
    for index, hop in enumerate(hops):
        if index:
            shares = shares.groupBy("node").agg(F.sum("share").alias("share"))
        shares = hop.follow(shares)
    return shares.select("node", (sign * col("share")).alias("share"))

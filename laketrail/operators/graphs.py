"""Reachability, PageRank and connected components, implemented with iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration's work.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from laketrail.functions.statistics import estimate_total_bytes
from laketrail.operators.joins import Lookup
from laketrail.operators.skew import HotKeySalter
from laketrail.session import (
    write_bucketed_table,
    checkpoint_rows,
    checkpoint_with_metrics,
    max_broadcast_bytes,
    write_scratch_table,
)

# Propagates rows with a ``node`` column to each neighbour of that node.
TraversalStep = Callable[[DataFrame], DataFrame]


class DirectedEdges:
    """Directed edges backed by a materialized DataFrame with source and target columns, in that order.

    Edges too large to broadcast are partitioned once, on first traversal, with high-degree nodes
    salted. After that, only the rows joined to them are shuffled.
    """

    def __init__(self, edges: DataFrame, is_small: bool) -> None:
        self._links = edges.toDF("node", "_target")
        self._hubs = None if is_small else HotKeySalter.find(self._links, ["node"])

    @classmethod
    def store(cls, edges: DataFrame) -> DirectedEdges:
        """Checkpoint the edges and measure whether they are small enough to broadcast."""
        checkpointed, size_bytes = checkpoint_with_metrics(
            edges, estimate_total_bytes(edges)
        )
        return cls(checkpointed, size_bytes <= max_broadcast_bytes(edges.sparkSession))

    def turned(self) -> DirectedEdges:
        """Return the edges with their direction reversed."""
        return DirectedEdges(
            self._links.select("_target", "node"), is_small=self._hubs is None
        )

    def arrivals(self) -> DataFrame:
        """Return ``(node, share)``, where ``share`` is the node's in-degree."""
        return self._links.groupBy("_target").count().toDF("node", "share")

    def follow(self, df: DataFrame) -> DataFrame:
        """Emit each row once per outgoing edge of its ``node``, replacing ``node`` with the edge's target."""
        if self._hubs is None:
            joined = df.join(broadcast(self._links), "node")
        else:
            joined = self._hubs.replicate(df, "_salt").join(
                self._partitioned, ["node", "_salt"]
            )
        return joined.withColumn("node", col("_target")).select(df.columns)

    def pairs(self) -> DataFrame:
        """Return the edges as a two-column DataFrame."""
        return self._links

    @cached_property
    def _partitioned(self) -> DataFrame:
        return write_bucketed_table(
            self._hubs.scatter(self._links, "_salt", by=["_target"]),
            ["node", "_salt"],
            "links",
        )


def compute_hop_distances(origins: DataFrame, step: TraversalStep) -> DataFrame:
    """Run breadth-first search from the distinct ``origin``s and return all reachable ``(origin, node, hops)``.

    Each hop checkpoints only the newly visited nodes.
    """
    visited = frontier = checkpoint_rows(
        origins.selectExpr("origin", "origin AS node", "0 AS hops")
    )
    for hops in count(1):
        unvisited = (
            step(frontier.drop("hops"))
            .distinct()
            .join(visited, ["origin", "node"], "left_anti")
        )
        frontier, frontier_size = checkpoint_with_metrics(
            unvisited.withColumn("hops", lit(hops)), F.count("*")
        )
        if not frontier_size:
            break
        visited = visited.union(frontier)
    return visited


def page_rank(
    nodes: DataFrame, step: TraversalStep, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank as ``(node, score)`` for ``nodes``, whose ``degree`` column is the out-degree.

    ``step`` propagates ``(node, share)`` rows along outgoing edges. Dangling nodes (degree 0)
    distribute their score over all nodes, so scores always sum to 1.
    """
    nodes, num_nodes, num_dangling = checkpoint_with_metrics(
        nodes.select("node", "degree"), F.count("*"), count_if(col("degree") == 0)
    )
    uniform_score = 1 / max(num_nodes, 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    dangling_mass = num_dangling * uniform_score
    for _ in range(iterations):
        contributions = scores.filter(col("degree") > 0).select(
            "node", (col("score") / col("degree")).alias("share")
        )
        base_score = (1 - damping + damping * dangling_mass) * uniform_score
        updated = (
            nodes.withColumn("share", lit(0.0))
            .unionByName(step(contributions), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("degree").alias("degree"),
                (base_score + damping * F.sum("share")).alias("score"),
            )
        )
        dangling_sum = F.sum(when(col("degree") == 0, col("score")))
        scores, dangling_mass = checkpoint_with_metrics(
            updated, coalesce(dangling_sum, lit(0.0))
        )
    return scores.select("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint in ``edges``, a two-column undirected edge list.

    Each iteration rehashes the nodes, assigns each to the lowest-hashed member of its neighbourhood,
    and contracts the graph. This shrinks it by a constant factor, so even a long chain takes
    a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each component is identified by one of its nodes.
    """
    # Use tables instead of checkpoints: a checkpoint inherits its plan's size estimate, and these
    # self-joins would cube that estimate in every iteration.
    edges = write_scratch_table(edges.toDF("node", "other"), "edges")
    contractions = []
    for seed in count():
        leaders = Lookup.store(_select_leaders(edges, seed), ["node"])
        contractions.append(leaders)
        edges = write_scratch_table(_contract_edges(edges, leaders), "edges")
        if edges.isEmpty():
            break

    components = contractions.pop()
    for leaders in reversed(contractions):
        joined = components.join(leaders.rows.toDF("member", "node"))
        resolved = joined.select("member", coalesce("leader", "node")).toDF(
            "node", "leader"
        )
        # These rows have the same nodes as ``leaders``, so its measured size still applies.
        components = Lookup(resolved, ["node"], leaders.is_small)
    return components.rows.toDF("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [col(name) for name in edges.columns]
    priorities = [
        struct(xxhash64(lit(seed), node).alias("lot"), node.alias("id"))
        for node in endpoints
    ]
    return (
        edges.select(
            explode(array(*endpoints)).alias("node"), least(*priorities).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, dropping self-loops and duplicates."""
    half_contracted = (
        leaders.join(edges).select("other", "leader").toDF("node", "other")
    )
    return (
        leaders.join(half_contracted, like=edges.select(col("other").alias("node")))
        .filter(col("leader") != col("other"))
        .select(
            least("leader", "other").alias("node"),
            greatest("leader", "other").alias("other"),
        )
        .distinct()
    )

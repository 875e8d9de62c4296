"""Test graph operators against brute-force reference results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from laketrail.operators.graphs import (
    DirectedEdges,
    connected_components,
    page_rank,
    compute_hop_distances,
)
from laketrail.operators.overlaps import GroupEdges, find_cooccurring_pairs
from tests.helpers import (
    LARGE_SCALE_SETTINGS,
    assert_rows,
    physical_plan,
    collect_rows,
    settings,
)


def generate_memberships(seed):
    """Return skewed (group, node) pairs: 18 of 24 nodes in group 0, 9 in group 1, and 1-3 in each other group."""
    rng = Random(seed)
    sizes = [18, 9, *(rng.randint(1, 3) for _ in range(15))]
    return [
        (group, node)
        for group, size in enumerate(sizes)
        for node in rng.sample(range(24), size)
    ]


def test_connected_components_of_long_chain_star_and_pair(frame):
    chain = Random(1).sample(range(120), 120)
    star, pair = range(200, 240), (300, 301)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in star), pair, pair[::-1]]
    components = connected_components(frame("a int, b int", edges)).groupBy("component")
    members = collect_rows(components.agg(sort_array(collect_list("node"))))
    assert sorted(nodes for _, nodes in members) == [
        sorted(chain),
        list(star),
        list(pair),
    ]


def test_hop_distances_use_shortest_paths_and_terminate_on_cycles(frame, any_size):
    hub_edges = [(3, leaf) for leaf in range(10, 30)]
    edges = DirectedEdges.store(
        frame("a int, b int", [(1, 2), (2, 3), (1, 3), (3, 1), (4, 1), *hub_edges])
    )
    distances = compute_hop_distances(frame("origin int", [(1,), (9,)]), edges.follow)
    assert_rows(
        distances,
        [
            (9, 9, 0),
            (1, 1, 0),
            (1, 2, 1),
            (1, 3, 1),
            *((1, leaf, 2) for _, leaf in hub_edges),
        ],
    )


def test_traversal_does_not_shuffle_large_edge_table(spark, frame):
    with settings(spark, LARGE_SCALE_SETTINGS):
        neighbours = DirectedEdges.store(
            frame("a int, b int", [(1, 2), (2, 3)])
        ).follow(frame("node int", [(1,)]))
        assert physical_plan(neighbours).count(") Exchange") == 1
        assert_rows(neighbours, [(2,)])


def test_page_rank_redistributes_dangling_node_scores(frame):
    adjacency = {0: [1, 2], 1: [2], 2: [0, 3], 3: [], 4: [3]}
    scores = dict.fromkeys(adjacency, 0.2)
    for _ in range(4):
        contributions = Counter()
        for node, score in scores.items():
            for target in adjacency[node] or adjacency:
                contributions[target] += score / len(adjacency[node] or adjacency)
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in adjacency}

    edges = DirectedEdges.store(
        frame("a int, b int", [(a, b) for a in adjacency for b in adjacency[a]])
    )
    nodes = frame(
        "node int, degree bigint",
        [(node, len(targets)) for node, targets in adjacency.items()],
    )
    assert dict(collect_rows(page_rank(nodes, edges.follow, 4, 0.85))) == pytest.approx(
        scores
    )


def test_finds_pairs_cooccurring_in_multiple_groups(frame, any_size):
    memberships = generate_memberships(2)
    groups = {
        node: {group for group, member in memberships if member == node}
        for _, node in memberships
    }
    expected = [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in combinations(sorted(groups), 2)
        if len(groups[a] & groups[b]) >= 2
    ]
    assert_rows(
        find_cooccurring_pairs(frame("group int, item int", memberships)), expected
    )


def test_group_edges_deduplicate_pairs_sharing_multiple_groups(frame, any_size):
    sources = generate_memberships(3)
    targets = generate_memberships(4)
    pairs = {
        (a, b)
        for group_a, a in sources
        for group_b, b in targets
        if group_a == group_b and a != b
    }
    edges = GroupEdges(
        frame("group int, node int", sources), frame("group int, node int", targets)
    )

    out_degree = Counter(a for a, _ in pairs)
    in_degree = Counter(b for _, b in pairs)
    assert_rows(
        edges.degrees(),
        [(node, out_degree[node], in_degree[node]) for node in out_degree | in_degree],
    )
    contributions = edges.spread(
        frame("node int, share bigint", [(node, 2**node) for node in range(24)])
    )
    totals = (
        contributions.groupBy("node")
        .agg(F.sum("share").alias("total"))
        .filter("total != 0")
    )
    assert_rows(
        totals, [(node, sum(2**a for a, b in pairs if b == node)) for node in in_degree]
    )

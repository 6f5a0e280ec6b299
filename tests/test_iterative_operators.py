"""Tests for graph operators and k-means clustering."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest
from pytest import approx

from tests.graphs import assert_valid_communities, exact_page_rank
from tests.support import rows, table
from wardmetrics.operators import components
from wardmetrics.operators.communities import find_communities
from wardmetrics.operators.components import connected_components
from wardmetrics.operators.kmeans import refine_clusters
from wardmetrics.operators.pagerank import page_rank


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 40))]
    edges += [(2, 1), (1, 2), (7, 7), (8, None)]
    result = connected_components(table(spark, edges, "a int, b int"), "a", "b")
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys([50, *range(10, 40)], 10)
        | {1: 1, 2: 1}
    )
    assert rows(result) == sorted(expected.items())


def test_connected_components_of_sorted_chain_with_duplicate_edges(spark):
    edges = [(node, node + 1) for node in range(40)] * 3
    result = connected_components(table(spark, edges, "a int, b int"), "a", "b")
    assert rows(result) == [(node, 0) for node in range(41)]


@pytest.mark.parametrize(
    "edges, passes",
    [
        ([(0, leaf) for leaf in range(1, 30)], 1),
        (list(combinations(range(30), 2)), 1),
        ([(29, leaf) for leaf in range(29)], 2),
    ],
    ids=["star around the least node", "clique", "star around the greatest node"],
)
def test_typical_duplicate_clusters_converge_in_few_iterations(spark, edges, passes):
    with patch.object(
        components, "_choose_leaders", wraps=components._choose_leaders
    ) as spy:
        result = connected_components(table(spark, edges, "a int, b int"), "a", "b")
    assert rows(result) == [(node, 0) for node in range(30)]
    assert spy.call_count == passes


def test_page_rank_with_dangling_node(spark):
    edges = list(zip("aabbce", "bcadda", [3, 1, 1, 4, 2, 1], strict=True))
    graph = table(spark, edges, "source string, target string, weight long")
    result = page_rank(graph)
    assert dict(rows(result)) == approx(exact_page_rank(edges), abs=1e-11)


def test_communities_recover_two_cliques_from_poor_initial_labels(spark):
    edges = [
        (a, b, 5)
        for clique in ("abcd", "wxyz")
        for a in clique
        for b in clique
        if a < b
    ]
    edges += [("d", "w", 1), ("p", "q", 1)]
    initial_labels = dict(zip("abcdwxyzpq", "1122233333", strict=True))
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    result = find_communities(
        table(spark, symmetric_edges, "node string, other string, weight long"),
        table(spark, initial_labels.items(), "node string, community string"),
    )
    communities = dict(rows(result))
    assert "".join(communities[node] for node in initial_labels) == "aaaawwwwpp"
    assert_valid_communities(edges, communities, initial_labels)


def test_low_weight_node_joins_community_with_strongest_edge(spark):
    edges = [("a", "b", 100_000), ("c", "d", 100_000), ("a", "x", 1), ("c", "x", 3)]
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    result = find_communities(
        table(spark, symmetric_edges, "node string, other string, weight long"),
        table(
            spark, zip("abcdx", "11221", strict=True), "node string, community string"
        ),
    )
    assert "".join(community for _, community in rows(result)) == "aaccc"


def test_empty_graphs_return_empty_results(spark):
    graph = table(spark, [], "source string, target string, weight long")
    initial_labels = table(spark, [], "node string, community string")
    assert page_rank(graph).isEmpty()
    assert connected_components(graph, "source", "target").isEmpty()
    assert find_communities(
        graph.toDF("node", "other", "weight"), initial_labels
    ).isEmpty()


@pytest.mark.parametrize(
    "positions, expected",
    [
        ([0.0, 0.2, 5.0, 5.2, 9.0], [[0.0, 0.2], [5.0, 5.2], [9.0]]),
        ([0.1, 0.1, 0.1, 0.7], [[0.1, 0.1, 0.1], [0.7]]),
    ],
    ids=["missing groups are seeded", "fewer distinct points than groups"],
)
def test_kmeans_from_single_initial_cluster(spark, positions, expected):
    points = table(
        spark, [([x], 0) for x in positions], "features array<double>, group int"
    )
    clusters = {}
    for (position,), cluster_id in rows(
        refine_clusters(points, 3), "features", "group"
    ):
        clusters.setdefault(cluster_id, []).append(position)
    assert list(clusters.values()) == expected

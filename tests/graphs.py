"""Brute-force reference graph operators over (source, target, weight) edge lists."""

from itertools import combinations

import numpy as np


def _matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    return nodes, weights


def exact_page_rank(edges) -> dict:
    nodes, weights = _matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    n_nodes = len(nodes)
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions.T, np.full(n_nodes, 0.15 / n_nodes)
    )
    return dict(zip(nodes, scores, strict=True))


def assert_valid_communities(edges, communities: dict, start: dict) -> None:
    """Assert that communities are connected, labelled by their smallest node and locally optimal.

    Modularity must be non-negative and at least that of ``start``. Moving a node or merging two
    communities must not improve it beyond a small tolerance.
    """
    nodes, weights = _matrix(edges)
    assert sorted(communities) == nodes
    weights = (weights + weights.T) / (2 * weights.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    labels = np.array([nodes.index(communities[node]) for node in nodes])
    score = compute_modularity(labels)
    assert (
        score
        >= max(0, compute_modularity(np.array([start[node] for node in nodes]))) - 1e-12
    )
    for label_a, label_b in combinations(set(labels), 2):
        assert (
            compute_modularity(np.where(labels == label_a, label_b, labels))
            <= score + 1e-4
        )
    for label in set(labels):
        members = np.flatnonzero(labels == label)
        assert members[0] == label
        adjacency = (weights + np.eye(len(nodes)))[np.ix_(members, members)] > 0
        assert np.linalg.matrix_power(adjacency, len(members)).all()
        for node in range(len(nodes)):
            candidate_labels = np.where(np.arange(len(nodes)) == node, label, labels)
            assert compute_modularity(candidate_labels) <= score + 1e-4

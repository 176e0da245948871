"""Tests for vectorized tree scoring, checked against row-by-row traversal."""

import math

import numpy as np

from playlens.learning.models import TreeEnsemble


def random_tree(rng, depth):
    if depth == 0:
        return float(rng.random()) / 10
    return [
        int(rng.integers(4)),
        float(rng.integers(8)),
        *(random_tree(rng, depth - 1) for _ in range(2)),
    ]


def walk(node, row):
    return (
        node
        if isinstance(node, float)
        else walk(node[2 if row[node[0]] <= node[1] else 3], row)
    )


def test_scoring_matches_traversal_without_per_node_feature_reads():
    rng, feature_reads = np.random.default_rng(5), []

    class ReadTrackingList(list):
        def __getitem__(self, index):
            feature_reads.append(index)
            return super().__getitem__(index)

    trees = [random_tree(rng, depth) for depth in (0, 1, 5, 5, 8)]
    pairwise_feature = rng.choice([*range(-1, 9), 2.5, math.nan], (20, 30))
    features = [pairwise_feature, rng.uniform(0, 8, (20, 1)), rng.random(30) < 0.5, 3.0]
    reference_score = np.vectorize(lambda *row: sum(walk(tree, row) for tree in trees))

    with np.errstate(invalid="ignore"):
        np.testing.assert_allclose(
            TreeEnsemble(trees).evaluate(ReadTrackingList(features)),
            reference_score(*features),
            rtol=1e-14,
        )
    assert len(feature_reads) <= 2 * len(features)


def test_leaf_only_trees_sum_leaf_values():
    assert TreeEnsemble([0.25, 0.5]).evaluate([np.zeros(3)]) == 0.75

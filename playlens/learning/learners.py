"""Supported model types. Each is fitted with MLlib on rows containing a label and the array of encoded inputs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.errors import ParameterError, TrainingError
from playlens.learning.classifier import ENCODED_INPUTS_COLUMN
from playlens.learning.models import (
    Logistic,
    Model,
    Tree,
    TreeEnsemble,
    build_logistic_terms,
)
from playlens.sources.schemas import LABEL

# A learner takes the training rows and the number of inputs.
Learner = Callable[[DataFrame, int], Model]

FIT_SEED = 42
# Partial gradients are summed in task completion order, so the last digits of the weights are nondeterministic.
_WEIGHT_DECIMALS = 6
_TREE_NODE_PATTERN = re.compile(
    r"If \(feature (?P<number>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


def fit_logistic(rows: DataFrame, n_inputs: int, cube_roots: bool = True) -> Logistic:
    """Fit a ridge logistic regression. Cube roots compress the long tails of playtimes, votes and counts."""
    terms = f"array({', '.join(build_logistic_terms(ENCODED_INPUTS_COLUMN, n_inputs, cube_roots))})"
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        _to_feature_vectors(rows, n_inputs, terms)
    )
    if not math.isfinite(model.intercept):
        raise TrainingError(
            "Both classes are needed, but the rows of a fit all have the same label."
        )
    weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
    return Logistic(weights, round(model.intercept, _WEIGHT_DECIMALS), cube_roots)


def fit_tree(rows: DataFrame, n_inputs: int) -> TreeEnsemble:
    """Fit a decision tree. On a 0/1 label, a regression tree splits like a Gini tree and predicts probabilities."""
    model = DecisionTreeRegressor(maxDepth=5, seed=FIT_SEED).fit(
        _to_feature_vectors(rows, n_inputs)
    )
    return TreeEnsemble([_parse_tree(model, 1.0)])


def fit_forest(rows: DataFrame, n_inputs: int) -> TreeEnsemble:
    """Fit a random forest of regression trees, as used in ``fit_tree``."""
    n_trees = 16
    model = RandomForestRegressor(numTrees=n_trees, maxDepth=5, seed=FIT_SEED).fit(
        _to_feature_vectors(rows, n_inputs)
    )
    return TreeEnsemble([_parse_tree(tree, 1 / n_trees) for tree in model.trees])


def fit_boosted_trees(rows: DataFrame, n_inputs: int) -> TreeEnsemble:
    """Fit gradient-boosted trees. Tree weights are doubled because MLlib's margin is half the log odds."""
    model = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=FIT_SEED).fit(
        _to_feature_vectors(rows, n_inputs)
    )
    trees = [
        _parse_tree(tree, 2 * weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    return TreeEnsemble(trees, log_odds=True)


LEARNERS: dict[str, Learner] = {
    "logistic": fit_logistic,
    "decision_tree": fit_tree,
    "random_forest": fit_forest,
    "boosted_trees": fit_boosted_trees,
}


def get_learners(names: Sequence[str]) -> dict[str, Learner]:
    """Look up ``LEARNERS`` by name. At least one name is required."""
    if not names or not set(names) <= set(LEARNERS):
        raise ParameterError(
            f"Choose models among {', '.join(LEARNERS)}, not {list(names)}."
        )
    return {name: LEARNERS[name] for name in names}


def _to_feature_vectors(
    rows: DataFrame, n_inputs: int, array_sql: str = ENCODED_INPUTS_COLUMN
) -> DataFrame:
    features = array_to_vector(F.expr(array_sql)).alias(
        "features", metadata={"ml_attr": {"num_attrs": n_inputs}}
    )
    return rows.select(F.col(LABEL).cast("double").alias("label"), features)


def _parse_tree(model: DecisionTreeRegressionModel, scale: float) -> Tree:
    """Parse a tree from ``toDebugString``, which lists the nodes in pre-order and is PySpark's only view of them."""

    def parse_subtree(nodes: Iterator[re.Match]) -> Tree:
        node = next(nodes)
        if node["value"] is not None:
            return float(node["value"]) * scale
        return [
            int(node["number"]),
            float(node["threshold"]),
            parse_subtree(nodes),
            parse_subtree(nodes),
        ]

    matches = list(_TREE_NODE_PATTERN.finditer(model.toDebugString))
    if len(matches) != model.numNodes:
        raise TrainingError(
            f"Read {len(matches)} of a tree's {model.numNodes} nodes. This PySpark describes them anew."
        )
    return parse_subtree(iter(matches))

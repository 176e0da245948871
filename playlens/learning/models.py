"""Parameters of models fitted with MLlib.

MLlib cannot be called inside a task, which is where candidates are ranked without materializing a row for each, so
fitted models are stored as plain numbers. Each model computes the positive-class probability in two ways: ``formula``
builds a SQL expression over an array of inputs, and ``evaluate`` takes one broadcastable NumPy array per input.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np

from playlens.functions.numeric import double_array_sql, double_literal, int_array_sql

Values = float | np.ndarray
# A leaf value, or ``[feature index, threshold, left subtree (<= threshold), right subtree (> threshold)]``.
Tree = float | list

_LEAF_BITS = np.uint32(1) << np.arange(32, dtype=np.uint32)
_N_EXPONENTS = 256


@dataclass(frozen=True)
class Logistic:
    """Logistic regression model. If ``cube_roots`` is set, inputs are cube-root transformed."""

    weights: Sequence[float]
    intercept: float
    cube_roots: bool = False
    kind: str = field(default="logistic", init=False)

    def formula(self, inputs: str) -> str:
        terms = build_logistic_terms(inputs, len(self.weights), self.cube_roots)
        products = (
            f"{double_literal(weight)} * {term}"
            for weight, term in zip(self.weights, terms)
        )
        return _sigmoid_formula(" + ".join([double_literal(self.intercept), *products]))

    def evaluate(self, inputs: Sequence[Values]) -> Values:
        terms = map(_cube_root, inputs) if self.cube_roots else inputs
        return _sigmoid(
            _sum_smallest_first(
                self.intercept,
                (weight * term for weight, term in zip(self.weights, terms)),
            )
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """Additive ensemble of decision trees. The sum is a probability, or a logit if ``log_odds`` is set."""

    trees: Sequence[Tree]
    log_odds: bool = False
    kind: str = field(default="trees", init=False)

    def formula(self, inputs: str) -> str:
        total = _tree_sum_formula(self.trees, inputs)
        return (
            _sigmoid_formula(total)
            if self.log_odds
            else f"least(1D, greatest(0D, {total}))"
        )

    def evaluate(self, inputs: Sequence[Values]) -> Values:
        """Score by masking out leaves per feature until one per tree remains (Lucchese et al. 2015, "QuickScorer")."""
        leaf_mask, leaf_values, splits = self._leaf_tables
        for feature_idx in sorted(splits, key=lambda idx: np.size(inputs[idx])):
            thresholds, masks = splits[feature_idx]
            leaf_mask = (
                masks.take(thresholds.searchsorted(inputs[feature_idx]), axis=0)
                & leaf_mask
            )
        total = leaf_values.take(
            _set_bit_index(leaf_mask) + _N_EXPONENTS * np.arange(len(leaf_values))
        ).sum(axis=-1)
        return _sigmoid(total) if self.log_odds else np.clip(total, 0, 1)

    @cached_property
    def _leaf_tables(
        self,
    ) -> tuple[np.ndarray, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """Build lookup tables that encode leaves as bits of 32-bit words. A large tree spans several words.

        Returns the bitmask of all leaves, the leaf values indexed by word and ``_set_bit_index``, and, for each
        feature, its sorted thresholds and the bitmask of reachable leaves in each interval they define.
        """
        word_size = len(_LEAF_BITS)
        tree_leaves = [list(_iter_leaves(tree)) for tree in self.trees]
        words = [
            leaves[start : start + word_size]
            for leaves in tree_leaves
            for start in range(0, len(leaves), word_size)
        ]
        full_mask = np.array([2 ** len(leaves) - 1 for leaves in words], np.uint32)
        conditions = {
            (feature_idx, threshold)
            for leaves in words
            for _, path in leaves
            for feature_idx, threshold, _ in path
        }
        leaf_values = np.zeros((len(words), _N_EXPONENTS))
        splits = {}
        for feature_idx in {idx for idx, _ in conditions}:
            thresholds = np.sort(
                [threshold for idx, threshold in conditions if idx == feature_idx]
            )
            splits[feature_idx] = thresholds, np.tile(
                full_mask, (len(thresholds) + 1, 1)
            )
        for word_idx, leaves in enumerate(words):
            leaf_values[word_idx, _set_bit_index(_LEAF_BITS[: len(leaves)])] = [
                value for value, _ in leaves
            ]
            for bit, (_, path) in zip(_LEAF_BITS, leaves):
                for feature_idx, threshold, is_left in path:
                    thresholds, masks = splits[feature_idx]
                    right_start = thresholds.searchsorted(threshold) + 1
                    masks[
                        slice(right_start, None) if is_left else slice(right_start),
                        word_idx,
                    ] &= ~bit
        return full_mask, leaf_values, splits


@dataclass(frozen=True)
class StackedEnsemble:
    """Bagged base models, combined by a second-level model over the mean probability of each bag."""

    bags: Sequence[Sequence[Model]]
    second_level: Logistic
    kind: str = field(default="stack", init=False)

    def formula(self, inputs: str) -> str:
        means = ", ".join(
            mean_formula([model.formula("_row") for model in bag]) for bag in self.bags
        )
        return _let_formula(
            "_row",
            inputs,
            _let_formula(
                "_means", f"array({means})", self.second_level.formula("_means")
            ),
        )

    def evaluate(self, inputs: Sequence[Values]) -> Values:
        return self.second_level.evaluate(self.bag_means(inputs))

    def bag_means(self, inputs: Sequence[Values]) -> list[Values]:
        """Return the mean probability of the base models in each bag."""
        return [
            sum(model.evaluate(inputs) for model in bag) / len(bag) for bag in self.bags
        ]


Model = Logistic | TreeEnsemble | StackedEnsemble


def model_from_dict(model_dict: dict[str, Any]) -> Model:
    """Deserialize a model from the output of ``dataclasses.asdict``."""
    if model_dict["kind"] == "stack":
        bags = [[model_from_dict(model) for model in bag] for bag in model_dict["bags"]]
        return StackedEnsemble(bags, model_from_dict(model_dict["second_level"]))
    parameters = {name: value for name, value in model_dict.items() if name != "kind"}
    return {"logistic": Logistic, "trees": TreeEnsemble}[model_dict["kind"]](
        **parameters
    )


def build_logistic_terms(inputs: str, n_inputs: int, cube_roots: bool) -> list[str]:
    """Build the SQL expression for the term that each ``Logistic`` weight multiplies."""
    return [
        f"cbrt({inputs}[{i}])" if cube_roots else f"{inputs}[{i}]"
        for i in range(n_inputs)
    ]


def mean_formula(exprs: Sequence[str]) -> str:
    """Build a SQL expression for the mean of ``exprs``."""
    return f"(({' + '.join(exprs)}) / {len(exprs)})"


def _iter_leaves(node: Tree, path: tuple = ()) -> Iterator[tuple[float, tuple]]:
    """Yield each leaf's value and its decision path as ``(feature index, threshold, is_left)`` tuples."""
    if isinstance(node, float):
        yield node, path
        return
    feature_idx, threshold, left, right = node
    yield from _iter_leaves(left, (*path, (feature_idx, threshold, True)))
    yield from _iter_leaves(right, (*path, (feature_idx, threshold, False)))


def _set_bit_index(words: np.ndarray) -> np.ndarray:
    """Return the biased float32 exponent of each word, which identifies its single set bit, or 0 if no bit is set."""
    return words.astype(np.float32).view(np.int32) >> 23


def _tree_sum_formula(trees: Sequence[Tree], inputs: str) -> str:
    """Build SQL that sums the trees by traversing flattened node arrays, in which each leaf points to itself.

    Written as nested conditionals, an ensemble would exceed the JVM's size limit for compiled methods.
    """
    nodes = []

    def add_subtree(node: Tree) -> tuple[int, int]:
        """Append a subtree to ``nodes`` and return its root index and depth."""
        if isinstance(node, float):
            nodes.append((0, node, len(nodes), len(nodes)))
            return len(nodes) - 1, 0
        feature_idx, threshold, *subtrees = node
        child_indices, depths = zip(*map(add_subtree, subtrees))
        nodes.append((feature_idx, threshold, *child_indices))
        return len(nodes) - 1, max(depths) + 1

    roots, depths = zip(*map(add_subtree, trees))
    feature_indices, values, left_children, right_children = zip(*nodes)
    value = f"{double_array_sql(values)}[_node]"
    next_node = f"IF(_inputs[{int_array_sql(feature_indices)}[_node]] <= {value}, {int_array_sql(left_children)}[_node], {int_array_sql(right_children)}[_node])"
    leaf_value = f"aggregate(array_repeat(0, {max(depths)}), _root, (_node, _level) -> {next_node}, _node -> {value})"
    total = (
        f"aggregate({int_array_sql(roots)}, 0D, (_sum, _root) -> _sum + {leaf_value})"
    )
    return _let_formula("_inputs", inputs, total)


def _let_formula(name: str, value: str, formula: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``formula``."""
    return f"transform(array({value}), {name} -> {formula})[0]"


def _sigmoid_formula(margin: str) -> str:
    return f"(1 / (1 + exp(-({margin}))))"


def _cube_root(value: Values) -> Values:
    if not isinstance(value, np.ndarray):
        return math.cbrt(value)
    return value if value.dtype == bool else np.cbrt(value)


def _sigmoid(margin: Values) -> Values:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def _sum_smallest_first(start: float, terms: Iterable[Values]) -> Values:
    """Sum terms in ascending order of array size, so that small terms do not each cost a pass over a large array."""
    return sum(sorted(terms, key=np.size), start)

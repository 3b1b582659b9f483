"""Gradient-boosted trees for binary classification, using only DataFrame functions.

Training computes gradient histograms in one aggregation per tree level. The fitted trees compile
to a SQL expression, so scoring stays inside Spark's generated code.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from patentloom.operators.scratch import materialize

BINS = 32
L2_PENALTY = 1.0
MIN_GAIN = 0.5

# Maps (node, feature) to a list of (bin index, gradient sum, Hessian sum).
Histograms = dict[tuple[int, str], list[tuple[int, float, float]]]


@dataclass
class Tree:
    """A binary decision tree rooted at node 1.

    Node `n` routes values at or below its threshold to `2n` and all others to `2n + 1`.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_to_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_to_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_to_sql, 2 * node)
        right = self.sql(leaf_to_sql, 2 * node + 1)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"

    def value_sql(self) -> str:
        return self.sql(lambda node: f"{self.values[node]!r}D")


@dataclass
class BoostedTrees:
    intercept: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from each row's feature columns."""
        margin = " + ".join(
            [f"{self.intercept!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({margin})))")


def fit_trees(
    sample: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Minimise the logistic loss by Newton boosting, stopping early if no split has enough gain.

    Args:
        sample: training data of bounded size, with finite numeric features and a boolean label.
    """
    columns = [col(name).cast("double") for name in (*features, label)]
    sample = materialize(sample.select(*columns), "examples").coalesce(1)
    quantiles = [i / BINS for i in range(1, BINS)]
    row_count, positive_count, *bin_edges = sample.agg(
        count("*"),
        F.sum(label),
        *[percentile_approx(name, quantiles) for name in features],
    ).first()
    if not row_count:
        return BoostedTrees(0.0)
    thresholds = {
        name: sorted(set(values))
        for name, values in zip(features, bin_edges, strict=True)
    }
    bin_exprs = [
        f"'{name}', {_bin_sql(name, values)}" for name, values in thresholds.items()
    ]
    binned = sample.withColumn("_bins", expr(f"map({', '.join(bin_exprs)})"))
    binned = materialize(binned, "binned").coalesce(1)

    model = BoostedTrees(
        math.log((positive_count + 0.5) / (row_count - positive_count + 0.5))
    )
    for _ in range(trees):
        tree = Tree()
        for _ in range(depth):
            histograms = _compute_histograms(binned, label, model, tree)
            if not _split_leaves(tree, histograms, thresholds, learning_rate):
                break
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _bin_sql(feature: str, thresholds: list[float]) -> str:
    literals = ", ".join(f"{threshold!r}D" for threshold in thresholds)
    return f"size(filter(array({literals}), threshold -> threshold < `{feature}`))"


def _compute_histograms(
    binned: DataFrame, label: str, model: BoostedTrees, tree: Tree
) -> Histograms:
    bin_sums = (
        binned.select(
            model.probability().alias("p"), label, "_bins", expr(tree.sql(str))
        )
        .toDF("p", "label", "bins", "node")
        .selectExpr("p", "label", "node", "explode(bins) AS (feature, bin)")
        .groupBy("node", "feature", "bin")
        .agg(expr("sum(p - label)"), expr("sum(p * (1 - p))"))
    )
    histograms: Histograms = defaultdict(list)
    for node, feature, *entry in sorted(bin_sums.collect()):
        histograms[node, feature].append(tuple(entry))
    return histograms


def _split_leaves(
    tree: Tree,
    histograms: Histograms,
    thresholds: dict[str, list[float]],
    learning_rate: float,
) -> bool:
    """Apply each leaf's best split if its gain exceeds `MIN_GAIN`. Return True if any was split."""
    best_gains: dict[int, float] = {}
    for (node, feature), bins in histograms.items():
        gradient = sum(entry[1] for entry in bins)
        hessian = sum(entry[2] for entry in bins)
        left = (0.0, 0.0)
        for bin_index, bin_gradient, bin_hessian in bins[:-1]:
            left = (left[0] + bin_gradient, left[1] + bin_hessian)
            right = (gradient - left[0], hessian - left[1])
            gain = round(
                _loss_reduction(*left)
                + _loss_reduction(*right)
                - _loss_reduction(gradient, hessian),
                6,
            )
            if gain > best_gains.get(node, MIN_GAIN):
                best_gains[node] = gain
                tree.splits[node] = (feature, thresholds[feature][bin_index])
                tree.values[2 * node] = learning_rate * _newton_step(*left)
                tree.values[2 * node + 1] = learning_rate * _newton_step(*right)
    return bool(best_gains)


def _newton_step(gradient: float, hessian: float) -> float:
    return -gradient / (hessian + L2_PENALTY)


def _loss_reduction(gradient: float, hessian: float) -> float:
    return -gradient * _newton_step(gradient, hessian) / 2

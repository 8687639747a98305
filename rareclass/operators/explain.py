"""Exact Shapley values of a fitted decision tree, as column expressions.

A set of features is worth the tree's probability when splits on these features
are followed and both branches of every other split are averaged, weighted by
the fitted rows that reached them.  This worth is a sum over leaves.  In each
leaf's term, a feature on its path counts 1 or 0 if it is in the set (whether
the row passes all of that feature's splits on the way), and otherwise the share
of rows that pass them.  So a leaf gives its features values that depend only on
which of them pass.  A tree of depth d has at most d features on a path, hence at
most 2^d cases per leaf.  They are worked out once, and a row looks up its case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import factorial, prod

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from rareclass.operators.models import label_values


@dataclass(frozen=True)
class Leaf:
    """A leaf's probability, and for every feature on its path the test for passing and the share of rows that pass."""

    value: float
    passes: dict[str, Column]
    shares: dict[str, float]


def _rows(node) -> float:
    return float(sum(node.impurityStats().stats()))


def _goes_left(split, feature: str) -> Column:
    if split.getClass().getSimpleName() == "CategoricalSplit":
        return F.col(feature).isin([float(c) for c in split.leftCategories()])
    return F.col(feature) <= split.threshold()


def tree_leaves(model: PipelineModel, features: Sequence[str], positive: str = "1") -> list[Leaf]:
    """Leaves of the tree in ``model``, with the probability of ``positive`` at each."""
    tree = next(s for s in model.stages if isinstance(s, DecisionTreeClassificationModel))
    labels = label_values(model)

    def below(node, passes: dict[str, Column], shares: dict[str, float]) -> Iterator[Leaf]:
        if node.getClass().getSimpleName() == "LeafNode":
            stats = list(node.impurityStats().stats())
            yield Leaf(stats[labels.index(positive)] / sum(stats) if positive in labels else 0.0, passes, shares)
            return
        feature = features[node.split().featureIndex()]
        left = _goes_left(node.split(), feature)
        for child, goes in ((node.leftChild(), left), (node.rightChild(), ~left)):
            yield from below(child, passes | {feature: passes[feature] & goes if feature in passes else goes},
                             shares | {feature: shares.get(feature, 1.0) * _rows(child) / _rows(node)})

    return list(below(tree._java_obj.rootNode(), {}, {}))


def expected_value(leaves: Sequence[Leaf]) -> float:
    """The mean of the tree's probability over the fitted rows."""
    return sum(leaf.value * prod(leaf.shares.values()) for leaf in leaves)


def _cases(leaf: Leaf, feature: str) -> list[float]:
    """The feature's Shapley value of this leaf for every case: bit k of its number tells if the k-th feature passes."""
    on_path = list(leaf.shares)
    n = len(on_path)
    out = []
    for case in range(1 << n):
        passed = {f: float(case >> k & 1) for k, f in enumerate(on_path)}
        # Coefficient s of the product over the other features: what sets of s of them are worth together.
        worth = [1.0]
        for f in on_path:
            if f != feature:
                outside, inside = [w * leaf.shares[f] for w in worth], [w * passed[f] for w in worth]
                worth = [a + b for a, b in zip(outside + [0.0], [0.0] + inside)]
        weighted = sum(w * factorial(s) * factorial(n - s - 1) / factorial(n) for s, w in enumerate(worth))
        out.append(leaf.value * (passed[feature] - leaf.shares[feature]) * weighted)
    return out


def shapley_values(leaves: Sequence[Leaf], features: Sequence[str]) -> dict[str, Column]:
    """Each feature's Shapley value, from the row's feature columns; 0 for one that the tree never splits on."""
    case_of = [sum((F.when(passes, 1 << k).otherwise(0) for k, passes in enumerate(leaf.passes.values())), F.lit(1))
               for leaf in leaves]
    return {f: sum((F.element_at(F.array(*map(F.lit, _cases(leaf, f))), case)
                    for leaf, case in zip(leaves, case_of) if f in leaf.shares), F.lit(0.0)) for f in features}

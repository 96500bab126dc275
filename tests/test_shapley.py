"""Test tree attributions against the Shapley value definition: a weighted sum over all feature subsets."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from wearwatch.models import trees
from wearwatch.models.trees import TreeEnsemble
from wearwatch.plans import explanation

NODE_COLUMNS = (
    "node_id",
    "tree_id",
    "ordinal",
    "threshold",
    "left_id",
    "right_id",
    "cover",
    "leaf_value",
)


def build_ensemble(nodes, boosted=False) -> TreeEnsemble:
    rows = [dict(zip(NODE_COLUMNS, node), gain=1.0) for node in nodes]
    return TreeEnsemble.from_table(pa.Table.from_pylist(rows), boosted)


def make_random_ensemble(
    rng, num_features: int, depths: list[int], boosted: bool
) -> TreeEnsemble:
    """Build unbalanced trees, which give long paths with repeated features using few nodes."""
    nodes = []

    def build_subtree(tree_id: int, depth: int, cover: float) -> int:
        node_id = len(nodes)
        nodes.append((node_id, tree_id, -1, 0.0, node_id, node_id, cover, rng.normal()))
        if depth > 0:
            left_fraction = rng.uniform(0.05, 0.95)
            child_depths = rng.permutation([depth - 1, depth // 4])
            left = build_subtree(tree_id, child_depths[0], cover * left_fraction)
            right = build_subtree(tree_id, child_depths[1], cover * (1 - left_fraction))
            nodes[node_id] = (
                node_id,
                tree_id,
                int(rng.integers(num_features)),
                round(rng.normal(), 1),
                left,
                right,
                cover,
                0.0,
            )
        return node_id

    for tree_id, depth in enumerate(depths):
        build_subtree(tree_id, depth, 1000.0)
    return build_ensemble(nodes, boosted)


def coalition_value(
    model: TreeEnsemble, row: np.ndarray, known: tuple[int, ...]
) -> float:
    def expected_value(node: int) -> float:
        feature = model.feature[node]
        children = (model.left[node], model.right[node])
        if feature < 0:
            return model.value[node]
        if feature in known:
            return expected_value(children[int(row[feature] > model.threshold[node])])
        return (
            sum(expected_value(child) * model.cover[child] for child in children)
            / model.cover[node]
        )

    return sum(map(expected_value, model.roots)) / model.divisor


def brute_force_shapley(model: TreeEnsemble, row: np.ndarray) -> list[float]:
    num_features = len(row)
    coalition_values = {
        known: coalition_value(model, row, known)
        for size in range(num_features + 1)
        for known in combinations(range(num_features), size)
    }
    return [
        sum(
            (coalition_values[tuple(sorted([*known, feature]))] - value_without_feature)
            / (num_features * math.comb(num_features - 1, len(known)))
            for known, value_without_feature in coalition_values.items()
            if feature not in known
        )
        for feature in range(num_features)
    ]


def test_small_and_large_tree_evaluation_match_reference_traversal(monkeypatch):
    rng = np.random.default_rng(1)
    model = make_random_ensemble(rng, 5, [12, 0, 4], boosted=False)
    rows = rng.normal(size=(5, 200)).round(1)
    expected = [coalition_value(model, row, known=tuple(range(5))) for row in rows.T]
    node_table = model.to_table("forest", first_node=70, first_tree=3)
    reloaded = TreeEnsemble.from_table(
        node_table.take(rng.permutation(node_table.num_rows)), boosted=False
    )
    for small_tree_limit in (trees.SMALL_TREE_NODES, 0):
        monkeypatch.setattr(trees, "SMALL_TREE_NODES", small_tree_limit)
        np.testing.assert_allclose(reloaded.output(rows), expected)


def test_sampled_importance_estimates_mean_absolute_attribution(spark, small_fleet):
    abs_attributions = (
        explanation.boosted_attributions(spark, small_fleet).toPandas().abs()
    )
    estimates = explanation.sampled_attribution_importance(spark, small_fleet).collect()
    assert len(estimates) == 46
    for feature, sample_size, estimate in estimates:
        column = abs_attributions[f"phi_{feature}"]
        assert sample_size == 500
        assert (
            abs(estimate - column.mean())
            <= 5 * column.std() / math.sqrt(sample_size) + 1e-9
        )


def test_sampled_importance_is_exact_when_all_rows_are_sampled(spark, awkward_fleet):
    abs_attributions = (
        explanation.boosted_attributions(spark, awkward_fleet).toPandas().abs()
    )
    for feature, sample_size, estimate in explanation.sampled_attribution_importance(
        spark, awkward_fleet
    ).collect():
        assert (sample_size, estimate) == (
            len(abs_attributions),
            pytest.approx(abs_attributions[f"phi_{feature}"].mean()),
        )

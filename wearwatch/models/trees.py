"""Array-based representation of decision trees, random forests and gradient-boosted trees."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from wearwatch.functions.batches import sigmoid
from wearwatch.models.scaler import Scaler

# Up to this node count, evaluating every split on every row is faster than traversing the tree for each row.
SMALL_TREE_NODES = 255


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble stored as parallel arrays with one entry per node.

    Trees are numbered from 0, and `left` and `right` hold the array indices of a node's children. A row goes left if
    its `feature` value is at most `threshold`. A leaf has feature -1 and is its own child. `cover` is the training
    weight that reached a node. Boosted trees sum their leaf values to log-odds; others average them to a probability.
    """

    boosted: bool
    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table, boosted: bool) -> "TreeEnsemble":
        """Build an ensemble from one model's rows in a `tree_nodes` table."""
        nodes = nodes.sort_by("node_id")
        columns = {
            name: nodes[name].to_numpy()
            for name in nodes.column_names
            if name != "model"
        }
        left, right = (
            np.searchsorted(columns["node_id"], columns[child_col])
            for child_col in ("left_id", "right_id")
        )
        return cls(
            boosted=boosted,
            tree=np.unique(columns["tree_id"], return_inverse=True)[1],
            depth=_compute_node_depths(left, right),
            feature=columns["ordinal"].astype(np.intp),
            threshold=columns["threshold"],
            left=left,
            right=right,
            cover=columns["cover"],
            gain=columns["gain"],
            value=columns["leaf_value"],
        )

    def to_table(self, name: str, first_node: int = 0, first_tree: int = 0) -> pa.Table:
        """Convert the ensemble to `tree_nodes` rows, with IDs starting at `first_node` and `first_tree`."""
        is_leaf = self.feature < 0
        return pa.table(
            {
                "node_id": first_node + np.arange(len(is_leaf)),
                "model": pa.repeat(name, len(is_leaf)),
                "tree_id": first_tree + self.tree,
                "node_depth": self.depth,
                "is_leaf": is_leaf,
                "ordinal": self.feature,
                "threshold": self.threshold,
                "left_id": first_node + self.left,
                "right_id": first_node + self.right,
                "cover": self.cover,
                "gain": self.gain,
                "leaf_value": np.where(is_leaf, self.value, 0.0),
            }
        )

    @property
    def roots(self) -> np.ndarray:
        """The index of each tree's root node."""
        return np.flatnonzero(self.depth == 0)

    @property
    def divisor(self) -> int:
        """The divisor for the summed leaf values: 1 if boosted, otherwise the number of trees."""
        return 1 if self.boosted else len(self.roots)

    @property
    def base_value(self) -> float:
        """The expected model output, computed from each tree's cover-weighted mean leaf value."""
        root_cover = np.empty(len(self.roots))
        root_cover[self.tree[self.roots]] = self.cover[self.roots]
        return float(
            (self.value * self.cover / root_cover[self.tree])[self.feature < 0].sum()
            / self.divisor
        )

    def accepts(self, feature_count: int) -> bool:
        """Return whether every split uses a feature index below `feature_count`."""
        return self.feature.max() < feature_count

    def output(self, scaled: np.ndarray) -> np.ndarray:
        """Return log-odds if boosted, otherwise probabilities, for a matrix of shape (features, rows)."""
        tree_sizes = np.bincount(self.tree)
        total = np.zeros(scaled.shape[1])
        for root in self.roots:
            predict = (
                self._test_every_split
                if tree_sizes[self.tree[root]] <= SMALL_TREE_NODES
                else self._follow_paths
            )
            total += predict(root, scaled)
        return total / self.divisor

    def _test_every_split(self, root: int, scaled: np.ndarray) -> np.ndarray:
        """Return each row's leaf value in a small tree, evaluating all splits with vectorized uint8 arithmetic."""
        leaves = []
        leaf_indices = self._leaf_numbers(root, scaled, leaves)
        return self.value[leaves].take(leaf_indices)

    def _leaf_numbers(
        self, node: int, scaled: np.ndarray, leaves: list[int]
    ) -> np.ndarray:
        """Append the leaves under `node` to `leaves` and return the index of each row's leaf in that list.

        This is a method because a recursive closure would form a reference cycle and keep every scored batch in memory.
        """
        if self.feature[node] < 0:
            leaves.append(node)
            return np.uint8(len(leaves) - 1)
        left = self._leaf_numbers(self.left[node], scaled, leaves)
        right = self._leaf_numbers(self.right[node], scaled, leaves)
        return left + (right - left) * (
            scaled[self.feature[node]] > self.threshold[node]
        ).view(np.uint8)

    def _follow_paths(self, root: int, scaled: np.ndarray) -> np.ndarray:
        """Return each row's leaf value in a large tree, traversing it one level at a time."""
        row_nodes = np.empty(scaled.shape[1], dtype=np.intp)
        rows = np.arange(len(row_nodes))
        node = np.full(len(row_nodes), root)
        while len(rows):
            goes_right = scaled.take(
                self.feature.take(node) * len(row_nodes) + rows
            ) > self.threshold.take(node)
            left = self.left.take(node)
            row_nodes[rows] = node = left + (self.right.take(node) - left) * goes_right
            active_indices = np.flatnonzero(self.feature.take(node) >= 0)
            rows = rows.take(active_indices)
            node = node.take(active_indices)
        return self.value.take(row_nodes)

    def probability(self, scaled: np.ndarray) -> np.ndarray:
        """Return failure probabilities for a matrix of shape (features, rows)."""
        return sigmoid(self.output(scaled)) if self.boosted else self.output(scaled)

    def cut(
        self, num_trees: int | None = None, max_depth: int | None = None
    ) -> "TreeEnsemble":
        """Truncate the ensemble to the first `num_trees` trees and to `max_depth`.

        Limiting the depth requires internal node values, which only a model fitted in this run has.
        """
        depth_limit = self.depth.max() if max_depth is None else max_depth
        keep_mask = (self.depth <= depth_limit) & (
            self.tree < (num_trees or len(self.roots))
        )
        return self._only(keep_mask, (self.feature >= 0) & (self.depth < depth_limit))

    def pruned(self) -> "TreeEnsemble":
        """Prune splits whose leaves all have the same majority class. Like `cut`, this needs internal node values."""
        is_leaf = self.feature < 0
        predicts_failure = self.value > 0.5
        for depth in reversed(range(self.depth.max())):
            nodes = np.flatnonzero((self.depth == depth) & ~is_leaf)
            left, right = self.left[nodes], self.right[nodes]
            is_leaf[nodes] = (
                is_leaf[left]
                & is_leaf[right]
                & (predicts_failure[left] == predicts_failure[right])
            )
            predicts_failure[nodes] = predicts_failure[left]
        keep_mask = self.depth == 0
        keep_mask[self.left[~is_leaf]] = keep_mask[self.right[~is_leaf]] = True
        return self._only(keep_mask, ~is_leaf)

    def _only(self, kept: np.ndarray, splits: np.ndarray) -> "TreeEnsemble":
        """Select the nodes in the `kept` mask, converting those outside the `splits` mask to leaves."""
        new_index = np.cumsum(kept) - 1
        return TreeEnsemble(
            boosted=self.boosted,
            tree=self.tree[kept],
            depth=self.depth[kept],
            feature=np.where(splits, self.feature, -1)[kept],
            threshold=np.where(splits, self.threshold, 0.0)[kept],
            left=np.where(splits, new_index[self.left], new_index)[kept],
            right=np.where(splits, new_index[self.right], new_index)[kept],
            cover=self.cover[kept],
            gain=np.where(splits, self.gain, 0.0)[kept],
            value=self.value[kept],
        )

    def rescaled(self, scaler: Scaler) -> "TreeEnsemble":
        """Convert the thresholds of trees trained on unscaled features so that they apply to scaled features."""
        scaled_thresholds = (
            self.threshold - scaler.center[self.feature]
        ) / scaler.spread[self.feature]
        return replace(
            self, threshold=np.where(self.feature < 0, 0.0, scaled_thresholds)
        )


def _compute_node_depths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute each node's depth by descending from all nodes at once and counting how often it is visited."""
    depth = np.zeros(len(left), dtype=np.int32)
    frontier = np.arange(len(left))
    while len(split_nodes := frontier[left[frontier] != frontier]):
        frontier = np.concatenate([left[split_nodes], right[split_nodes]])
        depth[frontier] += 1
    return depth

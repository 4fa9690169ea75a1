"""The two array routines that tasks run for a forest: growing one tree and descending many."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_BINS = 256

# Few enough for the working arrays to stay in the processor's cache.
_TRAVERSAL_BATCH_SIZE = 50_000

# Bins above the threshold go to the node after ``child``. A leaf is its own child and has the
# highest threshold, so a descent can simply go on until the deepest leaf is reached.
NODE_DTYPE = np.dtype(
    [("feature", "u1"), ("threshold", "u1"), ("child", "<i4"), ("value", "<f8")]
)


def grow_tree(
    bins: np.ndarray,
    by_bin: np.ndarray,
    weight: np.ndarray,
    target: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Grow a least-squares regression tree on weighted cells, a whole level at a time.

    ``bins[f, c]`` is the bin of cell ``c`` in feature ``f``, and ``by_bin[f]`` sorts the cells
    by it. Throughout, ``order[f]`` lists the cells of the level's nodes, node by node, still
    sorted by that feature, so that running sums score every possible split at once.
    """
    n_features, n_cells = bins.shape
    scale = 1 / max(np.abs(target).max(), 1)
    feature_starts = np.arange(n_features)[:, None] * n_cells
    order = by_bin[weight.take(by_bin) > 0].reshape(n_features, -1)
    nodes = np.zeros(2 * order.shape[1], NODE_DTYPE)
    nodes["child"], nodes["threshold"] = np.arange(len(nodes)), MAX_BINS - 1
    level = np.array([0])
    sizes = np.array([order.shape[1]])
    n_nodes = 1

    for depth in range(max_depth + 1):
        starts = sizes.cumsum() - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        w, y = weight.take(order), target.take(order)
        node_weight = np.add.reduceat(w[0], starts)
        nodes["value"][level] = mean = (
            np.add.reduceat(w[0] * y[0], starts) / node_weight
        )
        if depth == max_depth:
            break

        # A node can be cut after each position at which its bin changes.
        sorted_bins = bins.take(order + feature_starts)
        can_cut = np.empty(order.shape, bool)
        np.less(sorted_bins[:, :-1], sorted_bins[:, 1:], out=can_cut[:, :-1])
        can_cut[:, starts - 1] = False
        at = np.flatnonzero(can_cut)
        node = owner.take(at, mode="wrap")

        # How much the squared error falls with each cut. Residuals sum to zero within a node, so
        # their running sum starts afresh by itself.
        left_weight = w.cumsum(axis=1).take(at) - (
            node_weight.cumsum() - node_weight
        ).take(node)
        balance = left_weight * (node_weight.take(node) - left_weight)
        residual = y - mean.take(owner)
        residual *= w
        gain = np.square(residual.cumsum(axis=1).take(at) * scale) / balance

        # Each node's best cut, with the threshold half way between the two bins.
        node_best = np.zeros(len(sizes))
        best = np.zeros(len(sizes), int)
        np.maximum.at(node_best, node, gain)
        np.maximum.at(best, node, at * (gain == node_best.take(node)))
        positions, (feature, cut) = np.arange(len(owner)), np.divmod(best, len(owner))
        threshold = (
            sorted_bins.take([best, best + 1], mode="clip").sum(axis=0, dtype=int) // 2
        )
        varies = np.minimum.reduceat(y[0], starts) < np.maximum.reduceat(y[0], starts)
        splits = (node_best > 0) & varies
        if not splits.any():
            break
        parents = level[splits]
        children = n_nodes + 2 * np.arange(splits.sum())
        nodes["feature"][parents], nodes["threshold"][parents] = (
            feature[splits],
            threshold[splits],
        )
        nodes["child"][parents] = children

        # Cells are done (0), go left (1) or go right (2). All left children come first.
        side = np.zeros(n_cells, np.int8)
        in_cut_order = order.take(feature.take(owner) * len(owner) + positions)
        side[in_cut_order] = splits.take(owner).view(np.int8) << (
            positions > cut.take(owner)
        )
        sides = side.take(order).ravel()
        order = np.hstack(
            [order.compress(sides == to).reshape(n_features, -1) for to in (1, 2)]
        )
        left_sizes = (cut - starts + 1)[splits]
        sizes = np.concatenate([left_sizes, sizes[splits] - left_sizes])
        level = np.concatenate([children, children + 1])
        n_nodes = n_nodes + 2 * len(children)
    return nodes[:n_nodes]


class Trees(NamedTuple):
    """Several trees whose nodes share one array per field."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    max_depth: int

    @classmethod
    def allocate(cls, n_bytes: list[int], max_depth: int) -> Trees:
        """Room for trees of the given sizes, each of which must then be placed."""
        sizes = np.array(n_bytes) // NODE_DTYPE.itemsize
        roots = (sizes.cumsum() - sizes).astype(np.int32)
        return cls(
            roots,
            *(np.empty(sizes.sum(), NODE_DTYPE[name]) for name in NODE_DTYPE.names),
            max_depth,
        )

    def place(self, tree_no: int, packed: bytes) -> None:
        """Fill in one tree from the bytes of its nodes."""
        nodes = np.frombuffer(packed, NODE_DTYPE)
        root = self.roots[tree_no]
        for name in NODE_DTYPE.names:
            getattr(self, name)[root : root + len(nodes)] = nodes[name]
        self.child[root : root + len(nodes)] += root

    @classmethod
    def unpack(cls, packed: list[bytes], max_depth: int) -> Trees:
        """Join trees that are given as the bytes of their nodes."""
        trees = cls.allocate([len(tree) for tree in packed], max_depth)
        for tree_no, tree in enumerate(packed):
            trees.place(tree_no, tree)
        return trees

    def total(self, bins: np.ndarray) -> np.ndarray:
        """For each row of ``bins``, the sum of all trees' predictions."""
        pieces = np.array_split(
            bins, len(bins) * len(self.roots) // _TRAVERSAL_BATCH_SIZE + 1
        )
        return np.concatenate([self._descend(piece).sum(axis=0) for piece in pieces])

    def _descend(self, bins: np.ndarray) -> np.ndarray:
        row_starts = np.arange(0, bins.size, bins.shape[1])
        flat = bins.ravel()
        node = np.repeat(self.roots[:, None], len(bins), axis=1)
        for _ in range(self.max_depth):
            goes_right = flat.take(
                row_starts + self.feature.take(node)
            ) > self.threshold.take(node)
            node = self.child.take(node) + goes_right
        return self.value.take(node)

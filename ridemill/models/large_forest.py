"""Distributed random forest for training sets with too many cells to fit in a single task.

Rows with the same bins and target are aggregated into cells, and every tree bootstraps from all
of them. The *top tree* is built one level per pass: tasks compute partial histograms by node and
bin, and each node is split on the merged histogram. Once a node has few enough cells, they are
shuffled to one task, which builds the entire *subtree* below it. Both phases choose the
least-squares split, and the number of passes does not depend on the number of nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, xxhash64

from ridemill.models.forest import (
    ForestSettings,
    compute_bin_edges,
    grid_shape,
    make_predictor,
    with_cells,
)
from ridemill.models.trees import MAX_BINS, NODE_DTYPE, grow_tree
from ridemill.scratch import checkpoint

CELLS_PER_TASK = 250_000

# Each block of cells has its own random stream, independent of which task processes it.
_CELLS_PER_BLOCK = 4096

_NODE_KEY_SCHEMA = "tree_no bigint, node_no bigint"


def _make_leaf(node_no: int, value: float) -> tuple:
    return 0, MAX_BINS - 1, node_no, value


@dataclass
class _TopTree:
    """The upper levels of a tree.

    ``crowded`` lists the oversized leaves, which have too many cells for one task. ``branches``
    maps each subtree root to its remaining depth.
    """

    nodes: list[tuple] = field(default_factory=list)
    crowded: list[int] = field(default_factory=list)
    branches: dict[int, int] = field(default_factory=dict)

    def add_leaf(self, value: float, is_oversized: bool, remaining_depth: int) -> None:
        node_no = len(self.nodes)
        self.nodes.append(_make_leaf(node_no, value))
        if remaining_depth and is_oversized:
            self.crowded.append(node_no)
        elif remaining_depth:
            self.branches[node_no] = remaining_depth

    def split(self, best: Row, cells_per_task: int, remaining_depth: int) -> None:
        self.crowded.remove(best.node_no)
        if not best.sizes:
            self.nodes[best.node_no] = _make_leaf(best.node_no, best.mean)
            return
        self.nodes[best.node_no] = (
            best.feature,
            best.threshold,
            len(self.nodes),
            best.mean,
        )
        for mean, size in zip(best.means, best.sizes):
            self.add_leaf(mean, size > cells_per_task, remaining_depth)

    def leaves(
        self, bins: np.ndarray, cell_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route cells through the tree and yield each non-empty leaf with its cell indices."""
        stack = [(0, cell_idx)]
        while stack:
            node_no, node_cells = stack.pop()
            feature, threshold, child, _ = self.nodes[node_no]
            if child != node_no:
                goes_right = bins[feature].take(node_cells) > threshold
                stack += [
                    (child, node_cells[~goes_right]),
                    (child + 1, node_cells[goes_right]),
                ]
            elif len(node_cells):
                yield node_no, node_cells


class _NodeSample(NamedTuple):
    """The bootstrap-sampled cells from one partition that reach a given tree node."""

    tree_no: int
    node_no: int
    first_block: int
    bins: np.ndarray
    weight: np.ndarray
    target: np.ndarray


class _Bootstrap(NamedTuple):
    """Two-stage sampling with replacement: draw a row count per block, then rows within each."""

    shape: tuple[int, ...]
    block_rows: np.ndarray
    seed: int

    def _draw(self, n_samples: int, counts: np.ndarray, *stream_key: int) -> np.ndarray:
        return np.random.default_rng([self.seed, *stream_key]).multinomial(
            n_samples, counts / counts.sum()
        )

    def pieces(
        self,
        batches: Iterator[pa.RecordBatch],
        top_trees: Sequence[_TopTree],
        oversized: bool,
    ) -> Iterator[_NodeSample]:
        """Yield a partition's sample per oversized node, or per subtree root if not ``oversized``."""
        if not (batches := list(batches)):
            return
        sort_keys = [(name, "ascending") for name in ("block", "cell", "target")]
        cells = pa.Table.from_batches(batches).sort_by(sort_keys)
        bins = np.array(
            np.unravel_index(cells["cell"].to_numpy(), self.shape), np.uint8
        )
        blocks, starts = np.unique(cells["block"].to_numpy(), return_index=True)
        row_counts = np.split(cells["n"].to_numpy(), starts[1:])
        target = cells["target"].to_numpy()
        for tree_no, top_tree in enumerate(top_trees):
            if not (
                selected_nodes := top_tree.crowded if oversized else top_tree.branches
            ):
                continue
            n_draws = self._draw(self.block_rows.sum(), self.block_rows, tree_no, 0)
            weight = np.concatenate(
                [
                    self._draw(n_draws[i], counts, tree_no, i + 1)
                    for i, counts in zip(blocks, row_counts)
                ]
            ).astype(float)
            for node_no, cell_idx in top_tree.leaves(bins, np.flatnonzero(weight)):
                if node_no in selected_nodes:
                    sample = (
                        bins.take(cell_idx, axis=1),
                        weight.take(cell_idx),
                        target.take(cell_idx),
                    )
                    yield _NodeSample(tree_no, node_no, int(blocks[0]), *sample)


def _find_best_split(histogram: np.ndarray, shape: Sequence[int]) -> dict:
    """Find a node's best split from its per-bin cell counts, weights and weighted target sums.

    The result has an empty ``sizes`` list if no split reduces the squared error.
    """
    by_feature = np.split(histogram, np.cumsum(shape)[:-1], axis=1)
    totals = by_feature[0].sum(axis=1)
    mean, best_gain = totals[2] / totals[1], 0.0
    best = {"mean": mean, "feature": 0, "threshold": 0, "sizes": [], "means": []}
    for feature, feature_hist in enumerate(by_feature):
        used_bins = np.flatnonzero(feature_hist[0])
        left = feature_hist[:, used_bins[:-1]].cumsum(axis=1)
        gain = np.square(left[2] - left[1] * mean) / (left[1] * (totals[1] - left[1]))
        if gain.max(initial=0) > best_gain:
            split_idx, best_gain = gain.argmax(), gain.max()
            child_stats = np.column_stack(
                [left[:, split_idx], totals - left[:, split_idx]]
            )
            best.update(
                feature=feature,
                threshold=int(used_bins[split_idx] + used_bins[split_idx + 1]) // 2,
            )
            best.update(
                sizes=child_stats[0].tolist(),
                means=(child_stats[2] / child_stats[1]).tolist(),
            )
    return best


def _split_oversized_nodes(
    cells_df: DataFrame, sampler: _Bootstrap, top_trees: Sequence[_TopTree]
) -> list[Row]:
    """Find the best split for every oversized node of every tree in one pass over the cells."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_no, node_no, _, bins, weight, target in sampler.pieces(
            batches, top_trees, True
        ):
            histograms = [
                np.bincount(feature_bins, values, n_bins)
                for values in (None, weight, weight * target)
                for feature_bins, n_bins in zip(bins, sampler.shape)
            ]
            serialized = np.concatenate(histograms, dtype=float).tobytes()
            yield pa.record_batch(
                {"tree_no": [tree_no], "node_no": [node_no], "sums": [serialized]}
            )

    def select_split(parts: pa.Table) -> pa.Table:
        histogram = sum(np.frombuffer(part) for part in parts["sums"].to_pylist())
        result = parts.slice(0, 1).drop_columns("sums")
        for name, value in _find_best_split(
            histogram.reshape(3, -1), sampler.shape
        ).items():
            arrow_type = pa.list_(pa.float64()) if isinstance(value, list) else None
            result = result.append_column(name, pa.array([value], arrow_type))
        return result

    split_schema = "mean double, feature long, threshold long, sizes array<double>, means array<double>"
    by_node = cells_df.mapInArrow(
        build_histograms, f"{_NODE_KEY_SCHEMA}, sums binary"
    ).groupBy("tree_no", "node_no")
    return by_node.applyInArrow(
        select_split, f"{_NODE_KEY_SCHEMA}, {split_schema}"
    ).collect()


def _grow_subtrees(
    cells_df: DataFrame,
    sampler: _Bootstrap,
    top_trees: Sequence[_TopTree],
    n_tasks: int,
) -> DataFrame:
    """Grow the subtrees and return one row for each, with its serialized ``nodes``."""
    dtypes = {"bins": np.uint8, "weight": float, "target": float}

    def serialize_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sample in sampler.pieces(batches, top_trees, False):
            row = sample._asdict() | {"n_cells": len(sample.weight)}
            row |= {
                name: pa.compress(row[name].tobytes(), "zstd", True) for name in dtypes
            }
            yield pa.RecordBatch.from_pylist([row])

    def deserialize_array(sample: dict, name: str) -> np.ndarray:
        shape = len(sampler.shape) if name == "bins" else 1, sample["n_cells"]
        n_bytes = math.prod(shape) * np.dtype(dtypes[name]).itemsize
        return np.frombuffer(
            pa.decompress(sample[name], n_bytes, "zstd"), dtypes[name]
        ).reshape(shape)

    def grow_subtree(group: pa.Table) -> pa.Table:
        samples = group.sort_by("first_block").to_pylist()
        bins, (weight,), (target,) = (
            np.hstack([deserialize_array(sample, name) for sample in samples])
            for name in dtypes
        )
        tree_no = samples[0]["tree_no"]
        node_no = samples[0]["node_no"]
        sorted_idx = bins.argsort(axis=1, kind="stable")
        nodes = grow_tree(
            bins, sorted_idx, weight, target, top_trees[tree_no].branches[node_no]
        )
        return pa.table(
            {"tree_no": [tree_no], "node_no": [node_no], "nodes": [nodes.tobytes()]}
        )

    sample_schema = (
        "first_block bigint, bins binary, weight binary, target binary, n_cells bigint"
    )
    return (
        cells_df.mapInArrow(serialize_samples, f"{_NODE_KEY_SCHEMA}, {sample_schema}")
        .repartition(n_tasks, "tree_no", "node_no")
        .groupBy("tree_no", "node_no")
        .applyInArrow(grow_subtree, f"{_NODE_KEY_SCHEMA}, nodes binary")
    )


def _assemble_tree(parts: pa.Table) -> pa.Table:
    """Merge a top tree, whose ``node_no`` is -1, and its subtrees into a single tree."""
    top_tree, *subtrees = parts.sort_by("node_no").to_pylist()
    node_arrays = [np.frombuffer(top_tree["nodes"], NODE_DTYPE).copy()]
    for subtree in subtrees:
        nodes = np.frombuffer(subtree["nodes"], NODE_DTYPE).copy()
        nodes["child"] += sum(map(len, node_arrays)) - 1
        if len(nodes) == 1:
            nodes["child"] = subtree["node_no"]
        node_arrays[0][subtree["node_no"]] = nodes[0]
        node_arrays.append(nodes[1:])
    serialized = b"".join(nodes.tobytes() for nodes in node_arrays)
    return pa.table({"tree_no": [top_tree["tree_no"]], "nodes": [serialized]})


def fit_large_forest(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    settings: ForestSettings,
    cells_per_task: int = CELLS_PER_TASK,
) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a forest on a dataset of any size and return a prediction function for use in tasks.

    Features and target must be finite numbers. ``cells_per_task`` bounds per-task memory. It
    controls whether a split is computed in one task or across many, never which rows are used.
    """
    if settings.depth < 1:
        raise ValueError(f"Trees need a depth of at least 1, not {settings.depth}")
    spark = df.sparkSession
    bin_edges = compute_bin_edges(df, features, settings.bins)
    by_cell = with_cells(df, bin_edges).groupBy(
        "cell", col(target).cast("double").alias("target")
    )
    counts_df = checkpoint(by_cell.agg(count("*").alias("n")))
    n_cells, target_min, target_max = counts_df.agg(
        count("*"), F.min("target"), F.max("target")
    ).first()

    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(n_cells / min(_CELLS_PER_BLOCK, cells_per_task))
    n_tasks = min(n_blocks, max(n_cores, math.ceil(n_cells / cells_per_task)))
    blocks_df = counts_df.withColumn(
        "block", pmod(xxhash64("cell", "target"), lit(n_blocks))
    )
    partition_id = floor(col("block") * n_tasks / n_blocks).cast("int")
    cells_df = checkpoint(blocks_df.repartitionById(n_tasks, partition_id))
    sampler = _Bootstrap(grid_shape(bin_edges), np.zeros(n_blocks, int), settings.seed)
    for block, n_rows in cells_df.groupBy("block").sum("n").collect():
        sampler.block_rows[block] = n_rows

    top_trees = [_TopTree() for _ in range(settings.trees)]
    remaining_depth = settings.depth
    for top_tree in top_trees:
        top_tree.add_leaf(math.nan, n_cells > cells_per_task, remaining_depth)
    while any(top_tree.crowded for top_tree in top_trees):
        remaining_depth -= 1
        for best in sorted(_split_oversized_nodes(cells_df, sampler, top_trees)):
            top_trees[best.tree_no].split(best, cells_per_task, remaining_depth)

    subtrees_df = _grow_subtrees(
        cells_df, sampler, top_trees, n_cores * math.ceil(n_cells / cells_per_task)
    )
    top_rows = [
        (i, -1, np.array(tree.nodes, NODE_DTYPE).tobytes())
        for i, tree in enumerate(top_trees)
    ]
    top_rows = spark.createDataFrame(
        pa.table(list(map(list, zip(*top_rows))), subtrees_df.columns)
    )
    by_tree = subtrees_df.union(top_rows).groupBy("tree_no")
    trees_df = by_tree.applyInArrow(_assemble_tree, "tree_no bigint, nodes binary")
    return make_predictor(trees_df, bin_edges, (target_min, target_max), settings)

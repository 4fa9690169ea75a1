"""Random forests that train with only two aggregations over the input rows.

MLlib scans all rows for every group of nodes, which means hundreds of passes for 300 trees of
depth 16. The models here have few features, which allows pre-aggregation. A tree splits only
between bins, so it cannot distinguish rows with the same bin for every feature. Spark
aggregates such rows into *cells*, whose count is bounded by the bins rather than the data size.
The trees are then distributed across tasks and trained on bootstrap samples of the cells.

This suits the three trip features, or a single series with one row per hour. Use ``large_forest``
when the cell count grows with the data, as it does for hourly data across all zones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    sequence,
    signum,
    when,
)

from ridemill.errors import NotEnoughDataError
from ridemill.functions.numbers import clip
from ridemill.models.holdout import SEED
from ridemill.models.trees import MAX_BINS, Trees, grow_tree
from ridemill.operators.profiling import melt
from ridemill.scratch import checkpoint, new_scratch_folder
from ridemill.sources.files import resolve_uri

MAX_GRID_CELLS = 1_000_000
_CELL_STATISTICS = ("avg", "min", "max")

# Maps each feature to the boundaries between its bins, in ascending order.
BinEdges = Mapping[str, Sequence[float]]

# (tree number, serialized nodes) pairs, yielded as each tree is trained.
SerializedTrees = Iterator[tuple[int, bytes]]


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Every split considers all features, each with up to ``bins`` bins."""

    trees: int = 300
    depth: int = 16
    seed: int = SEED
    bins: int = MAX_BINS

    def __post_init__(self):
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(
                f"A feature can have 2 to {MAX_BINS} bins, not {self.bins}"
            )


FULL_FOREST = ForestSettings()


def compute_bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> BinEdges:
    """Compute edges for at most ``bins`` bins per feature, one per value if cardinality is low.

    Values are first counted in log-scale buckets about 0.5% wide, of which doubles have a fixed
    number. Buckets are then weighted by the square root of their count so that rare large values,
    such as trip counts in the busiest zones, are not merged into one bin.
    """
    value = col("value")
    numeric_df = df.select(*(col(name).cast("double") for name in features))
    buckets = (
        melt(numeric_df, features)
        .groupBy("column_name", signum(value), floor(log2(F.abs(value)) * 128))
        .agg(
            F.min(value).alias("low"), F.max(value).alias("high"), count("*").alias("n")
        )
        .select("column_name", "low", "high", "n")
        .collect()
    )
    if not buckets:
        raise NotEnoughDataError("There are no rows to grow a forest on")

    def compute_feature_edges(feature: str) -> list[float]:
        feature_buckets = sorted(
            row[1:] for row in buckets if row.column_name == feature
        )
        lows, highs, counts = np.array(feature_buckets).T
        bin_starts = np.arange(1, len(feature_buckets))
        if len(feature_buckets) > bins:
            weights = np.sqrt(counts)
            # A bucket cannot be split, so cap its weight at one bin's share to avoid wasting bins.
            for _ in range(bins):
                weights = np.minimum(weights, weights.sum() / bins)
            midpoints = (weights.cumsum() - weights / 2) / weights.sum()
            bin_starts = np.flatnonzero(np.diff(np.floor(midpoints * bins))) + 1
        return (highs[bin_starts - 1] / 2 + lows[bin_starts] / 2).tolist()

    return {feature: compute_feature_edges(feature) for feature in features}


def grid_shape(bin_edges: BinEdges) -> tuple[int, ...]:
    """Return the number of bins for each feature."""
    return tuple(len(edges) + 1 for edges in bin_edges.values())


def with_cells(df: DataFrame, bin_edges: BinEdges) -> DataFrame:
    """Add ``cell``, the flat grid index of each row's feature bins. Features must not be null."""
    bin_cols = [f"_{feature}_bin" for feature in bin_edges]
    # Bucketizer requires at least two buckets; no finite value falls in the padding bucket.
    splits = [
        [-math.inf, *(edges or [np.finfo(float).max]), math.inf]
        for edges in bin_edges.values()
    ]
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=list(bin_edges), outputCols=bin_cols
    ).transform(df)
    cell_expr = "0"
    for bin_col, n_bins in zip(bin_cols, grid_shape(bin_edges)):
        cell_expr = f"({cell_expr}) * {n_bins} + bigint({bin_col})"
    return binned_df.withColumn("cell", expr(cell_expr)).drop(*bin_cols)


def make_bootstrap_sampler(cells: pa.Table, target: str) -> Callable:
    """Return a function that draws a bootstrap sample as per-cell row counts and target means.

    The counts are equivalent to sampling rows with replacement. Each cell keeps its true mean,
    so the sample is unbiased however skewed the target is.
    """
    counts = cells["n"].to_numpy()
    # Round off the low-order bits, which depend on row order and could change a tied split.
    mantissa, exponent = np.frexp(cells[f"avg({target})"].to_numpy())
    means = np.ldexp(mantissa.astype(np.float32).astype(float), exponent)

    def draw_sample(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        return rng.multinomial(counts.sum(), counts / counts.sum()).astype(float), means

    return draw_sample


def _load_trees(forest_dir: str, max_depth: int) -> Trees:
    filesystem, path = resolve_uri(forest_dir)
    dataset = ds.dataset(path, filesystem=filesystem)
    byte_sizes = dataset.to_table(columns=["tree_no", "n_bytes"]).sort_by("tree_no")[
        "n_bytes"
    ]
    trees = Trees.allocate(byte_sizes.to_pylist(), max_depth)
    for file_path in dataset.files:
        with pq.ParquetFile(
            file_path, filesystem=filesystem, buffer_size=1 << 20
        ) as file:
            for batch in file.iter_batches(
                1, columns=["tree_no", "nodes"], use_threads=False
            ):
                trees.place(batch["tree_no"][0].as_py(), batch["nodes"][0].as_py())
    return trees


def make_predictor(
    trees_df: DataFrame,
    bin_edges: BinEdges,
    target_range: tuple[float, float],
    settings: ForestSettings,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that tasks can call to score a feature matrix.

    Training tasks write the trees to shared storage, and each scoring task loads them on its first
    call. A tree has fewer than ``2 ** (depth + 1)`` nodes of 14 bytes, regardless of data size.
    Rows with identical bins are deduplicated before traversal.
    """
    forest_dir, trees = new_scratch_folder(trees_df.sparkSession, "forest"), None
    sized_df = trees_df.withColumn("n_bytes", length("nodes"))
    # By default Parquet would write 100 trees per page, and pages must be read in full.
    sized_df.write.option("parquet.page.size.row.check.min", 1).parquet(forest_dir)

    def predict(features: np.ndarray) -> np.ndarray:
        nonlocal trees
        trees = trees or _load_trees(forest_dir, settings.depth)
        bins = [
            np.searchsorted(*pair, side="right")
            for pair in zip(bin_edges.values(), features.T)
        ]
        cells, cell_idx = np.unique(
            np.array(bins, np.uint8).T, axis=0, return_inverse=True
        )
        return np.clip(
            trees.total(cells)[cell_idx.ravel()] / settings.trees, *target_range
        )

    return predict


@dataclass(frozen=True)
class Forest:
    """One forest per target. Trees are trained lazily, and each task holds one tree at a time."""

    cells: DataFrame
    cuts: BinEdges
    target_ranges: Mapping[str, tuple[float, float]]
    settings: ForestSettings

    def predictor(self, target: str) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that tasks can call to predict ``target`` from a feature matrix."""

        def to_record_batches(
            _: str, trees: SerializedTrees
        ) -> Iterator[pa.RecordBatch]:
            for tree_no, nodes in trees:
                yield pa.record_batch({"tree_no": [tree_no], "nodes": [nodes]})

        trees_df = self._map_trees(
            [target], to_record_batches, "tree_no bigint, nodes binary"
        )
        return make_predictor(
            trees_df, self.cuts, self.target_ranges[target], self.settings
        )

    def tabulate(self) -> DataFrame:
        """Build a prediction lookup table with a row per possible ``cell`` and a column per target.

        With few features, this table is far smaller than the trees, and scoring becomes a join.
        """
        shape = grid_shape(self.cuts)
        max_depth = self.settings.depth
        if math.prod(shape) > MAX_GRID_CELLS:
            raise ValueError(f"A grid of {shape} bins is too large to tabulate")

        def score_grid(target: str, trees: SerializedTrees) -> Iterator[pa.RecordBatch]:
            cell_ids = np.arange(math.prod(shape))
            bins = np.column_stack(np.unravel_index(cell_ids, shape)).astype(np.uint8)
            total = sum(
                Trees.unpack([nodes], max_depth).total(bins) for _, nodes in trees
            )
            target_names = pa.repeat(target, len(cell_ids))
            yield pa.record_batch(
                {"target": target_names, "cell": cell_ids, "total": total}
            )

        schema = "target string, cell bigint, total double"
        totals_df = self._map_trees(list(self.target_ranges), score_grid, schema)
        contribution = col("total") / self.settings.trees
        return totals_df.groupBy("cell").agg(
            *(
                clip(F.sum(when(col("target") == target, contribution)), *bounds).alias(
                    target
                )
                for target, bounds in self.target_ranges.items()
            )
        )

    def _map_trees(
        self,
        targets: Sequence[str],
        func: Callable[[str, SerializedTrees], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Replicate the cells to every task, train trees in parallel and stream them to ``func``."""
        shape = grid_shape(self.cuts)
        settings = self.settings
        n_tasks = min(
            self.cells.sparkSession.sparkContext.defaultParallelism, settings.trees
        )

        def grow_trees(cells: pa.Table, target: str) -> SerializedTrees:
            bins = np.array(np.unravel_index(cells["cell"].to_numpy(), shape), np.uint8)
            sorted_idx = bins.argsort(axis=1, kind="stable")
            sampler = make_bootstrap_sampler(cells, target)
            for tree_no in range(cells["task"][0].as_py(), settings.trees, n_tasks):
                sample = sampler(np.random.default_rng([settings.seed, tree_no]))
                yield tree_no, grow_tree(
                    bins, sorted_idx, *sample, settings.depth
                ).tobytes()

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = pa.Table.from_batches(batches).sort_by("cell")
            for target in targets:
                yield from func(target, grow_trees(cells, target))

        return (
            self.cells.withColumn("task", explode(sequence(lit(0), lit(n_tasks - 1))))
            .repartitionById(n_tasks, "task")
            .groupBy("task")
            .applyInArrow(process_group, schema)
        )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    settings: ForestSettings,
) -> Forest:
    """Fit a forest for each target. Features and targets must be finite numbers.

    The trees are deterministic for a given input and seed, regardless of the number of tasks.
    """
    bin_edges = compute_bin_edges(df, features, settings.bins)
    agg_exprs = [
        expr(f"{stat}(double({target}))").alias(f"{stat}({target})")
        for target in targets
        for stat in _CELL_STATISTICS
    ]
    by_cell = with_cells(df, bin_edges).groupBy("cell")
    cells_df = checkpoint(by_cell.agg(count("*").alias("n"), *agg_exprs))
    range_exprs = [
        array(F.min(f"min({target})"), F.max(f"max({target})")) for target in targets
    ]
    n_cells, *target_ranges = cells_df.agg(count("*"), *range_exprs).first()
    if n_cells > MAX_GRID_CELLS:
        raise ValueError(
            f"{n_cells} cells are too many for a task; use fit_large_forest"
        )
    return Forest(
        cells_df, bin_edges, dict(zip(targets, map(tuple, target_ranges))), settings
    )

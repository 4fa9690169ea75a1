"""Fit MLlib forests and export them for inference in Python tasks, which cannot call MLlib models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, lit, try_divide, when, zeroifnull

from ridemill.errors import NotEnoughDataError
from ridemill.models.forest import ForestSettings
from ridemill.scratch import new_scratch_folder
from ridemill.sources.files import resolve_uri

# Memory budget for the split statistics that a task aggregates in one pass over its rows.
_STATISTICS_MEGABYTES = 32

# Small enough for the working arrays to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 50_000


def export_node_table(
    spark: SparkSession,
    model: RandomForestClassificationModel | RandomForestRegressionModel,
) -> DataFrame:
    """Save the model to shared storage and return one row per tree node.

    Samples whose ``feature`` exceeds a node's ``number`` go to node ``right``; the rest go to the
    next node. For a leaf, ``right`` points to itself and ``number`` holds the regression
    prediction or, for a binary classifier, the probability of class 1.
    """
    model_dir = new_scratch_folder(spark, "model")
    model.save(model_dir)
    nodes_df = (
        spark.read.parquet(f"{model_dir}/data")
        .toDF("tree_no", "node")
        .select("tree_no", "node.*")
    )
    leaf_value = col("prediction")
    if isinstance(model, RandomForestClassificationModel):
        negative, positive = (
            zeroifnull(get("impurityStats", label)) for label in (0, 1)
        )
        leaf_value = zeroifnull(try_divide(positive, negative + positive))
    is_leaf = col("leftChild") < 0
    threshold = get("split.leftCategoriesOrThreshold", 0)
    return nodes_df.select(
        "tree_no",
        col("id").alias("node_no"),
        greatest("split.featureIndex", lit(0)).cast("smallint").alias("feature"),
        when(is_leaf, leaf_value).otherwise(threshold).alias("number"),
        when(is_leaf, col("id")).otherwise(col("rightChild")).alias("right"),
    )


class Ensemble(NamedTuple):
    """Trees from a node table, stored as one array per field (14 bytes per node)."""

    roots: np.ndarray
    feature: np.ndarray
    number: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table | ds.Dataset) -> Ensemble:
        """Build an ensemble from ``export_node_table`` rows, read in batches and in any order."""
        nodes = nodes if isinstance(nodes, ds.Dataset) else ds.dataset(nodes)
        tree_sizes = np.bincount(
            nodes.to_table(columns=["tree_no"])["tree_no"].to_numpy()
        )
        roots = (tree_sizes.cumsum() - tree_sizes).astype(np.int32)
        ensemble = cls(
            roots,
            *(
                np.empty(tree_sizes.sum(), dtype)
                for dtype in (np.int16, float, np.int32)
            ),
        )
        for batch in nodes.to_batches():
            root = roots[batch["tree_no"].to_numpy()]
            node_idx = root + batch["node_no"].to_numpy()
            ensemble.feature[node_idx], ensemble.number[node_idx] = (
                batch["feature"],
                batch["number"],
            )
            ensemble.right[node_idx] = root + batch["right"].to_numpy()
        return ensemble

    def mean(self, features: np.ndarray) -> np.ndarray:
        """Return the mean prediction across all trees for each row of ``features``."""
        batches = np.array_split(
            features, len(features) * len(self.roots) // _TRAVERSAL_BATCH_SIZE + 1
        )
        return np.concatenate([self._descend(batch).mean(axis=0) for batch in batches])

    def _descend(self, features: np.ndarray) -> np.ndarray:
        row_offsets = np.tile(
            np.arange(len(features)) * features.shape[1], len(self.roots)
        )
        current = np.repeat(self.roots, len(features))
        flat_features = features.ravel()
        active = np.arange(len(current))
        while len(
            active := active[self.right.take(current[active]) != current[active]]
        ):
            node = current[active]
            value = flat_features.take(row_offsets[active] + self.feature.take(node))
            current[active] = np.where(
                value > self.number.take(node), self.right[node], node + 1
            )
        return self.number.take(current).reshape(len(self.roots), -1)


def fit_regressor(
    df: DataFrame, features: Sequence[str], target: str, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Fit an MLlib forest on a dataset of any size, with each task holding only its own partition.

    Every tree bootstraps from all rows, and tasks exchange only statistics for candidate splits.
    """
    if df.isEmpty():
        raise NotEnoughDataError("There are no rows to grow a forest on")
    regressor = RandomForestRegressor(
        labelCol=target,
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=_STATISTICS_MEGABYTES,
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=regressor.getFeaturesCol()
    )
    # MLlib also selects splits with one task per partition, so use at least one partition per core.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = df.select(*features, target).repartition(
        max(n_cores, df.rdd.getNumPartitions())
    )
    return regressor.fit(assembler.transform(partitioned_df))


def predictor(
    spark: SparkSession, model: RandomForestRegressionModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that tasks can call to score a feature matrix with the model.

    Each task lazily loads the nodes from shared storage on its first call.
    """
    nodes_dir, ensemble = new_scratch_folder(spark, "nodes"), None
    export_node_table(spark, model).write.parquet(nodes_dir)

    def predict(features: np.ndarray) -> np.ndarray:
        nonlocal ensemble
        if ensemble is None:
            filesystem, path = resolve_uri(nodes_dir)
            ensemble = Ensemble.of(ds.dataset(path, filesystem=filesystem))
        return ensemble.mean(features)

    return predict

import dataclasses

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import avg, col, floor, lit, when

from ridemill.models import ensemble
from ridemill.models.forest import (
    ForestSettings,
    compute_bin_edges,
    fit_forest,
    make_bootstrap_sampler,
    with_cells,
)
from ridemill.models.trees import Trees, grow_tree
from tests.brute_force import mean_error
from tests.helpers import get_physical_plan

SMALL_FOREST_SETTINGS = ForestSettings(trees=24, depth=7, bins=32)


def predict_with_exhaustive_tree(bins, weight, target, depth) -> np.ndarray:
    """Predict each cell with a reference tree that evaluates every split at every node."""

    def compute_loss(mask) -> float:
        return (
            weight[mask]
            @ (target[mask] - np.average(target[mask], weights=weight[mask])) ** 2
        )

    split_masks = [
        feature <= edge for feature in bins for edge in np.unique(feature)[:-1]
    ]
    predicted = np.full(len(target), np.average(target, weights=weight))
    if depth and split_masks:
        left_mask = min(
            split_masks, key=lambda mask: compute_loss(mask) + compute_loss(~mask)
        )
        for mask in (left_mask, ~left_mask):
            predicted[mask] = predict_with_exhaustive_tree(
                bins[:, mask], weight[mask], target[mask], depth - 1
            )
    return predicted


@pytest.mark.parametrize("depth", [0, 1, 4, 16])
@pytest.mark.parametrize("n_cells", [1, 2, 150])
@pytest.mark.parametrize("outlier", [0.0, 1e9])
def test_tree_matches_exhaustive_search(n_cells, depth, outlier):
    rng = np.random.default_rng(n_cells + depth)
    bins = rng.integers(0, [[256], [5], [1]], (3, n_cells)).astype(np.uint8)
    weight = rng.poisson(1.5, n_cells).astype(float)
    target = rng.normal(bins[1], 1.0)
    weight[0], target[0] = 1, outlier
    nodes = grow_tree(bins, bins.argsort(axis=1, kind="stable"), weight, target, depth)

    in_bag = weight > 0
    predicted = Trees.unpack([nodes.tobytes()] * 2, depth).total(bins.T[in_bag]) / 2
    expected = predict_with_exhaustive_tree(
        bins[:, in_bag], weight[in_bag], target[in_bag], depth
    )
    assert predicted == pytest.approx(expected)


@pytest.fixture(scope="module")
def sample(spark):
    """Return a training DataFrame, test features and noise-free test targets."""
    rng = np.random.default_rng(7)
    x = np.column_stack(
        [rng.uniform(0, 30, 6000), rng.integers(0, 24, 6000), np.ones(6000)]
    )
    y_true = 20 * x[:, 0] + 80 * np.isin(x[:, 1], (8, 9, 18))
    train = np.column_stack([x, y_true + rng.normal(0, 30, 6000)])[:5000]
    return (
        spark.createDataFrame(train.tolist(), ["km", "hour", "one", "y"]),
        x[5000:],
        y_true[5000:],
    )


def predictions(train_df, x, settings=SMALL_FOREST_SETTINGS) -> np.ndarray:
    return fit_forest(train_df, ["km", "hour", "one"], ["y"], settings).predictor("y")(
        x
    )


def test_forest_accuracy_is_comparable_to_mllib(spark, sample):
    train_df, x, y_true = sample
    assembler = VectorAssembler(inputCols=["km", "hour", "one"], outputCol="features")
    mllib_regressor = RandomForestRegressor(
        labelCol="y", numTrees=24, maxDepth=7, featureSubsetStrategy="all", seed=42
    )
    test_df = assembler.transform(
        spark.createDataFrame(x.tolist(), ["km", "hour", "one"])
    )
    scored_df = mllib_regressor.fit(assembler.transform(train_df)).transform(test_df)
    mllib_error = mean_error(y_true, [row.prediction for row in scored_df.collect()])
    assert mean_error(y_true, predictions(train_df, x)) < 1.1 * mllib_error


def test_predictions_depend_on_seed_but_not_partitioning(sample):
    train_df, x, _ = sample
    baseline = predictions(train_df, x)
    assert np.array_equal(baseline, predictions(train_df.repartition(7), x))
    assert not np.array_equal(
        baseline,
        predictions(train_df, x, dataclasses.replace(SMALL_FOREST_SETTINGS, seed=1)),
    )


def test_distributed_forest_samples_all_partitions_for_each_tree(spark, sample):
    train_df, x, y_true = sample
    partitioned_df = train_df.repartitionByRange(5, "km")
    model = ensemble.fit_regressor(
        partitioned_df, ["km", "hour", "one"], "y", SMALL_FOREST_SETTINGS
    )
    root_predictions = [tree._java_obj.rootNode().prediction() for tree in model.trees]
    assert root_predictions == pytest.approx(
        [train_df.agg(avg("y")).first()[0]] * 24, rel=0.04
    )

    predicted = ensemble.predictor(spark, model)(x)
    assert predicted[:50] == pytest.approx(
        [model.predict(Vectors.dense(row)) for row in x[:50]]
    )
    assert mean_error(y_true, predicted) < 0.12 * mean_error(y_true, y_true.mean())


def test_exceeding_cell_limit_raises_instead_of_truncating(sample, monkeypatch):
    monkeypatch.setattr("ridemill.models.forest.MAX_GRID_CELLS", 160)
    with pytest.raises(ValueError, match="too many"):
        fit_forest(sample[0], ["km", "hour", "one"], ["y"], SMALL_FOREST_SETTINGS)


def test_bootstrap_preserves_mean_of_skewed_cells(spark):
    fare = when(col("id") % 10 == 0, 10_000).otherwise(100)
    train_df = spark.range(2000).select(
        floor(col("id") / 10).alias("km"), fare.alias("y")
    )
    forest = fit_forest(train_df, ["km"], ["y"], ForestSettings(trees=24))
    assert len(forest.cuts["km"]) > 190
    assert forest.predictor("y")(np.arange(200.0)[:, None]).mean() == pytest.approx(
        1090
    )

    sampler = make_bootstrap_sampler(
        pa.table({"n": [9, 1], "avg(y)": [100.0, 10_000.0]}), "y"
    )
    samples = (sampler(np.random.default_rng(seed)) for seed in range(4000))
    assert np.mean([n @ mean / n.sum() for n, mean in samples]) == pytest.approx(
        1090, rel=0.03
    )


def test_lookup_table_matches_tree_predictions(spark, sample):
    train_df, x, _ = sample
    forest = fit_forest(train_df, ["km", "hour", "one"], ["y"], SMALL_FOREST_SETTINGS)
    boundary_rows = [[edge, 8.5, 1] for edge in forest.cuts["km"]]
    x = np.vstack([x, boundary_rows, [[-5, 99, -1e300], [1e308, 0, 1e308]]])
    cells_df = with_cells(
        spark.createDataFrame(x.tolist(), list(forest.cuts)), forest.cuts
    )
    joined_df = cells_df.join(forest.tabulate(), "cell", "left").drop("cell")
    lookup_rows = np.array(joined_df.collect(), float)
    assert lookup_rows[:, -1] == pytest.approx(
        forest.predictor("y")(lookup_rows[:, :-1])
    )


def test_trees_are_fitted_and_tabulated_in_same_task(sample):
    lookup_df = fit_forest(
        sample[0], ["km", "hour", "one"], ["y"], SMALL_FOREST_SETTINGS
    ).tabulate()
    plan = get_physical_plan(lookup_df)
    assert "nodes#" not in plan and plan.count("InArrow") == 1


def test_predictions_stay_finite_with_extreme_targets(spark, sample):
    train_df, x, _ = sample
    outliers_df = train_df.limit(2).withColumn("y", lit(1e300))
    assert np.isfinite(predictions(train_df.union(outliers_df), x)).all()


def test_long_tail_values_get_separate_bins(spark):
    counts = when(col("id") < 99_000, col("id") % 2).otherwise(col("id") - 98_000)
    edges = compute_bin_edges(
        spark.range(100_000).select(counts.alias("n")), ["n"], bins=16
    )["n"]
    assert edges[0] == 0.5 and 8 <= sum(edge > 1000 for edge in edges) < len(edges) < 16

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ridemill.errors import NotEnoughDataError
from ridemill.models.forest import ForestSettings
from ridemill.models.large_forest import fit_large_forest
from ridemill.plans import forecasts


@pytest.fixture(scope="module")
def sample(spark):
    """Return a training DataFrame, its feature matrix and its noise-free targets."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, [30, 24], (3000, 2)).astype(float)
    y_true = 20 * x[:, 0] + 80 * (x[:, 1] > 17)
    train = np.column_stack([x, y_true + rng.normal(0, 30, len(x))])
    return spark.createDataFrame(train.tolist(), ["km", "hour", "y"]), x, y_true


@pytest.mark.parametrize("depth", [2, 6])
def test_distributed_node_splits_match_single_task_splits(sample, monkeypatch, depth):
    train_df, x, y_true = sample
    monkeypatch.setattr("ridemill.models.large_forest._CELLS_PER_BLOCK", 100)
    settings = ForestSettings(trees=8, depth=depth)
    single_task_predictions = fit_large_forest(train_df, ["km", "hour"], "y", settings)(
        x
    )
    predict_distributed = fit_large_forest(
        train_df.repartitionByRange(5, "km"), ["km", "hour"], "y", settings, 400
    )
    assert predict_distributed(x) == pytest.approx(single_task_predictions)
    assert np.abs(single_task_predictions - y_true).mean() < {2: 50, 6: 10}[depth]


def test_duplicate_rows_retain_weight_in_unsplittable_node(spark):
    fare = when(col("id") < 1000, 1000 + col("id") % 10).otherwise(100)
    train_df = spark.range(10_000).select(lit(1).alias("km"), fare.alias("y"))
    predict = fit_large_forest(
        train_df, ["km"], "y", ForestSettings(trees=24), cells_per_task=4
    )
    assert predict(np.ones((1, 1))) == pytest.approx([190.45], rel=0.02)


def test_training_requires_at_least_one_row(spark):
    train_df = spark.range(1).select(lit(2.0).alias("km"), lit(7).alias("y"))
    assert fit_large_forest(train_df, ["km"], "y", ForestSettings(trees=8))(
        np.ones((1, 1))
    ) == [7]
    with pytest.raises(NotEnoughDataError):
        fit_large_forest(train_df.limit(0), ["km"], "y", ForestSettings(trees=8))


def test_zone_forest_runs_bounded_number_of_spark_jobs(spark, sample_dir):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    forecasts.zone_forecast_forest(spark, sample_dir, horizon=2)
    assert scheduler.numTotalJobs() - initial_job_count < 45

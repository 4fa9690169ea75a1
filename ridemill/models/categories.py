"""Fare and duration models that include product, pickup and drop-off location features.

Locations are too high-cardinality to one-hot encode, and new ones keep appearing. Each category
is instead target-encoded as a *rate*: the excess fare or duration per kilometre of its training
trips relative to the average trip. A linear model combines these rates with the numeric features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    regr_intercept,
    regr_slope,
    zeroifnull,
)

from ridemill.errors import NotEnoughDataError
from ridemill.functions.numbers import DURATION_BOUNDS, clip
from ridemill.models.holdout import split
from ridemill.models.trips import PREDICTIONS, TARGETS, clip_predictions
from ridemill.operators.joins import lookup_join
from ridemill.operators.profiling import melt
from ridemill.scratch import checkpoint

NUMERIC_FEATURES = (
    "ride_distance_km",
    "arrive_time_min",
    "hour",
    "dow",
    "is_weekend",
    "month",
)

# Hour is both categorical and numeric because traffic peaks twice a day.
CATEGORICAL_FEATURES = ("product_id", "pickup_location_id", "drop_location_id", "hour")

# Smoothing prior: each category is treated as having this many extra kilometres of average
# trips, which prevents overfitting on rare locations.
PRIOR_KM = 300.0
REG_PARAM = 0.001


def _compute_category_rates(train_df: DataFrame) -> DataFrame:
    """Compute each target's smoothed residual per kilometre by ``column_name`` and ``value``."""
    distance = col("ride_distance_km")

    def fit_baseline(target: str) -> Column:
        intercept = coalesce(regr_intercept(target, distance), avg(target))
        return array(intercept, zeroifnull(regr_slope(target, distance)))

    def compute_rate(target: str, baseline: list[float]) -> Column:
        intercept, slope = baseline
        residual_sum = F.sum(col(target) - intercept - slope * distance)
        return (residual_sum / (F.sum(distance) + PRIOR_KM)).alias(target)

    baselines = train_df.agg(*map(fit_baseline, TARGETS)).first()
    melted_df = melt(train_df, CATEGORICAL_FEATURES, ["ride_distance_km", *TARGETS])
    return melted_df.groupBy("column_name", "value").agg(
        *map(compute_rate, TARGETS, baselines)
    )


def _with_category_effects(trips_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add ``<target>_by_<category>`` columns: category rate times trip distance, or 0 if unknown."""
    rates_df = checkpoint(_compute_category_rates(train_df))
    distance = col("ride_distance_km")
    for category in CATEGORICAL_FEATURES:
        effect_cols = [f"{target}_by_{category}" for target in TARGETS]
        lookup_df = rates_df.filter(col("column_name") == category).drop("column_name")
        trips_df = lookup_join(
            trips_df, lookup_df.toDF(category, *effect_cols), category
        ).withColumns({name: zeroifnull(name) * distance for name in effect_cols})
    return trips_df


def fit_and_score(trips_df: DataFrame) -> DataFrame:
    """Fit both models on a random 80% of plausible trips and score the full input.

    Returns ``trip_id``, the targets, ``is_test`` and the clipped predictions. Null numeric features
    are imputed with the training mean. Null or unseen categories are treated as average.
    """
    wait_time = clip(col("arrive_time_min"), DURATION_BOUNDS.low, DURATION_BOUNDS.high)
    input_df = trips_df.select(
        "trip_id", *TARGETS, *dict.fromkeys(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    )
    holdout = split(
        checkpoint(input_df.withColumn("arrive_time_min", wait_time)), "trip_id"
    )
    if holdout.n_rows == holdout.n_test:
        raise NotEnoughDataError(
            "There are no trips to fit the fare and duration models on"
        )

    means = holdout.train.agg(*map(avg, NUMERIC_FEATURES)).first()
    imputed = {
        name: coalesce(name, lit(mean or 0.0))
        for name, mean in zip(NUMERIC_FEATURES, means)
    }
    features_df = checkpoint(
        _with_category_effects(holdout.rows, holdout.train).withColumns(imputed)
    )

    stages = []
    for target, prediction_col in zip(TARGETS, PREDICTIONS):
        input_cols = [
            *NUMERIC_FEATURES,
            *(f"{target}_by_{category}" for category in CATEGORICAL_FEATURES),
        ]
        features_col = f"{target}_features"
        stages += [
            VectorAssembler(inputCols=input_cols, outputCol=features_col),
            LinearRegression(
                featuresCol=features_col,
                labelCol=target,
                predictionCol=prediction_col,
                regParam=REG_PARAM,
                solver="normal",
            ),
        ]
    scored_df = (
        Pipeline(stages=stages)
        .fit(features_df.filter(~col("is_test")))
        .transform(features_df)
    )
    return clip_predictions(scored_df).select(
        "trip_id", *TARGETS, "is_test", *PREDICTIONS
    )

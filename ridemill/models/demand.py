"""Random forest demand model and recursive multi-step forecasting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from ridemill.errors import NotEnoughDataError
from ridemill.functions.times import add_hours
from ridemill.models.forest import FULL_FOREST, ForestSettings, fit_forest
from ridemill.models.holdout import split
from ridemill.models.metrics import Accuracy, report_accuracy
from ridemill.operators.series import (
    DAY,
    FEATURES,
    WEEK,
    compute_tail_stats,
    build_training_rows,
)
from ridemill.scratch import checkpoint

# Maps a feature matrix (one row per hour, seven demand features) to predicted trip counts.
Predictor = Callable[[np.ndarray], np.ndarray]

# One week of rows to populate the lags, plus one training row and one test row.
MIN_FOREST_ROWS = WEEK + 2


class DemandForest(NamedTuple):
    """A fitted forest, the history with ``is_test`` and ``trips_pred``, and the test accuracy."""

    predict: Predictor
    scored: DataFrame
    accuracy: Accuracy


def fit_demand_forest(
    series_df: DataFrame, settings: ForestSettings = FULL_FOREST
) -> DemandForest:
    """Fit a forest on a random 80% of one series' training rows and evaluate it on the rest.

    Data leakage makes the accuracy optimistic: test hours are interleaved with training hours,
    and the rolling mean includes the target hour. Use a backtest for a realistic estimate.
    """
    holdout = split(
        checkpoint(build_training_rows(series_df)), "ts_hour", seed=settings.seed
    )
    if holdout.n_rows < MIN_FOREST_ROWS - WEEK:
        raise NotEnoughDataError(
            f"The demand forest needs {MIN_FOREST_ROWS} hours with trips"
        )
    predict = fit_forest(holdout.train, FEATURES, ["trips"], settings).predictor(
        "trips"
    )

    @arrow_udf("double")
    def predict_udf(*features: pa.Array) -> pa.Array:
        return pa.array(predict(np.column_stack(features)))

    scored_df = holdout.rows.withColumn("trips_pred", predict_udf(*FEATURES))
    accuracy = report_accuracy(
        scored_df.filter("is_test"), {"demand": ("trips", "trips_pred")}, "test"
    )
    return DemandForest(predict, scored_df, accuracy["demand"])


def _forecast_batch(
    last_hours: np.ndarray, histories: list[list[int]], predict: Predictor, horizon: int
) -> np.ndarray:
    """Forecast a batch of series together, returning one row of ``horizon`` predictions each."""
    values = np.full((len(histories), WEEK + horizon), np.nan)
    for row, history in zip(values, histories):
        row[WEEK - len(history) : WEEK] = history

    for step, idx in enumerate(range(WEEK, WEEK + horizon), start=1):
        timestamps = last_hours.astype("datetime64[h]") + step
        epoch_days, hour = np.divmod(timestamps.astype(int), DAY)
        # The Unix epoch (1970-01-01) was a Thursday.
        weekday = (epoch_days + 3) % 7
        month = timestamps.astype("datetime64[M]").astype(int) % 12 + 1
        recent = values[:, idx - DAY : idx]
        lags = values[:, [idx - DAY, idx - WEEK]]
        lags = np.where(np.isnan(lags), np.nanmean(recent, axis=1, keepdims=True), lags)
        rolling_mean = np.nanmean(recent[:, 1:], axis=1)
        features = np.column_stack(
            [hour, weekday, weekday >= 5, month, lags, rolling_mean]
        )
        values[:, idx] = np.maximum(predict(features), 0)
    return values[:, WEEK:]


def forecast_recursively(
    series_df: DataFrame, predict: Predictor, horizon: int = WEEK
) -> DataFrame:
    """Forecast each series hourly, returning ``series``, ``ts_hour``, ``step`` and ``trips_pred``.

    Each step depends on the previous one, so steps run sequentially within a task and only the
    series run in parallel. Tasks receive just the last week of rows per series. Lags that fall
    before the start of a series are imputed with the mean of its last 24 values. The rolling mean
    covers the 23 hours before the forecast hour.
    """

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last_hours = batch["last_hour"].to_numpy()
            histories = batch["trips"].to_pylist()
            forecasts = _forecast_batch(last_hours, histories, predict, horizon)
            yield batch.drop_columns(["trips"]).append_column(
                "ahead", pa.array(list(forecasts))
            )

    return (
        compute_tail_stats(series_df, WEEK)
        .select("series", "last_hour", "tail.trips")
        .repartition(series_df.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(
            forecast_partition,
            "series string, last_hour timestamp_ntz, ahead array<double>",
        )
        .select("series", "last_hour", posexplode("ahead").alias("index", "trips_pred"))
        .withColumn("step", col("index") + 1)
        .withColumn("ts_hour", add_hours(col("last_hour"), col("step")))
        .select("series", "ts_hour", "step", "trips_pred")
    )

"""Random forest models that predict trip fare and duration from distance, hour and weekday."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, hour, isnotnull

from ridemill.errors import require_columns
from ridemill.functions.numbers import (
    DISTANCE_BOUNDS,
    DURATION_BOUNDS,
    FARE_BOUNDS,
    clip,
    finite_or_null,
)
from ridemill.functions.text import is_completed
from ridemill.functions.times import weekday_from_sunday
from ridemill.models.forest import (
    FULL_FOREST,
    BinEdges,
    ForestSettings,
    fit_forest,
    with_cells,
)
from ridemill.models.holdout import split
from ridemill.models.metrics import Accuracy, report_accuracy
from ridemill.operators.joins import lookup_join
from ridemill.scratch import checkpoint
from ridemill.sources.store import Snapshot, Transaction

TRIP_FEATURES = ("ride_distance_km", "hour", "dow")

# Maps each model name to its (target column, prediction column).
TRIP_TARGETS = {
    "fare": ("booking_value", "fare_pred"),
    "duration": ("duration_min", "duration_pred_min"),
}
TARGETS, PREDICTIONS = zip(*TRIP_TARGETS.values())

MODEL_TABLE = "trip_models"


def get_completed_trips(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return completed trips with a distance, fare and duration, joined to the time dimension.

    Trips with no matching time row are dropped. The warehouse's ``dow`` starts on Sunday.
    """
    completed = facts.filter(is_completed(col("booking_status")))
    for name in ("ride_distance_km", *TARGETS):
        completed = completed.filter(
            isnotnull(name) & isnotnull(finite_or_null(col(name)))
        )
    calendar = time_dim.selectExpr(
        "datetime_hour_id",
        "cal_hour AS hour",
        "dow",
        "is_weekend",
        "cal_month AS month",
        "true AS has_time",
    )
    joined = (
        lookup_join(completed, calendar, "datetime_hour_id")
        .filter("has_time")
        .drop("has_time")
    )
    return joined.withColumn("arrive_time_min", finite_or_null(col("arrive_time_min")))


def within_bounds(trips: DataFrame) -> DataFrame:
    """Filter to trips whose distance, fare and duration are within their valid ranges."""
    return trips.filter(
        DISTANCE_BOUNDS.holds(col("ride_distance_km"))
        & FARE_BOUNDS.holds(col("booking_value"))
        & DURATION_BOUNDS.holds(col("duration_min"))
    )


def get_modelling_trips(facts: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return the modelling dataset: completed, in-range trips with a valid hour and weekday."""
    trips = within_bounds(get_completed_trips(facts, time_dim))
    valid = trips.filter(col("hour").between(0, 23) & col("dow").between(0, 6))
    return valid.select("trip_id", "booking_id", *TRIP_FEATURES, *TARGETS)


def get_scorable_bookings(bookings: DataFrame) -> DataFrame:
    """Filter to bookings with a ``ts_exact`` and a valid distance, and add the model features."""
    timestamp = col("ts_exact")
    valid = bookings.filter(
        isnotnull(timestamp) & DISTANCE_BOUNDS.holds(col("ride_distance_km"))
    )
    return valid.withColumns(
        {"hour": hour(timestamp), "dow": weekday_from_sunday(timestamp)}
    )


def clip_predictions(scored: DataFrame) -> DataFrame:
    """Clip the fare and duration predictions to the valid ranges of their targets."""
    return scored.withColumns(
        {
            name: clip(col(name), bounds.low, bounds.high)
            for name, bounds in zip(PREDICTIONS, (FARE_BOUNDS, DURATION_BOUNDS))
        }
    )


def report_test_accuracy(scored: DataFrame) -> dict[str, Accuracy]:
    """Compute and log both models' accuracy on the rows flagged ``is_test``."""
    return report_accuracy(scored.filter("is_test"), TRIP_TARGETS, "test")


@dataclass(frozen=True)
class TripModels:
    """Fare and duration models, stored as predictions for every combination of feature bins."""

    cuts: BinEdges
    predictions: DataFrame

    def score(self, trips: DataFrame, clipped: bool = True) -> DataFrame:
        """Add ``fare_pred`` and ``duration_pred_min`` without a shuffle or a Python UDF.

        The prediction table is safe to broadcast because it has at most ``MAX_GRID_CELLS`` rows.
        """
        require_columns(trips, TRIP_FEATURES)
        joined = with_cells(trips, self.cuts).join(
            broadcast(self.predictions), "cell", "left"
        )
        return clip_predictions(joined.drop("cell")) if clipped else joined.drop("cell")

    def save(self, transaction: Transaction) -> None:
        """Write the models to the store, overwriting any existing ones."""
        transaction.replace(MODEL_TABLE, self.predictions)
        transaction.properties[f"{MODEL_TABLE}.cuts"] = self.cuts

    @classmethod
    def load(cls, snapshot: Snapshot) -> TripModels:
        """Load the models from a store snapshot."""
        predictions = snapshot.read(MODEL_TABLE)
        return cls(snapshot.properties[f"{MODEL_TABLE}.cuts"], predictions)


def fit_trip_models(
    trips: DataFrame, settings: ForestSettings = FULL_FOREST
) -> tuple[TripModels, DataFrame]:
    """Fit both models on the same random 80% split. Return them and the trips with ``is_test``.

    ``trips`` is scanned several times, so it should be cheap to read, such as a stored table.
    """
    require_columns(trips, ["trip_id", *TRIP_FEATURES, *TARGETS])
    holdout = split(trips, "trip_id", seed=settings.seed)
    forest = fit_forest(holdout.train, TRIP_FEATURES, TARGETS, settings)
    predictions = forest.tabulate().withColumnsRenamed(dict(TRIP_TARGETS.values()))
    return TripModels(forest.cuts, checkpoint(predictions)), holdout.rows

from datetime import datetime
from itertools import zip_longest

import numpy as np
import pytest

from ridemill.errors import NotEnoughDataError
from ridemill.operators.series import FEATURES
from ridemill.plans import forecasts
from tests import brute_force
from tests.brute_force import HOUR, TunedRidge
from tests.helpers import assert_same_rows, load_series_by_zone, load_warehouse_series
from tests.odd_tables import FACT


@pytest.fixture(scope="module")
def city(odd_dir) -> TunedRidge:
    return TunedRidge(load_warehouse_series(odd_dir))


def build_hourly_trips(hours: int) -> list[dict]:
    start = datetime(2024, 1, 1)
    return [{**FACT, "trip_id": n, "ts_exact": start + n * HOUR} for n in range(hours)]


def test_alpha_search_matches_least_squares_reference(spark, odd_dir, city):
    expected = [
        (n, float(alpha), score, bool(alpha == city.alpha))
        for n, (alpha, score) in enumerate(zip(brute_force.ALPHAS, city.scores))
    ]
    assert_same_rows(forecasts.ridge_alpha_search(spark, odd_dir).collect(), expected)


def test_coefficients_match_least_squares_reference(spark, odd_dir, city):
    metric_fns = (brute_force.mean_error, brute_force.r_squared)
    metrics = [metric_fn(city.y, city.fitted) for metric_fn in metric_fns]
    terms = zip_longest(
        [*FEATURES, "intercept"], city.terms, city.x.mean(0), city.x.std(0)
    )
    expected = [(*term, city.alpha, *metrics) for term in terms]
    assert_same_rows(forecasts.ridge_demand_model(spark, odd_dir).collect(), expected)


def test_forecast_upserts_integer_predictions_and_keeps_older_hours(
    spark, odd_dir, tables, store, city
):
    forecasts.forecast_demand_ridge(
        spark, tables(wh_trip=build_hourly_trips(180)), store.location
    )
    result = forecasts.forecast_demand_ridge(spark, odd_dir, store.location)
    steps = enumerate(city.forecast.items(), start=1)
    assert_same_rows(
        result.collect(), [(hour, n, pred, int(pred)) for n, (hour, pred) in steps]
    )
    older_rows = (
        store.read(forecasts.RIDGE_FORECAST.name)
        .filter("year(ts_hour) = 2024")
        .collect()
    )
    assert [row.trips_pred for row in older_rows] == [1] * 168


def test_constant_demand_fits_intercept_only_with_smallest_alpha(spark, tables):
    terms = forecasts.ridge_demand_model(
        spark, tables(wh_trip=build_hourly_trips(180))
    ).collect()
    assert {(t.term, t.weight) for t in terms if t.weight} == {("intercept", 1.0)}
    assert {(t.alpha, t.mae, t.r2) for t in terms} == {(0.01, 0.0, 1.0)}


@pytest.mark.parametrize("hours", [0, 179])
def test_short_series_raises_not_enough_data(spark, tables, hours):
    with pytest.raises(NotEnoughDataError, match="180"):
        forecasts.ridge_alpha_search(spark, tables(wh_trip=build_hourly_trips(hours)))


def test_zone_forecast_fits_per_zone_or_falls_back_to_recent_mean(
    spark, odd_dir, store
):
    expected = []
    for zone, series in load_series_by_zone(odd_dir).items():
        model = TunedRidge(series) if len(series) >= 180 else None
        recent_mean = float(np.mean([series[hour] for hour in sorted(series)[-24:]]))
        for step in range(1, 169):
            hour = max(series) + step * HOUR
            alpha_and_pred = (
                (float(model.alpha), model.forecast[hour])
                if model
                else (None, recent_mean)
            )
            expected.append((zone, hour, step, *alpha_and_pred))
    result = forecasts.zone_forecast_ridge(spark, odd_dir, store.location)
    assert_same_rows(result.collect(), expected)
    assert store.read(forecasts.ZONE_FORECAST.name).count() == len(expected)


def test_global_model_forecasts_each_zone_recursively(spark, odd_dir):
    zones = load_series_by_zone(odd_dir)
    counts = [[series[hour] for hour in sorted(series)] for series in zones.values()]
    x = np.vstack(
        [brute_force.features(sorted(s), c) for s, c in zip(zones.values(), counts)]
    )
    x = np.where(np.isnan(x), x[:, -1:], x)
    scale = brute_force.fit_scaler(x)
    coefs = brute_force.ridge(scale(x), np.concatenate(counts), alpha=1.0)

    expected = []
    for zone, series in zones.items():
        forecast = brute_force.forecast_recursively(
            series, lambda row: scale(row) @ coefs[:-1] + coefs[-1]
        )
        expected += [
            (zone, hour, n, forecast[hour]) for n, hour in enumerate(forecast, start=1)
        ]
    assert_same_rows(
        forecasts.zone_forecast_recursive(spark, odd_dir).collect(), expected
    )

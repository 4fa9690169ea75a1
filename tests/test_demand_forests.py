from datetime import datetime

import numpy as np
import pytest

from ridemill.errors import NotEnoughDataError
from ridemill.models.demand import fit_demand_forest, forecast_recursively
from ridemill.plans import demand_sql, forecasts
from tests.brute_force import HOUR, TunedRidge, mean_error, r_squared
from tests.helpers import (
    assert_same_rows,
    run_sql,
    load_series_by_zone,
    load_warehouse_series,
)

MONDAY = datetime(2024, 1, 1)


def seasonal_trip_count(timestamp: datetime) -> int:
    return 10 + timestamp.hour + 5 * (timestamp.weekday() >= 5)


def create_seasonal_series(spark, n_hours: int):
    rows = [
        ("city", MONDAY + n * HOUR, seasonal_trip_count(MONDAY + n * HOUR))
        for n in range(n_hours)
    ]
    return spark.createDataFrame(
        rows, "series string, ts_hour timestamp_ntz, trips bigint"
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    series_df = create_seasonal_series(spark, 1008)
    forecast = forecast_recursively(
        series_df, fit_demand_forest(series_df).predict
    ).collect()
    assert len(forecast) == 168
    assert (
        max(abs(row.trips_pred - seasonal_trip_count(row.ts_hour)) for row in forecast)
        < 0.5
    )


def test_training_requires_at_least_170_hours(spark):
    assert fit_demand_forest(create_seasonal_series(spark, 170)).accuracy.mae == 1
    with pytest.raises(NotEnoughDataError, match="170"):
        fit_demand_forest(create_seasonal_series(spark, 169))


def test_city_forecast_follows_daily_seasonality(spark, odd_dir, store):
    history = run_sql(odd_dir, demand_sql.HOURLY_TRIPS).to_pandas()
    result_df = forecasts.forecast_demand_forest(spark, odd_dir, store.location)
    forecast = result_df.toArrow().to_pandas()

    assert sorted(forecast.step) == list(range(1, 169))
    assert (forecast.ts_hour == history.ts_hour.max() + forecast.step * HOUR).all()
    assert forecast.trips_pred.between(history.trips.min(), history.trips.max()).all()
    hourly_means = history.groupby("hour").trips.mean()[forecast.ts_hour.dt.hour]
    assert np.corrcoef(hourly_means, forecast.trips_pred)[0, 1] > 0.7
    stored_df = store.read(forecasts.FOREST_FORECAST.name)
    assert_same_rows(stored_df.collect(), result_df.drop("step").collect())


def test_holdout_metrics_are_computed_on_test_set(spark, odd_dir):
    scored = forecasts.demand_forest_holdout(spark, odd_dir).toArrow().to_pandas()
    history = run_sql(
        odd_dir, f"{demand_sql.HOURLY_TRIPS} ORDER BY ts_hour OFFSET 168"
    ).to_pandas()
    test = scored[scored.is_test]
    train = scored[~scored.is_test]

    assert sorted(zip(scored.ts_hour, scored.trips)) == list(
        zip(history.ts_hour, history.trips)
    )
    assert len(test) == (len(scored) + 4) // 5
    assert scored.trips_pred.between(train.trips.min(), train.trips.max()).all()
    assert scored.mae.unique() == pytest.approx(
        [mean_error(test.trips, test.trips_pred)]
    )
    assert scored.r2.unique() == pytest.approx([r_squared(test.trips, test.trips_pred)])
    assert scored.r2[0] > 0.4


def test_shared_forest_preserves_demand_level_per_zone(spark, odd_dir):
    zone_series = load_series_by_zone(odd_dir)
    forecast = forecasts.zone_forecast_forest(spark, odd_dir).toArrow().to_pandas()
    within_tolerance = {}
    for zone, rows in forecast.groupby("zone_name"):
        assert sorted(rows.ts_hour) == [
            max(zone_series[zone]) + n * HOUR for n in range(1, 169)
        ]
        within_tolerance[zone] = (
            0.4
            <= rows.trips_pred.mean() / np.mean(list(zone_series[zone].values()))
            <= 2.5
        )

    assert (
        set(within_tolerance) == set(zone_series)
        and np.mean(list(within_tolerance.values())) > 0.95
    )
    assert within_tolerance[
        max(zone_series, key=lambda zone: sum(zone_series[zone].values()))
    ]
    assert forecast.trips_pred.between(
        1, max(max(s.values()) for s in zone_series.values())
    ).all()


def test_backtest_uses_only_history_up_to_cutoff(spark, odd_dir):
    series = load_warehouse_series(odd_dir)
    history = {
        hour: n for hour, n in series.items() if hour <= max(series) - 168 * HOUR
    }
    result = forecasts.backtest_demand_models(spark, odd_dir).collect()
    expected = [
        (hour, step, series.get(hour, 0), history.get(hour - 168 * HOUR, 0), ridge_pred)
        for step, (hour, ridge_pred) in enumerate(
            TunedRidge(history).forecast.items(), start=1
        )
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    actual, forest_pred = zip(*((row.trips, row.forest_pred) for row in result))
    assert mean_error(actual, forest_pred) < mean_error(
        actual, np.mean(list(history.values()))
    )

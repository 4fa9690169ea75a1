"""DuckDB SQL for the expected table contents after all batches are upserted."""

from ridemill.plans.terms_sql import CHECKED_BOOKINGS, each, finite

_NEWEST_FIRST = "ORDER BY run_no DESC NULLS LAST, write_id DESC"
_MEASURES = ("ride_distance_km", "booking_value", "avg_ctat_min")
_PREDICTIONS = ("fare_pred", "duration_pred_min")

_LAST_WRITES = f"""(
    SELECT * FROM (FROM stored_predictions UNION ALL BY NAME FROM prediction_batches)
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id {_NEWEST_FIRST}) = 1)"""

NEWEST_FORECASTS = f"""
    SELECT zone_name, ts_hour, {finite("trips_pred")} AS trips_pred, run_no
    FROM forecast_batches WHERE zone_name IS NOT NULL AND ts_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_name, ts_hour {_NEWEST_FIRST}) = 1"""

NEWEST_WHOLE_FORECASTS = f"""
    SELECT zone_name, ts_hour, floor(greatest(f.trips_pred, 0))::INT AS trips_pred, run_no
    FROM forecast_batches f
    WHERE zone_name IS NOT NULL AND ts_hour IS NOT NULL
        AND isfinite(f.trips_pred) AND f.trips_pred < 2147483648
    QUALIFY row_number() OVER (PARTITION BY zone_name, ts_hour {_NEWEST_FIRST}) = 1"""

NEWEST_PREDICTION_ROWS = f"""
    SELECT trip_id, booking_id, ts_exact, {each(_MEASURES + _PREDICTIONS, finite)},
        run_no AS last_run
    FROM {_LAST_WRITES}"""

NEWEST_PREDICTION_COLUMNS = f"""
    SELECT trip_id, written.booking_id, kept.ts_exact,
        {each(_MEASURES, lambda name: finite(f"kept.{name}"))},
        {each(_PREDICTIONS, lambda name: finite(f"written.{name}"))}
    FROM {_LAST_WRITES} written LEFT JOIN stored_predictions kept USING (trip_id)"""

CURRENT_BOOKINGS = f"""
    SELECT booking_id, row_id, received_at, booking_status, ts_exact, booking_value,
        count(*) OVER (PARTITION BY booking_id) AS n_versions
    FROM {CHECKED_BOOKINGS} WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id
                               ORDER BY received_at DESC, row_id DESC) = 1"""

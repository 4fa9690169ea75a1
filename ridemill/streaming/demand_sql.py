"""DuckDB SQL for the expected output of the demand streams after all input is processed."""

from ridemill.plans.demand_sql import HOURLY_TRIPS
from ridemill.plans.terms_sql import ZONE_SERIES, finite

HOURLY_COUNTS = f"SELECT ts_hour, trips FROM ({HOURLY_TRIPS})"

NEWEST_FORECASTS = f"""
    SELECT zone_name, ts_hour, run_no, write_id, {finite("trips_pred")} AS trips_pred
    FROM forecast_batches WHERE zone_name IS NOT NULL AND ts_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_name, ts_hour
                               ORDER BY run_no DESC, write_id DESC) = 1"""

ZONE_TAILS = f"""
    SELECT zone_name, max(ts_hour) AS last_hour, arg_max(trips, ts_hour) AS last_trips,
        least(count(*), 24)::INT AS tail_rows, min(ts_hour) FILTER (age <= 24) AS tail_start,
        avg(trips) FILTER (age <= 24) AS recent_mean, sum(trips)::BIGINT AS total_trips
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_name ORDER BY ts_hour DESC) AS age
          FROM {ZONE_SERIES})
    GROUP BY zone_name"""

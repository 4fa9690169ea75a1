"""DuckDB reference query for the forecast accuracy report."""

from ridemill.plans.terms_sql import ZONE_SERIES

ACCURACY_BY_LEAD = f"""
    WITH final AS (
        SELECT * FROM forecast_batches WHERE zone_name IS NOT NULL AND ts_hour IS NOT NULL
        QUALIFY write_id = max(write_id) OVER (PARTITION BY run_no, zone_name, ts_hour))
    SELECT run_no, ceil((epoch_us(ts_hour) - epoch_us(origin_hour)) / 86400e6)::INT AS lead_day,
        count(*) AS n_forecasts, sum(coalesce(trips, 0))::BIGINT AS actual_trips,
        sum(trips_pred) AS predicted_trips, avg(abs(coalesce(trips, 0) - trips_pred)) AS mae
    FROM final LEFT JOIN {ZONE_SERIES} USING (zone_name, ts_hour)
    WHERE isfinite(trips_pred) AND ts_hour > origin_hour
    GROUP BY 1, 2"""

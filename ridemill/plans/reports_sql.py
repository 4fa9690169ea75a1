"""DuckDB reference queries for the business reports."""

from ridemill.plans.terms_sql import COMPLETED, KEYED_STAGING, finite, normalized_name

DAILY_PRODUCT_SUMMARY = f"""
    SELECT cal_date, coalesce(p.product_name, 'unknown') AS product_name, count(*) AS bookings,
        count(*) FILTER ({COMPLETED}) AS completed,
        sum({finite("booking_value")}) FILTER ({COMPLETED}) AS revenue,
        sum({finite("ride_distance_km")}) FILTER ({COMPLETED}) AS total_km,
        avg({finite("duration_min")}) FILTER ({COMPLETED}) AS mean_duration_min,
        avg({finite("driver_ratings")}) FILTER ({COMPLETED}) AS mean_driver_rating
    FROM wh_trip JOIN wh_datetime USING (datetime_hour_id) LEFT JOIN wh_product p USING (product_id)
    WHERE cal_date IS NOT NULL
    GROUP BY 1, 2"""

TOP_ROUTES = f"""
    SELECT pickup.location_name AS pickup_name,
        row_number() OVER (PARTITION BY pickup.location_name
                           ORDER BY count(*) DESC, dropoff.location_name)::INT AS rank_no,
        dropoff.location_name AS drop_name, count(*) AS trips,
        avg({finite("booking_value")}) AS mean_fare,
        avg({finite("duration_min")}) AS mean_duration_min
    FROM wh_trip
    JOIN wh_location pickup ON pickup.location_id = pickup_location_id
    JOIN wh_location dropoff ON dropoff.location_id = drop_location_id
    WHERE {COMPLETED} AND pickup.location_name IS NOT NULL AND dropoff.location_name IS NOT NULL
    GROUP BY pickup.location_name, dropoff.location_name
    QUALIFY rank_no <= 3"""

ZONE_CANCELLATION_RATES = f"""
    WITH bookings AS (
        SELECT pickup_name AS zone_name, {COMPLETED} AS is_completed,
            cancelled_rides_by_customer = '1' AS customer_quit,
            cancelled_rides_by_driver = '1' AS driver_quit, incomplete_rides = '1' AS broke_off,
            {normalized_name("driver_cancellation_reason")} AS reason
        FROM {KEYED_STAGING} WHERE pickup_name IS NOT NULL),
    top_reasons AS (
        SELECT zone_name, reason AS top_driver_reason FROM bookings
        WHERE driver_quit AND reason IS NOT NULL GROUP BY zone_name, reason
        QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY count(*) DESC, reason) = 1)
    SELECT zone_name, count(*) AS bookings, count(*) FILTER (is_completed) AS completed,
        count(*) FILTER (customer_quit) AS by_customer, count(*) FILTER (driver_quit) AS by_driver,
        count(*) FILTER (broke_off) AS incomplete,
        count(*) FILTER (customer_quit OR driver_quit) / count(*) AS cancel_rate, top_driver_reason
    FROM bookings LEFT JOIN top_reasons USING (zone_name)
    GROUP BY zone_name, top_driver_reason"""

WEEKLY_DEMAND_PROFILE = f"""
    SELECT *, trips / sum(trips) OVER (PARTITION BY zone_name) AS trip_share,
        row_number() OVER (PARTITION BY zone_name ORDER BY trips DESC, dow, hour) = 1 AS is_peak
    FROM (SELECT pickup_name AS zone_name, (isodow(ts_exact) - 1)::INT AS dow,
            hour(ts_exact)::INT AS hour, count(*) AS trips
          FROM {KEYED_STAGING}
          WHERE {COMPLETED} AND ts_exact IS NOT NULL AND pickup_name IS NOT NULL
          GROUP BY ALL)"""

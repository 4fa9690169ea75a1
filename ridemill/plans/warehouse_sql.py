"""DuckDB SQL for the expected warehouse job results, excluding job-assigned surrogate keys."""

from ridemill.plans.terms_sql import (
    COMPLETED,
    KEYED_STAGING,
    WAREHOUSE_SERIES,
    finite,
    union_all,
)


def _measure_sql(name: str) -> str:
    return f"nullif({finite(name)}, 0)"


RESOLVED_FACTS = f"""
    SELECT booking_id, ts_exact, ts_exact AS dim_ts, dayofweek(ts_exact)::INT AS dow,
        pickup_name, drop_name, product_name,
        {_measure_sql("ride_distance")} AS ride_distance_km,
        {_measure_sql("booking_value")} AS booking_value,
        {_measure_sql("avg_ctat")} AS duration_min,
        {_measure_sql("avg_vtat")} AS arrive_time_min,
        {_measure_sql("driver_ratings")} AS driver_ratings,
        {_measure_sql("customer_rating")} AS customer_rating,
        booking_status, cancelled_rides_by_customer AS cancelled_by_customer,
        cancelled_rides_by_driver AS cancelled_by_driver, incomplete_rides AS incomplete_ride
    FROM {KEYED_STAGING} WHERE ts_exact IS NOT NULL"""

STAGED_HOURLY_DEMAND = f"""
    SELECT ts_hour, hour(ts_hour)::INT AS hour, dayofweek(ts_hour)::INT AS dow,
        (isodow(ts_hour) > 5)::INT AS is_weekend, month(ts_hour)::INT AS month, trips, bookings
    FROM (SELECT date_trunc('hour', ts_exact) AS ts_hour,
            count(*) FILTER ({COMPLETED}) AS trips, count(*) AS bookings
          FROM {KEYED_STAGING} WHERE ts_exact IS NOT NULL GROUP BY ALL)
    WHERE trips > 0"""

TIME_MEMBERS = f"""
    SELECT DISTINCT ts_exact AS ts_hour, ts_exact::DATE AS date, year(ts_exact)::INT AS year,
        month(ts_exact)::INT AS month, day(ts_exact)::INT AS day, hour(ts_exact)::INT AS hour,
        dayofweek(ts_exact)::INT AS dow, (isodow(ts_exact) > 5)::INT AS is_weekend
    FROM {KEYED_STAGING} WHERE ts_exact IS NOT NULL"""

LOCATION_MEMBERS = f"""
    SELECT * FROM (
        SELECT pickup_name AS location_name, 'pickup' AS location_type FROM {KEYED_STAGING}
        UNION SELECT drop_name, 'drop' FROM {KEYED_STAGING})
    WHERE location_name IS NOT NULL"""

PRODUCT_MEMBERS = f"SELECT product_name FROM {KEYED_STAGING} UNION SELECT 'unknown'"

EXTENDED_LOCATIONS = f"""
    SELECT location_id AS stored_id, location_name, location_type FROM wh_location
    UNION ALL
    SELECT NULL, * FROM ({LOCATION_MEMBERS}
                         EXCEPT SELECT location_name, location_type FROM wh_location)"""

EXTENDED_FACTS = f"""
    SELECT trip_id AS stored_trip_id, booking_id, ts_exact, ts_hour,
        pickup.location_name AS pickup_name, dropoff.location_name AS drop_name, product_name,
        {finite("booking_value")} AS booking_value
    FROM wh_trip
    LEFT JOIN wh_datetime USING (datetime_hour_id)
    LEFT JOIN wh_product USING (product_id)
    LEFT JOIN wh_location pickup ON pickup.location_id = pickup_location_id
    LEFT JOIN wh_location dropoff ON dropoff.location_id = drop_location_id
    UNION ALL
    SELECT NULL, booking_id, ts_exact, date_trunc('hour', ts_exact), pickup_name, drop_name,
        product_name, {_measure_sql("booking_value")}
    FROM {KEYED_STAGING} WHERE ts_exact IS NOT NULL"""

STORED_HOURLY_DEMAND = f"""
    SELECT datetime_hour_id, s.ts_hour, d.ts_hour AS dim_ts, cal_hour AS hour, dow, is_weekend,
        cal_month AS month, trips
    FROM {WAREHOUSE_SERIES} s
    JOIN wh_datetime d ON cal_date = s.ts_hour::DATE AND cal_hour = hour(s.ts_hour)"""

TRIP_TRAINING_SET = f"""
    SELECT trip_id, booking_id, booking_value, duration_min, ride_distance_km,
        {finite("arrive_time_min")} AS arrive_time_min, cal_hour AS hour, dow, is_weekend,
        cal_month AS month, product_id
    FROM wh_trip JOIN wh_datetime USING (datetime_hour_id)
    WHERE {COMPLETED}
        AND isfinite(ride_distance_km) AND isfinite(duration_min) AND isfinite(booking_value)"""

_PRIMARY_KEYS = {
    "wh_datetime": "datetime_hour_id",
    "wh_location": "location_id",
    "wh_product": "product_id",
    "wh_trip": "trip_id",
}
_NATURAL_KEYS = {
    "wh_datetime": "ts_hour",
    "wh_location": "location_name,location_type",
    "wh_product": "product_name",
}
_REFERENCED_TABLES = {
    "datetime_hour_id": "wh_datetime",
    "pickup_location_id": "wh_location",
    "drop_location_id": "wh_location",
    "product_id": "wh_product",
}


def _primary_key_check_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'primary_key' AS rule_name,
        '{_PRIMARY_KEYS[table]}' AS column_name, count(*) - count(DISTINCT {_PRIMARY_KEYS[table]}) AS violations
        FROM {table}"""


def _unique_check_sql(table: str) -> str:
    natural_key = _NATURAL_KEYS[table]
    return f"""SELECT '{table}', 'unique', '{natural_key}', count(*) - count(DISTINCT ({natural_key}))
        FROM (SELECT {natural_key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL"""


def _not_null_check_sql(table: str) -> str:
    return f"""SELECT '{table}', 'not_null', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE {_PRIMARY_KEYS[table]})) FROM {table})
        ON COLUMNS(*))"""


def _foreign_key_check_sql(name: str) -> str:
    return f"""SELECT 'wh_trip', 'foreign_key', '{name}', count({name}) FROM wh_trip
        WHERE {name} NOT IN (SELECT {_PRIMARY_KEYS[_REFERENCED_TABLES[name]]} FROM {_REFERENCED_TABLES[name]})"""


CONSTRAINT_VIOLATIONS = f"""
    {union_all(_PRIMARY_KEYS, _primary_key_check_sql)}
    UNION ALL {union_all(_NATURAL_KEYS, _unique_check_sql)}
    UNION ALL {union_all(_NATURAL_KEYS, _not_null_check_sql)}
    UNION ALL {union_all(_REFERENCED_TABLES, _foreign_key_check_sql)}
    UNION ALL SELECT 'wh_location', 'check', 'location_type', count(*) FROM wh_location
        WHERE location_type NOT IN ('pickup', 'drop')"""

REPAIRED_REFERENCES = """
WITH times AS (
    SELECT datetime_hour_id AS id, ts_hour,
        min(datetime_hour_id) OVER (PARTITION BY ts_hour) AS kept
    FROM wh_datetime WHERE ts_hour IS NOT NULL
), places AS (
    SELECT location_id AS id, location_name,
        min(location_id) OVER (PARTITION BY location_name, location_type) AS kept
    FROM wh_location WHERE location_name IS NOT NULL AND location_type IN ('pickup', 'drop')
), products AS (
    SELECT product_id AS id, min(product_id) OVER (PARTITION BY product_name) AS kept, product_name
    FROM wh_product WHERE product_name IS NOT NULL
), mended AS (
    SELECT trip_id, ts_hour, p.location_name AS pickup_name, d.location_name AS drop_name,
        product_name, [t.kept, p.kept, d.kept, v.kept] AS now,
        [datetime_hour_id, pickup_location_id, drop_location_id, product_id] AS was
    FROM wh_trip
    LEFT JOIN times t ON t.id = datetime_hour_id LEFT JOIN products v ON v.id = product_id
    LEFT JOIN places p ON p.id = pickup_location_id LEFT JOIN places d ON d.id = drop_location_id
)
SELECT trip_id, now[1] AS datetime_hour_id, now[2] AS pickup_location_id,
    now[3] AS drop_location_id, now[4] AS product_id, ts_hour, dayofweek(ts_hour)::INTEGER AS dow,
    pickup_name, drop_name, product_name,
    len([n FOR n IN [1, 2, 3, 4] IF was[n] <> now[n]])::INTEGER AS n_redirected,
    (list_count(was) - list_count(now))::INTEGER AS n_cleared
FROM mended"""

"""DuckDB SQL for the expected output of the booking streams after all input is processed."""

from ridemill.fields import FLAGS, MEASURES, TEXT_FIELDS
from ridemill.plans.terms_sql import CHECKED_BOOKINGS, KEYED_STAGING, each, finite
from ridemill.plans.validation_sql import STAGED_CLEAN_TRIPS

STREAMED_CLEAN_TRIPS = f"""
    SELECT row_id, booking_id, vehicle_type, pickup_location, drop_location, ts_exact, ts_hour,
        ride_distance_km, booking_value, avg_ctat_min
    FROM ({STAGED_CLEAN_TRIPS})"""

DISTINCT_BOOKINGS = f"""
    SELECT DISTINCT booking_date, booking_time, {", ".join(TEXT_FIELDS + FLAGS)},
        {each(MEASURES, finite)}
    FROM staged_bookings"""

KEYED_FACTS = f"""
    SELECT booking_id, ts_exact,
        (SELECT min(datetime_hour_id) FROM wh_datetime
         WHERE ts_hour = date_trunc('hour', ts_exact)) AS datetime_hour_id,
        (SELECT min(location_id) FROM wh_location
         WHERE location_name = pickup_name AND location_type = 'pickup') AS pickup_location_id,
        (SELECT min(location_id) FROM wh_location
         WHERE location_name = drop_name AND location_type = 'drop') AS drop_location_id,
        (SELECT min(product_id) FROM wh_product p
         WHERE p.product_name = s.product_name) AS product_id,
        booking_status, nullif({finite("booking_value")}, 0) AS booking_value
    FROM {KEYED_STAGING} s WHERE ts_exact IS NOT NULL"""

SCORABLE_BOOKINGS = f"""
    SELECT row_id, ts_exact, ride_distance AS ride_distance_km, booking_value,
        avg_ctat AS avg_ctat_min
    FROM {CHECKED_BOOKINGS} WHERE has_timestamp AND has_distance"""

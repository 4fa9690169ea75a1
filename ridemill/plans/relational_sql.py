"""DuckDB reference queries for results read back from the relational database."""

from ridemill.plans.upserts_sql import NEWEST_PREDICTION_ROWS
from ridemill.plans.warehouse_sql import TRIP_TRAINING_SET

COMPLETED_TRIPS = f"""
    SELECT trip_id, booking_id, booking_value, duration_min, ride_distance_km, hour, dow
    FROM ({TRIP_TRAINING_SET})"""

MERGED_PREDICTIONS = f"SELECT * EXCLUDE last_run FROM ({NEWEST_PREDICTION_ROWS})"

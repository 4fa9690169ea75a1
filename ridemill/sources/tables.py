"""The input tables of a data folder, each stored as ``<name>.parquet``.

Explicit schemas avoid a schema inference job and can be reused by streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemill.fields import MEASURES, TABLE_FIELDS

EXPORT_FIELDS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_zone",
    "trip_distance",
    "fare_amount",
    "price",
    "passenger_count",
    "promo_flag",
    "shared_ride",
    "paid_online",
    "child_seat",
    "gate_code",
    "updated_by",
    "surcharge",
    "driver_note",
)

_STAGED_TYPES = {"booking_date": "date", **dict.fromkeys(MEASURES, "double")}
_RAW_COLUMNS = ", ".join(f"{name} string" for name in TABLE_FIELDS)
_STAGED_COLUMNS = ", ".join(
    f"{name} {_STAGED_TYPES.get(name, 'string')}" for name in TABLE_FIELDS
)
_PREDICTION_COLUMNS = """
    trip_id bigint, booking_id string, ts_exact timestamp_ntz, ride_distance_km double,
    booking_value double, avg_ctat_min double, fare_pred double, duration_pred_min double"""

SCHEMAS = {
    "bookings_raw": f"row_id bigint, source_file string, received_at timestamp_ntz, {_RAW_COLUMNS}",
    "staged_bookings": f"{_STAGED_COLUMNS}, loaded_at timestamp_ntz",
    "trip_exports": "row_id bigint, "
    + ", ".join(f"{name} string" for name in EXPORT_FIELDS),
    "wh_datetime": """
        datetime_hour_id bigint, ts_hour timestamp_ntz, cal_date date, cal_year int,
        cal_month int, cal_day int, cal_hour int, dow int, is_weekend int""",
    "wh_location": "location_id bigint, location_name string, location_type string",
    "wh_product": "product_id bigint, product_name string",
    "wh_trip": """
        trip_id bigint, booking_id string, datetime_hour_id bigint, pickup_location_id bigint,
        drop_location_id bigint, product_id bigint, ride_distance_km double,
        booking_value double, duration_min double, arrive_time_min double,
        driver_ratings double, customer_rating double, booking_status string,
        cancelled_by_customer string, cancelled_by_driver string, incomplete_ride string,
        ts_exact timestamp_ntz""",
    "forecast_batches": """
        write_id bigint, run_no int, origin_hour timestamp_ntz, zone_name string,
        ts_hour timestamp_ntz, trips_pred double""",
    "stored_predictions": _PREDICTION_COLUMNS,
    "prediction_batches": f"write_id bigint, run_no int, {_PREDICTION_COLUMNS}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

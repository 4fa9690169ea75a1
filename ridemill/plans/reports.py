"""Business reports on products, routes and zones.

Facts are pre-aggregated by foreign key before being joined to dimensions. This keeps the joins
small and avoids skew from hot keys, such as a location that accounts for a third of all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from ridemill.fields import FLAGS, UNKNOWN
from ridemill.functions.numbers import finite_or_null
from ridemill.functions.text import is_completed, name_key
from ridemill.operators.joins import lookup_join
from ridemill.operators.ranking import top_n_per_group
from ridemill.operators.series import with_calendar_features, build_zone_series
from ridemill.operators.star import with_location_names
from ridemill.plans.registry import job
from ridemill.sources.tables import read_table


def _completed_trip_aggregates(*measures: str) -> list[Column]:
    """Build each measure's sum and count over completed trips, for ``_mean_from_totals``."""
    completed = is_completed(col("booking_status"))
    values = {name: when(completed, finite_or_null(col(name))) for name in measures}
    return [
        *(F.sum(value).alias(f"sum_{name}") for name, value in values.items()),
        *(count(value).alias(f"n_{name}") for name, value in values.items()),
    ]


def _mean_from_totals(measure: str) -> Column:
    return try_divide(F.sum(f"sum_{measure}"), F.sum(f"n_{measure}"))


@job
def daily_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings by day and product, with completed-trip revenue, distance and averages."""
    date_lookup = read_table(spark, data_dir, "wh_datetime").select(
        "datetime_hour_id", "cal_date"
    )
    measures = ("booking_value", "ride_distance_km", "duration_min", "driver_ratings")
    hourly = (
        read_table(spark, data_dir, "wh_trip")
        .groupBy("datetime_hour_id", "product_id")
        .agg(
            count("*").alias("bookings"),
            count_if(is_completed(col("booking_status"))).alias("completed"),
            *_completed_trip_aggregates(*measures),
        )
    )
    hourly_with_date = lookup_join(hourly, date_lookup, "datetime_hour_id").filter(
        isnotnull("cal_date")
    )
    return (
        lookup_join(
            hourly_with_date, read_table(spark, data_dir, "wh_product"), "product_id"
        )
        .fillna({"product_name": UNKNOWN})
        .groupBy("cal_date", "product_name")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("completed").alias("completed"),
            F.sum("sum_booking_value").alias("revenue"),
            F.sum("sum_ride_distance_km").alias("total_km"),
            _mean_from_totals("duration_min").alias("mean_duration_min"),
            _mean_from_totals("driver_ratings").alias("mean_driver_rating"),
        )
    )


@job
def top_routes(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the busiest destinations per pickup location, with mean fare and duration."""
    route_totals = (
        read_table(spark, data_dir, "wh_trip")
        .filter(is_completed(col("booking_status")))
        .groupBy("pickup_location_id", "drop_location_id")
        .agg(
            count("*").alias("trips"),
            *_completed_trip_aggregates("booking_value", "duration_min"),
        )
    )
    routes = (
        with_location_names(route_totals, read_table(spark, data_dir, "wh_location"))
        .dropna(subset=["pickup_name", "drop_name"])
        .groupBy("pickup_name", "drop_name")
        .agg(
            F.sum("trips").alias("trips"),
            _mean_from_totals("booking_value").alias("mean_fare"),
            _mean_from_totals("duration_min").alias("mean_duration_min"),
        )
    )
    ranked_routes = top_n_per_group(
        routes, ["pickup_name"], [desc("trips"), "drop_name"], limit
    )
    return ranked_routes.select("pickup_name", "rank_no", *routes.columns[1:])


@job
def zone_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes, cancellation rate and top driver cancellation reason per pickup zone."""
    by_customer, by_driver, incomplete = (col(flag) == "1" for flag in FLAGS)
    outcomes = {
        "bookings": lit(True),
        "completed": is_completed(col("booking_status")),
        "by_customer": by_customer,
        "by_driver": by_driver,
        "incomplete": incomplete,
    }
    counts_by_reason = (
        read_table(spark, data_dir, "staged_bookings")
        .groupBy(
            name_key(col("pickup_location")).alias("zone_name"),
            when(by_driver, name_key(col("driver_cancellation_reason"))).alias(
                "reason"
            ),
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
            count_if(by_customer | by_driver).alias("cancelled"),
        )
        .filter(isnotnull("zone_name"))
    )
    reason_sort_key = when(isnotnull("reason"), struct(-col("bookings"), "reason"))
    return counts_by_reason.groupBy("zone_name").agg(
        *(F.sum(name).alias(name) for name in outcomes),
        (F.sum("cancelled") / F.sum("bookings")).alias("cancel_rate"),
        min_by("reason", reason_sort_key).alias("top_driver_reason"),
    )


@job
def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's distribution of completed trips by weekday and hour, flagging one peak."""
    hourly = with_calendar_features(
        build_zone_series(read_table(spark, data_dir, "staged_bookings"))
    )
    grouped = hourly.groupBy(col("series").alias("zone_name"), "dow", "hour")
    zone_window = Window.partitionBy("zone_name")
    return grouped.agg(F.sum("trips").alias("trips")).withColumns(
        {
            "trip_share": col("trips") / F.sum("trips").over(zone_window),
            "is_peak": row_number().over(
                zone_window.orderBy(desc("trips"), "dow", "hour")
            )
            == 1,
        }
    )

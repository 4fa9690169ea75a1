"""Jobs that aggregate bookings into hourly demand and build model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemill.operators import series
from ridemill.operators.strict import filter_clean_trips
from ridemill.plans.registry import job
from ridemill.plans.validation import load_raw_bookings
from ridemill.sources.tables import read_table


def load_clean_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the citywide demand series from the clean trips in the raw bookings."""
    return series.build_clean_trip_series(
        filter_clean_trips(load_raw_bookings(spark, data_dir))
    )


def load_warehouse_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the citywide demand series from the warehouse fact table."""
    return series.build_fact_series(read_table(spark, data_dir, "wh_trip"))


def load_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pickup zone's demand series from the staged bookings."""
    return series.build_zone_series(read_table(spark, data_dir, "staged_bookings"))


def rename_series_to_zone(df: DataFrame) -> DataFrame:
    """Rename the ``series`` column to ``zone_name``."""
    return df.withColumnRenamed("series", "zone_name")


@job
def hourly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, completed trips per hour from raw bookings, in one scan and one shuffle."""
    return series.with_calendar_features(load_clean_trip_demand(spark, data_dir)).drop(
        "series"
    )


@job
def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citywide hourly demand with calendar, lag and rolling-mean features."""
    return series.with_features(load_clean_trip_demand(spark, data_dir)).drop("series")


@job
def zone_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly demand per pickup zone with calendar, lag and rolling-mean features."""
    return rename_series_to_zone(
        series.with_features(load_zone_demand(spark, data_dir))
    )


@job
def zone_demand_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill each zone's missing hours, so that lags are exactly one day and one week."""
    return rename_series_to_zone(series.fill_gaps(load_zone_demand(spark, data_dir)))


@job
def zone_future_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each zone's next week of hours, with its recent mean as the fallback forecast."""
    future_hours = series.generate_future_hours(
        series.compute_tail_stats(load_zone_demand(spark, data_dir))
    )
    return rename_series_to_zone(series.with_calendar_features(future_hours)).select(
        "zone_name",
        "ts_hour",
        "step",
        *series.CALENDAR_FEATURES,
        "last_hour",
        "recent_mean",
    )


@job
def demand_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's feature rows for a direct forecast of the warehouse demand series."""
    return series.build_horizon_features(load_warehouse_demand(spark, data_dir)).drop(
        "series"
    )


@job
def standardize_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all seven features of the warehouse training rows."""
    scaled = series.standardize(
        series.build_training_rows(load_warehouse_demand(spark, data_dir))
    )
    rename_map = {name: "z_" + name.removeprefix("trips_") for name in series.FEATURES}
    return scaled.withColumnsRenamed(rename_map).drop("series")


@job
def zone_time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's series into five expanding-window folds that never train on future data."""
    return rename_series_to_zone(
        series.summarize_folds(load_zone_demand(spark, data_dir))
    )

"""Streaming jobs that maintain demand counts and forecasts.

None of them uses a watermark, so late bookings always count toward their event-time hour. State
still stays small because it is kept per hour or per zone, never per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from ridemill.models import ridge
from ridemill.operators import series, strict
from ridemill.operators.repair import nullify_non_finite
from ridemill.plans.forecasts import ZONE_FORECAST
from ridemill.scratch import checkpoint
from ridemill.sources.keyed import KeyedTable
from ridemill.sources.store import Snapshot, Transaction
from ridemill.streaming.runner import StreamJob

HOURLY_TRIPS = KeyedTable("hourly_trips", ["ts_hour"])
COMPLETED_TRIPS = KeyedTable("hourly_completed_trips", ["ts_hour"])
ZONE_TAILS = KeyedTable("zone_tails", ["series"])
LIVE_FORECAST = KeyedTable("live_demand_forecast", ["ts_hour"])
NEWEST_FORECASTS = ZONE_FORECAST._replace(name="newest_zone_forecasts")


def count_hourly_trips(raw: DataFrame) -> StreamJob:
    """Maintain hourly counts of clean trips, upserting the hours that change."""
    counts_df = series.build_clean_trip_series(
        strict.filter_clean_trips(strict.with_strict_names(raw))
    )
    return StreamJob(
        "hourly_trips", counts_df.drop("series"), HOURLY_TRIPS.upsert, counts_hours=True
    )


def track_zone_tails(staged: DataFrame) -> StreamJob:
    """Maintain each zone's latest hour, recent mean and total, upserting the zones that change.

    Each zone's row stores its latest 24 hours with trips, which is all the history needed: an hour
    evicted from that window can never re-enter it, so its late bookings affect only the total.
    """

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        hourly_df = checkpoint(series.build_zone_series(batch_df))
        subtotals_df = hourly_df.select("series", col("trips").alias("total_trips"))
        if transaction.has(ZONE_TAILS.name):
            existing_df = transaction.read(ZONE_TAILS.name).join(
                hourly_df, "series", "left_semi"
            )
            subtotals_df = subtotals_df.unionByName(
                existing_df.select("series", "total_trips")
            )
            hourly_df = hourly_df.unionByName(
                existing_df.select("series", inline("tail"))
            )
        merged_df = hourly_df.groupBy("series", "ts_hour").agg(
            F.sum("trips").alias("trips")
        )
        totals_df = subtotals_df.groupBy("series").agg(
            F.sum("total_trips").alias("total_trips")
        )
        ZONE_TAILS.upsert(
            transaction, series.compute_tail_stats(merged_df).join(totals_df, "series")
        )

    bookings_df = staged.select(
        "booking_date", "booking_time", "booking_status", "pickup_location"
    )
    return StreamJob("zone_tails", bookings_df, upsert_batch)


def refresh_forecast(facts: DataFrame) -> StreamJob:
    """After each batch of facts, refit the ridge model and upsert next week's forecast.

    No forecast is produced until the series is long enough to fit the model.
    """

    def refit_and_forecast(
        transaction: Transaction, updated_hours_df: DataFrame
    ) -> None:
        COMPLETED_TRIPS.upsert(transaction, updated_hours_df)
        history_df = transaction.read(COMPLETED_TRIPS.name)
        forecast_df = ridge.forecast_directly(
            history_df, ridge.fit_per_series(history_df)
        )
        LIVE_FORECAST.upsert(transaction, forecast_df.select("ts_hour", "trips_pred"))

    return StreamJob(
        "live_forecast",
        series.build_fact_series(facts),
        refit_and_forecast,
        counts_hours=True,
    )


def get_next_week_forecast(snapshot: Snapshot) -> DataFrame:
    """Return the live forecast rows after the latest hour with trips."""
    last_hour = snapshot.read(COMPLETED_TRIPS.name).agg(F.max("ts_hour")).scalar()
    return snapshot.read(LIVE_FORECAST.name).filter(col("ts_hour") > last_hour)


def keep_newest_forecasts(sent: DataFrame) -> StreamJob:
    """Upsert forecast rows, keeping the latest run per key regardless of arrival order."""
    is_valid = NEWEST_FORECASTS.has_key
    version_cols = ["run_no", "write_id"]

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(is_valid).select(
            *NEWEST_FORECASTS.key, *version_cols, "trips_pred"
        )
        NEWEST_FORECASTS.keep_latest(
            transaction, nullify_non_finite(valid_df), version_cols
        )
        NEWEST_FORECASTS.set_aside(transaction, batch_df.filter(~is_valid))

    return StreamJob("newest_forecasts", sent, upsert_batch)

"""Streaming tests that feed each job three input batches and inject two failures."""

import pyarrow.parquet as pq
import pytest

from ridemill.models import trips
from ridemill.plans.demand import rename_series_to_zone
from ridemill.streaming import demand, demand_sql
from ridemill.streaming.runner import watch_table
from tests.brute_force import TunedRidge
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    stopped_at_commit,
    load_warehouse_series,
)
from tests.odd_tables import FACT


def run_with_failures(job, store, write_batch) -> None:
    """Run the job over three batches, restarting it after each injected failure.

    The second batch fails before its store commit. The third fails after its store
    commit, but before Spark records the batch as complete in the checkpoint.
    """
    write_batch(0)
    job.run(store)
    write_batch(1)
    with stopped_at_commit(1):
        job.run(store)
    job.run(store)
    write_batch(2)
    with stopped_at_commit(1, published=True):
        job.run(store)
    job.run(store)


@pytest.fixture
def stream(spark, store, odd_dir, tmp_path):
    """Return a runner that streams a table in three interleaved batches, so most rows are late."""

    def run(table: str, job_factory, data_dir: str = odd_dir) -> None:
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()

        def write_batch(batch_id: int) -> None:
            pq.write_table(rows[batch_id::3], input_dir / f"{batch_id}.parquet")

        run_with_failures(
            job_factory(watch_table(spark, str(input_dir), table)), store, write_batch
        )

    return run


def test_hourly_counts_include_late_bookings(store, odd_dir, stream):
    stream("bookings_raw", demand.count_hourly_trips)
    assert_matches_sql(
        store.read(demand.HOURLY_TRIPS.name), odd_dir, demand_sql.HOURLY_COUNTS
    )


def test_backlog_is_processed_in_bounded_batches(spark, store, odd_dir):
    source = watch_table(
        spark, f"{odd_dir}/bookings_raw.parquet", "bookings_raw", batch_bytes=1
    )
    demand.count_hourly_trips(source).run(store)
    assert store.snapshot().version == 3
    assert_matches_sql(
        store.read(demand.HOURLY_TRIPS.name), odd_dir, demand_sql.HOURLY_COUNTS
    )


def test_latest_forecast_run_is_kept_regardless_of_arrival_order(
    store, odd_dir, stream
):
    stream("forecast_batches", demand.keep_newest_forecasts)
    latest_df = store.read(demand.NEWEST_FORECASTS.name)
    assert_matches_sql(latest_df, odd_dir, demand_sql.NEWEST_FORECASTS)


def test_zone_tails_match_batch_query(store, odd_dir, stream):
    stream("staged_bookings", demand.track_zone_tails)
    tails_df = rename_series_to_zone(store.read(demand.ZONE_TAILS.name).drop("tail"))
    assert_matches_sql(tails_df, odd_dir, demand_sql.ZONE_TAILS)


def test_final_refresh_matches_forecast_on_full_fact_table(store, odd_dir, stream):
    stream("wh_trip", demand.refresh_forecast)
    expected = TunedRidge(load_warehouse_series(odd_dir)).forecast.items()
    assert_same_rows(
        demand.get_next_week_forecast(store.snapshot()).collect(), expected
    )


def test_short_series_produces_no_forecast(store, tables, stream):
    facts = [{**FACT, "trip_id": trip_id} for trip_id in range(3)]
    stream("wh_trip", demand.refresh_forecast, tables(wh_trip=facts))
    assert demand.get_next_week_forecast(store.snapshot()).isEmpty()

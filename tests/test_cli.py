import shutil

import pytest

from ridemill.cli import main
from ridemill.plans import demand_sql
from tests.helpers import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("ridemill.cli.build_session", lambda: spark)


def test_list_prints_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"run_booking_etl", "hourly_trips", "top_routes"} < set(descriptions)


def test_report_can_be_stored_and_published(small_dir, store, database, capsys):
    main(["run", "hourly_trips", small_dir, "--output", store.location, "--show", "2"])
    main(["publish", store.location, "hourly_trips"])
    assert "is_weekend" in capsys.readouterr().out
    assert_matches_sql(
        database.read_table("hourly_trips"), small_dir, demand_sql.HOURLY_TRIPS
    )


def test_publish_preserves_older_forecast_rows(spark, small_dir, store, database):
    existing_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2020-01-01' AS ts_hour, 7 AS trips_pred"
    )
    database.upsert("hourly_demand_forecast", existing_df, ["ts_hour"])
    main(["run", "forecast_demand_ridge", small_dir, "--output", store.location])
    main(["publish", store.location, "hourly_demand_forecast"])
    assert database.read_table("hourly_demand_forecast").count() == 169


def test_run_accepts_only_options_supported_by_job(small_dir, store):
    command = [
        "run",
        "forecast_demand_ridge",
        small_dir,
        "--output",
        store.location,
        "--set",
    ]
    main([*command, "horizon=48"])
    assert store.read("hourly_demand_forecast").count() == 48
    with pytest.raises(SystemExit, match="no option bins"):
        main([*command, "bins=8"])


def test_stream_processes_available_data_and_terminates(small_dir, store, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{small_dir}/staged_bookings.parquet", tmp_path / "in")
    command = [
        "stream",
        "look_up_facts",
        str(tmp_path / "in"),
        "--output",
        store.location,
    ]
    with pytest.raises(SystemExit, match="--warehouse"):
        main(command)
    main([*command, "--warehouse", small_dir])
    assert store.read("fact_trip").filter("product_id IS NOT NULL").count() > 0

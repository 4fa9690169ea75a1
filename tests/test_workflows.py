"""End-to-end workflow tests on synthetic booking files."""

import random
from datetime import datetime, timedelta

import pytest

from ridemill.errors import MissingColumnsError, NotEnoughDataError
from ridemill.plans import workflows
from ridemill.plans.validation import STAGING_TABLE
from tests.brute_force import HOUR
from tests.helpers import stopped_at_commit, write_files, make_zip

START = datetime(2024, 3, 1)
HOURS = 240
HEADER = "Date,Time,Booking ID,Booking Status,Pickup Location,Ride Distance,Booking Value,Avg CTAT"


def build_booking_lines() -> list[str]:
    """Generate CSV lines with three completed trips and one cancelled trip per hour."""
    rng, lines = random.Random(3), []
    for i in range(4 * HOURS):
        timestamp = START + timedelta(minutes=15 * i)
        km = rng.randint(1, 30)
        status = "Cancelled" if i % 4 == 3 else "Completed"
        measures = f"{km},{20 * km + rng.randint(0, 9)},{2 * km + rng.randint(0, 3)}"
        lines.append(
            f"{timestamp:%Y-%m-%d,%H:%M:%S},B{i},{status},Zone {km % 3},{measures}"
        )
    return lines


def build_csv_bytes(header: str, lines: list[str]) -> bytes:
    return "\n".join([header, *lines]).encode()


def test_booking_etl_can_be_rerun_after_failure(spark, tmp_path, store):
    extra_lines = [
        "2024-03-01,0:05,,Completed,,5,100,10,1,x",
        "2024-03-01,0:06,far,Completed,,99,1,1",
    ]
    files = {
        "main.csv": build_csv_bytes(HEADER, build_booking_lines()),
        "extra.csv": build_csv_bytes(f"{HEADER},Tip %.,Hour", extra_lines),
        "sub/ignored.csv": build_csv_bytes(HEADER, build_booking_lines()),
    }
    input_dir = write_files(tmp_path / "in", files)
    with stopped_at_commit(2, published=True):
        workflows.run_booking_etl(spark, input_dir, store.location)
    summary_df = workflows.run_booking_etl(spark, input_dir, store.location)
    result = {row.output_name: row[1:] for row in summary_df.collect()}

    last_trip_ts = START + HOURS * HOUR - timedelta(minutes=30)
    assert result["staging"] == (3 * HOURS + 1, START, last_trip_ts, None, None)
    assert result["demand"][:3] == (
        168,
        START + HOURS * HOUR,
        START + (HOURS + 167) * HOUR,
    )
    assert (
        result["fare"][:3] == result["duration"][:3] == (3 * HOURS, START, last_trip_ts)
    )
    assert result["fare"][3] < 5 and result["duration"][4] > 0.95
    assert "tip_%." in store.read(STAGING_TABLE).columns


@pytest.mark.parametrize(
    "files, error",
    [
        ({"a.txt": b""}, FileNotFoundError),
        ({"a.csv": b""}, MissingColumnsError),
        (
            {"a.csv": build_csv_bytes(HEADER.replace("Distance", "Distance "), [])},
            MissingColumnsError,
        ),
        (
            {"a.csv": build_csv_bytes(HEADER, build_booking_lines()[: 4 * 169])},
            NotEnoughDataError,
        ),
    ],
    ids=["no_csv", "empty_csv", "no_distance", "too_few_hours"],
)
def test_booking_etl_rejects_invalid_input(spark, tmp_path, files, error):
    with pytest.raises(error):
        workflows.run_booking_etl(spark, write_files(tmp_path, files))


def test_warehouse_row_counts_match_for_duplicate_files_and_archives(
    spark, tmp_path, store
):
    lines = build_booking_lines()
    files = {
        "a/main.csv": build_csv_bytes(
            HEADER, [*lines, "2024-03-01,9:30,no seconds,Completed,Zone 9"]
        ),
        "noted.csv": build_csv_bytes(
            f"{HEADER},Note", [f"{lines[0]},differs", f"{lines[1]},"]
        ),
    }
    csv_dir = write_files(
        tmp_path / "tree", {**files, "copy.csv": files["a/main.csv"].upper()}
    )
    archive_dir = write_files(tmp_path / "archives", {"all.zip": make_zip(files)})
    expected = {
        "staging": 4 * HOURS + 2,
        "dim_datetime_hour": HOURS,
        "dim_location": 5,
        "dim_product": 1,
        "fact_trip": 4 * HOURS + 1,
        "hourly_demand": HOURS,
        "hourly_demand_forecast": 168,
        "trip_predictions": 3 * HOURS + 1,
    }
    for input_dir in (csv_dir, archive_dir):
        counts_df = workflows.run_warehouse_workflow(spark, input_dir, store.location)
        assert dict(counts_df.collect()) == expected

    assert store.read(workflows.QUALITY_REPORT_TABLE).count() == len(
        store.read(STAGING_TABLE).columns
    )
    assert store.snapshot().properties[workflows.ACCURACY_KEY]["fare"]["r2"] > 0.95

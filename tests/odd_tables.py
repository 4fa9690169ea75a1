"""Synthetic input tables with edge-case rows. Malformed values are intentional."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridemill.sources.tables import SCHEMAS

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
LARGE_ID = 10**12

RAW_TRIP = {
    "source_file": "odd.csv",
    "received_at": DST_GAP_TIMESTAMP,
    "booking_date": "2024-03-10",
    "booking_time": "02:30:00",
    "booking_id": "ODD",
    "booking_status": "Completed",
    "vehicle_type": "Mini",
    "pickup_location": "Harbour",
    "drop_location": "Old Mill",
    "avg_ctat": "20",
    "booking_value": "150",
    "ride_distance": "7.5",
}
STAGED_TRIP = {
    **RAW_TRIP,
    "booking_date": date(2024, 3, 10),
    "avg_ctat": 20.0,
    "booking_value": 150.0,
    "ride_distance": 7.5,
    "loaded_at": DST_GAP_TIMESTAMP,
}
FACT = {
    "booking_id": "ODD",
    "datetime_hour_id": LARGE_ID,
    "pickup_location_id": LARGE_ID,
    "drop_location_id": LARGE_ID + 1,
    "product_id": LARGE_ID,
    "ride_distance_km": 7.5,
    "booking_value": 150.0,
    "duration_min": 20.0,
    "booking_status": "COMPLETED",
    "ts_exact": datetime(2023, 12, 19, 23, 59, 59, 999999),
}

NUMBERS = [
    "0",
    "-0",
    "60",
    "60.01",
    "240",
    "2000",
    "2001",
    "7.",
    ".5",
    "+1e1",
    " 8 ",
    "\t8",
    "8\n",
]
NUMBERS += [
    "7d",
    "7,5",
    "0x1p3",
    "1e999",
    "inf",
    "NaN",
    "٣",
    "１２",
    ".",
    "-",
    "",
    "1-2",
    None,
]
DATES = [
    "02/29/2024",
    "2023-02-29",
    "2024-1-05",
    " 2024-01-05",
    "0000-01-01",
    "13/01/2024",
]
DATES += ["2024-01-05 10:00:00", "2024-01-05\n", '"2024-01-05"', None]
TIMES = ["9:5", "9:5:7", "23:59:59", "24:00", "10:60", "10:00:60"]
TIMES += ["10:00:00.5", "10:00 ", "10", None]
STATUSES = [
    " completed\t",
    " COMPLETED　",
    "completed ",
    "Completed.",
    "",
    "null",
    None,
]
NAMES = [
    "",
    " ",
    "\t ",
    "NA",
    " NA",
    "'nan'",
    "“San  José”",
    "San José",
    "Straße",
    "東京",
]
NAMES += ["™ ½ ﬁ", "a 東 b", " UNKNOWN ", "😀", "～", "two\nlines", "x " * 20_000, None]
DOUBLES = [0.0, -0.0, -3.0, nan, inf, -inf, None]


def _generate_row_variants(base_row: dict, **column_values: list) -> list[dict]:
    """Return the base row twice, plus one variant per listed value of each column."""
    variants = [
        {**base_row, column: value}
        for column, values in column_values.items()
        for value in values
    ]
    return [base_row, base_row, *variants]


def _add_row_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{**row, id_column: LARGE_ID + 3 * index} for index, row in enumerate(rows)]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    timestamps = ["2024-03-10t2:30", "03/10/2024", "2024-03-10 "]
    timestamps += ["2024-03-10T03:01:30", "2024-03-10x1:1"]
    hour_row = {
        "ts_hour": DST_GAP_TIMESTAMP.replace(minute=0),
        "cal_date": date(2024, 3, 10),
        "cal_hour": 2,
    }
    forecast_row = {
        "origin_hour": datetime(2024, 3, 9, 2),
        "ts_hour": hour_row["ts_hour"],
    }
    predictions = [2.999, 2.0**31, 2.0**31 - 0.5, *DOUBLES]
    return {
        "bookings_raw": _add_row_ids(
            "row_id",
            _generate_row_variants(
                RAW_TRIP,
                booking_date=DATES,
                booking_time=TIMES,
                booking_status=STATUSES,
                booking_id=NAMES,
                pickup_location=NAMES,
                ride_distance=NUMBERS,
                booking_value=NUMBERS,
                avg_ctat=NUMBERS,
                incomplete_rides=["1", "1.0", "yes"],
            ),
        ),
        "staged_bookings": _generate_row_variants(
            STAGED_TRIP,
            booking_date=[date(2021, 6, 1), None],
            booking_time=[*TIMES, "unknown"],
            booking_status=STATUSES,
            customer_id=NAMES,
            pickup_location=NAMES,
            drop_location=NAMES,
            vehicle_type=NAMES,
            booking_value=DOUBLES,
            ride_distance=DOUBLES,
            cancelled_rides_by_driver=["1", " 1", "1.0"],
        ),
        "trip_exports": _add_row_ids(
            "row_id",
            _generate_row_variants(
                {
                    "pickup_datetime": "2024-03-10 01:59:00",
                    "dropoff_datetime": "2024-03-10 2:30",
                },
                pickup_datetime=timestamps,
                dropoff_datetime=timestamps,
                fare_amount=["$1,234.50", "-0", "１２．５", "1.2.3"],
                price=["1.234,50", "€ -3,5", "1,2,3"],
                shared_ride=["Sí", '"NO"', " none"],
                paid_online=["1", "maybe"],
                driver_note=NAMES,
            ),
        ),
        "wh_datetime": _add_row_ids(
            "datetime_hour_id", [{**hour_row, "dow": 0}, hour_row, {}, {}]
        ),
        "wh_location": _add_row_ids(
            "location_id",
            _generate_row_variants(
                {"location_name": "harbour", "location_type": "pickup"},
                location_name=["Harbour", None],
                location_type=["Pickup", None],
            ),
        ),
        "wh_product": _add_row_ids("product_id", [{}, {}, {"product_name": "unknown"}]),
        "wh_trip": _add_row_ids(
            "trip_id",
            _generate_row_variants(
                FACT,
                booking_id=NAMES,
                booking_status=STATUSES,
                booking_value=DOUBLES,
                ride_distance_km=DOUBLES,
                arrive_time_min=[*DOUBLES, 1e300],
                datetime_hour_id=[LARGE_ID + 3, LARGE_ID + 6, LARGE_ID + 10, -1, None],
                pickup_location_id=[LARGE_ID + 9, LARGE_ID + 16, None],
                drop_location_id=[LARGE_ID, LARGE_ID + 3, LARGE_ID + 17],
                product_id=[LARGE_ID + 6, LARGE_ID + 7, None],
                ts_exact=[None],
            ),
        ),
        "forecast_batches": _add_row_ids(
            "write_id",
            [
                {
                    **forecast_row,
                    "run_no": run_no,
                    "zone_name": zone,
                    "trips_pred": prediction,
                }
                for index, zone in enumerate(
                    ["harbour", "Harbour", "", *"abcdefg", None]
                )
                for run_no, prediction in [
                    (4, 1.0),
                    (4, predictions[index % len(predictions)]),
                    (-1, 5.0),
                ]
            ],
        ),
        "stored_predictions": _add_row_ids(
            "trip_id",
            _generate_row_variants(
                {"ts_exact": DST_GAP_TIMESTAMP}, booking_value=DOUBLES, booking_id=NAMES
            ),
        ),
        "prediction_batches": _add_row_ids(
            "write_id",
            [
                {
                    "run_no": run_no,
                    "trip_id": trip_id,
                    "booking_value": 5.0,
                    "fare_pred": prediction,
                }
                for run_no, trip_id in itertools.product(
                    [9, 0], [LARGE_ID, LARGE_ID + 1, -5, None]
                )
                for prediction in ([1.0, nan] if run_no else [nan, 5.0])
            ],
        ),
    }


def _write_tables(
    source: str, folder: Path, rows: dict[str, list[dict]], keep_source: bool
) -> str:
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source}/{name}.parquet")
        parts = [pa.Table.from_pylist(rows.get(name, []), source_table.schema)]
        if keep_source:
            midpoint = len(source_table) // 2
            parts += [source_table.slice(midpoint), source_table.slice(0, midpoint)]
        (folder / f"{name}.parquet").mkdir()
        for index, part in enumerate(parts):
            pq.write_table(part, folder / f"{name}.parquet" / f"part-{index}.parquet")
    return str(folder)


def extend(source: str, folder: Path) -> str:
    """Copy a data directory, splitting tables into out-of-order files and adding edge-case rows."""
    return _write_tables(source, folder, _build_edge_case_rows(), keep_source=True)


def create_data_dir_from_rows(source: str, folder: Path, **rows: list[dict]) -> str:
    """Create a data directory containing only the given rows, using the schemas of ``source``."""
    return _write_tables(source, folder, rows, keep_source=False)

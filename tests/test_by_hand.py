"""Test reports and profiles on small synthetic inputs against hand-calculated results."""

from datetime import date
from math import inf, nan

import pytest

from ridemill.operators.profiling import get_first_values
from ridemill.plans import profiles, reports
from tests.helpers import assert_same_rows

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
NEXT_MONDAY = date(2024, 1, 8)


def build_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def test_daily_product_summary(spark, tables):
    data_dir = tables(
        wh_datetime=build_rows(
            "datetime_hour_id cal_date", (1, MONDAY), (2, MONDAY), (3, None)
        ),
        wh_product=build_rows(
            "product_id product_name", (1, "van"), (2, "van"), (3, None)
        ),
        wh_trip=build_rows(
            "datetime_hour_id product_id booking_status booking_value ride_distance_km"
            " duration_min driver_ratings",
            (1, 1, "Completed", 100, 4, 10, 5),
            (2, 2, "COMPLETED", -30, nan, 20, None),
            (1, 1, "completed ", 999, 9, 99, 1),
            (1, 3, "Cancelled", 7, 7, 7, 4),
            (1, 9, None, 7, 7, 7, 4),
            (3, 1, "Completed", 5, 5, 5, 5),
            (9, 1, "Completed", 5, 5, 5, 5),
        ),
    )
    assert_same_rows(
        reports.daily_product_summary(spark, data_dir).collect(),
        [
            (MONDAY, "van", 3, 2, 70.0, 4.0, 15.0, 5.0),
            (MONDAY, "unknown", 2, 0, *[None] * 4),
        ],
    )


def test_top_routes(spark, tables):
    data_dir = tables(
        wh_location=build_rows(
            "location_id location_name", *enumerate([*"abcdd", None])
        ),
        wh_trip=build_rows(
            "pickup_location_id drop_location_id booking_status booking_value duration_min",
            (0, 3, "completed", 10, 1),
            (0, 4, "completed", 30, inf),
            *((0, drop_id, "Completed", None, 2) for drop_id in (2, 1, 0, 5, 9)),
            (0, 2, "cancelled", 1, 1),
            (3, 0, "completed", 8, 3),
        ),
    )
    assert_same_rows(
        reports.top_routes(spark, data_dir).collect(),
        [
            ("a", 1, "d", 2, 20.0, 1.0),
            ("a", 2, "a", 1, None, 2.0),
            ("a", 3, "b", 1, None, 2.0),
            ("d", 1, "a", 1, 8.0, 3.0),
        ],
    )


def test_zone_cancellation_rates(spark, tables):
    bookings = build_rows(
        "pickup_location booking_status cancelled_rides_by_customer cancelled_rides_by_driver"
        " incomplete_rides driver_cancellation_reason",
        ("Pier", "Completed", "1", "1", None, "Tyre"),
        (" pier ", "x", None, "1", "1", " RAIN"),
        ("PIER", "x", "1.0", " 1", None, "tyre"),
        ("pier", "completed", None, None, None, "tyre"),
        ("mill", None, None, "1", None, " "),
        (" ", "completed", "1", "1", "1", "lost"),
    )
    assert_same_rows(
        reports.zone_cancellation_rates(
            spark, tables(staged_bookings=bookings)
        ).collect(),
        [("pier", 4, 2, 1, 2, 1, 0.5, "rain"), ("mill", 1, 0, 0, 1, 0, 1.0, None)],
    )


def test_weekly_demand_profile(spark, tables):
    bookings = build_rows(
        "pickup_location booking_status booking_date booking_time",
        ("Pier", "Completed", MONDAY, "09:59:59"),
        ("pier", "completed", NEXT_MONDAY, "09:00:00"),
        *[("pier", "completed", TUESDAY, "08:30:00")] * 2,
        ("pier", "completed", MONDAY, "07:00:00"),
        ("pier", "cancelled", MONDAY, "07:00:00"),
        ("pier", "completed", MONDAY, "unknown"),
    )
    assert_same_rows(
        reports.weekly_demand_profile(
            spark, tables(staged_bookings=bookings)
        ).collect(),
        [
            ("pier", 0, 7, 1, 0.2, False),
            ("pier", 0, 9, 2, 0.4, True),
            ("pier", 1, 8, 2, 0.4, False),
        ],
    )


@pytest.fixture
def fares(tables) -> str:
    values = [
        ("Van", 0.0),
        ("Van", -0.0),
        ("van ", 3.0),
        ("Van", 9.0),
        ("", nan),
        (None, None),
    ]
    return tables(staged_bookings=build_rows("vehicle_type booking_value", *values))


def test_data_quality_report(spark, fares):
    report_df = profiles.data_quality_report(spark, fares).filter("non_null > 0")
    assert sorted(report_df.collect()) == [
        ("booking_value", "double", 4, 2, 33.33, 3, 20),
        ("vehicle_type", "string", 5, 1, 16.67, 3, 21),
    ]


def test_describe_measures_by_product(spark, fares):
    stats_df = profiles.describe_measures_by_product(spark, fares)
    assert stats_df.count() == 12
    assert_same_rows(
        stats_df.filter("n_values > 0").collect(),
        [("van", "booking_value", 4, 3.0, 18**0.5, 0.0, 0.0, 1.5, 4.5, 9.0)],
    )


def test_top_value_counts(spark, fares):
    counts_df = profiles.top_value_counts(spark, fares).drop("column_name")
    assert sorted(counts_df.collect()) == [(1, "Van", 3), (2, "", 1), (3, "van ", 1)]


def test_get_first_values_handles_dense_late_populated_and_sparse_columns(spark):
    df = spark.range(-50, 100_000).selectExpr(
        "id",
        "'x' AS dense",
        "if(id > 90000, 'y', 'NA') AS late",
        "if(id = 777, 'z', ' ') AS rare",
    )
    first_values_df = get_first_values(df, ["dense", "late", "rare"], ["id"], limit=2)
    assert sorted(first_values_df.select("column_name", "id").collect()) == [
        ("dense", -50),
        ("dense", -49),
        ("late", 90001),
        ("late", 90002),
        ("rare", 777),
    ]

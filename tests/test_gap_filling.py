"""Tests for gap filling in hourly demand series. All counts and bookings are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from ridemill.operators import series
from ridemill.plans import demand
from ridemill.session import overriding
from tests.brute_force import HOUR
from tests.helpers import assert_same_rows, get_physical_plan

SCHEMA = "series string, ts_hour timestamp_ntz, trips bigint"
START = datetime(2024, 3, 1)


def expected_gap_filled_rows(counts: dict[tuple[str, datetime], int]) -> list[tuple]:
    days = {hour.replace(hour=0) for _, hour in counts}
    rows = []
    for name in {name for name, _ in counts}:
        observed_hours = sorted(
            hour for series_name, hour in counts if series_name == name
        )
        for hour in (day + n * HOUR for day in days for n in range(24)):
            if observed_hours[0] <= hour <= observed_hours[-1]:
                lag_hours = [hour - lag * HOUR for lag in (0, 24, 168)]
                lag_counts = [
                    counts.get((name, ts), 0) if ts >= observed_hours[0] else None
                    for ts in lag_hours
                ]
                rows.append((name, hour, *lag_counts))
    return rows


def test_missing_hours_are_generated_after_final_shuffle_and_sort(spark, small_dir):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(demand.zone_demand_gap_filled(spark, small_dir))
    operators_from_root = re.findall(r"- (Exchange|Generate|Sort|Union|Window)\b", plan)
    assert operators_from_root[:5] == [
        "Generate",
        "Window",
        "Sort",
        "Exchange",
        "Union",
    ]
    assert "SortMergeJoin" not in plan


def test_long_series_is_distributed_across_partitions(spark):
    df = spark.createDataFrame(
        [("a", START + n * 24 * HOUR, 1) for n in range(700)], SCHEMA
    )
    partition_sizes = dict(
        series.fill_gaps(df).groupBy(spark_partition_id()).count().collect()
    )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 2


@pytest.mark.parametrize("n_counts, n_tasks", [(10, 4), (95, 10), (200, 20)])
def test_partition_count_scales_with_input_size(spark, monkeypatch, n_counts, n_tasks):
    monkeypatch.setattr(series, "COUNTS_PER_TASK", 10)
    df = spark.createDataFrame([(str(n), START, 1) for n in range(n_counts)], SCHEMA)
    assert series.fill_gaps(df).rdd.getNumPartitions() == n_tasks


def test_fills_sparse_and_dense_series_with_missing_days_and_extreme_dates(spark):
    rng = random.Random(1)
    hours = [
        START + n * HOUR for n in range(40 * 24) if n // 24 not in (1, 7, 11, 12, 30)
    ]
    counts = {
        (f"zone {size}", hour): rng.randint(1, 99)
        for size in (1, 2, 5, 40, 200, len(hours))
        for hour in rng.sample(hours, size)
    }
    counts["zone 5", datetime(1700, 1, 1, 22)] = 3
    counts["zone 40", datetime(9999, 12, 31, 23)] = 4
    df = spark.createDataFrame([(*key, trips) for key, trips in counts.items()], SCHEMA)
    assert_same_rows(series.fill_gaps(df).collect(), expected_gap_filled_rows(counts))


def test_fill_gaps_handles_nulls_and_duplicate_rows(spark):
    rows = [
        ("a", START, 2),
        ("a", START, 5),
        ("a", START, 5),
        ("a", START + 2 * HOUR, None),
        ("a", None, 9),
        ("timeless", None, 9),
        ("", START, 1),
        (None, START, 7),
        (None, START + HOUR, 7),
    ]
    expected = [
        ("a", 0, 5),
        ("a", 1, 0),
        ("a", 2, 0),
        ("", 0, 1),
        (None, 0, 0),
        (None, 1, 0),
    ]
    assert_same_rows(
        series.fill_gaps(spark.createDataFrame(rows, SCHEMA)).collect(),
        [(name, START + n * HOUR, trips, None, None) for name, n, trips in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert series.fill_gaps(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_duplicate_bookings_and_excludes_invalid_records(spark, tables):
    booking = {
        "booking_id": "1",
        "booking_status": "Completed",
        "pickup_location": "Pier",
        "booking_date": date(2024, 3, 10),
        "booking_time": "01:30:00",
    }
    overrides = [
        {},
        {},
        {"booking_time": "03:00:00", "booking_id": None},
        {"booking_time": "unknown"},
        {"booking_date": None},
        {"booking_status": None},
        {"pickup_location": None},
        {"pickup_location": " "},
    ]
    data_dir = tables(staged_bookings=[booking | override for override in overrides])
    assert_same_rows(
        demand.zone_demand_gap_filled(spark, data_dir).collect(),
        [
            ("pier", datetime(2024, 3, 10, hour), n, None, None)
            for hour, n in [(1, 2), (2, 0), (3, 1)]
        ],
    )

import math
from collections import Counter, defaultdict

import pytest

from ridemill.fields import MEASURES, TABLE_FIELDS, TEXT_FIELDS
from ridemill.plans import profiles
from tests import brute_force
from tests.helpers import read_table_records


@pytest.fixture(scope="module")
def raw_values(odd_dir) -> dict[str, list]:
    """Return the raw values by column, with missing and blank values replaced by None."""

    def blank_to_none(text: str | None) -> str | None:
        return text if (brute_force.present(text) or "").strip() else None

    rows = read_table_records(odd_dir, "bookings_raw")
    return {name: [blank_to_none(row[name]) for row in rows] for name in TABLE_FIELDS}


def assert_within_rank_error(
    estimates, values: list[float], quantiles, rank_error: float
) -> None:
    if not values:
        assert list(estimates) == [None] * len(quantiles)
        return
    sorted_values, n = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, q in zip(estimates, quantiles, strict=True):
        low = math.floor((q - rank_error) * n)
        high = math.ceil((q + rank_error) * n) + 1
        assert (
            sorted_values[max(low, 1) - 1]
            <= estimate
            <= sorted_values[min(high, n) - 1]
        )


def test_null_counts_are_exact_and_distinct_counts_within_tolerance(
    spark, odd_dir, raw_values
):
    report = profiles.approx_quality_report(spark, odd_dir).collect()
    assert sorted(row.column_name for row in report) == sorted(TABLE_FIELDS)
    for name, non_null, n_null, approx_distinct in report:
        values = raw_values[name]
        assert (n_null, non_null + n_null) == (values.count(None), len(values))
        assert approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


def test_repair_limits_are_within_rank_error(spark, odd_dir, raw_values):
    report = profiles.approx_repair_limits(spark, odd_dir).collect()
    assert sorted(row.measure_name for row in report) == sorted(MEASURES)
    for name, n_values, *estimates in report:
        numbers = [
            n for n in map(brute_force.number, raw_values[name]) if n is not None
        ]
        assert n_values == len(numbers)
        assert_within_rank_error(estimates, numbers, (0.01, 0.5, 0.99), 0.001)


def test_zone_profiles_are_within_tolerance(spark, odd_dir):
    rows_by_zone = defaultdict(list)
    for row in read_table_records(odd_dir, "staged_bookings"):
        rows_by_zone[(row["pickup_location"] or "").strip(" ").lower()].append(row)
    report = profiles.approx_zone_profile(spark, odd_dir).collect()
    assert sorted(row.zone_name for row in report) == sorted(filter(None, rows_by_zone))
    for zone, n_bookings, n_fares, approx_customers, *quartiles in report:
        fares = [
            row["booking_value"]
            for row in rows_by_zone[zone]
            if row["booking_value"] is not None
        ]
        fares = list(filter(math.isfinite, fares))
        assert (n_bookings, n_fares) == (len(rows_by_zone[zone]), len(fares))
        exact_customers = len(
            {row["customer_id"] for row in rows_by_zone[zone]} - {None}
        )
        assert approx_customers == pytest.approx(exact_customers, rel=0.1, abs=2)
        assert_within_rank_error(quartiles, fares, (0.25, 0.5, 0.75), 0.01)


def test_all_frequent_values_are_reported(spark, odd_dir, raw_values):
    report = profiles.approx_frequent_values(spark, odd_dir).collect()
    for name in TEXT_FIELDS:
        counts = Counter(filter(None, raw_values[name]))
        total = counts.total()
        actual = {row.field_value: row for row in report if row.column_name == name}
        assert {value for value in counts if counts[value] >= total / 100} <= set(
            actual
        )
        for value, row in actual.items():
            assert row.n_values == total and counts[value] >= total / 200
            assert row.approx_count == pytest.approx(counts[value], abs=total / 200)


def test_empty_table_reports_one_row_per_column(spark, empty_dir):
    counts = profiles.approx_quality_report(spark, empty_dir).collect()
    assert sorted(counts) == sorted((name, 0, 0, 0) for name in TABLE_FIELDS)
    limits = profiles.approx_repair_limits(spark, empty_dir).collect()
    assert sorted(limits) == sorted((name, 0, None, None, None) for name in MEASURES)

import math
import sys
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, hour, lit

from ridemill.functions import names, numbers, text, times
from tests import brute_force, odd_tables


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, dtype="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_clean_text_examples(apply):
    cases = {
        "“San  José”": "san jose",
        "Straße": "strae",
        "東京": "",
        "a 東 b": "a  b",
        "Brand™": "brandTM",
        "'NaN'": "nan",
        "NaN": None,
        "\t\N{NO-BREAK SPACE}": None,
        '""': "",
    }
    assert apply(text.clean_text, cases) == list(cases.values())


def test_clean_text_matches_python_for_all_decomposable_and_whitespace_characters(
    apply,
):
    chars = [chr(code) for code in range(32, sys.maxunicode + 1)]
    special_chars = [
        char for char in chars if unicodedata.decomposition(char) or char.isspace()
    ]
    values = [
        f"{char}A{char}{char}b" for char in chars[:96] + special_chars
    ] + odd_tables.NAMES
    assert apply(text.clean_text, values) == [
        brute_force.clean_text(value) for value in values
    ]


def test_strip_and_filled_handle_unicode_whitespace(apply):
    values = [
        *odd_tables.NAMES,
        *odd_tables.STATUSES,
        " é ",
        "é",
        "a" + " " * 50_000 + "é\x85",
    ]
    assert apply(text.strip, values) == [value and value.strip() for value in values]
    expected = [
        None if brute_force.clean_text(value) is None else value for value in values
    ]
    assert apply(text.filled, values) == expected


def test_name_key_trims_only_plain_spaces(apply):
    assert apply(text.name_key, [" Mill ", "\tA", "  ", "NA"]) == [
        "mill",
        "\ta",
        None,
        "na",
    ]


def test_read_number_accepts_only_finite_decimals(apply):
    expected = [brute_force.number(value) for value in odd_tables.NUMBERS]
    assert apply(numbers.read_number, odd_tables.NUMBERS) == expected


@pytest.mark.parametrize("mark", [".", ","])
def test_read_money(apply, mark):
    values = [
        "$1,234.50",
        "1.234,50",
        "€ -3,5",
        "12-50",
        "free",
        "9" * 400,
        *odd_tables.NUMBERS,
    ]
    expected = [brute_force.parse_money(value, mark) for value in values]
    assert apply(lambda value: numbers.read_money(value, mark), values) == expected
    assert 1234.5 in expected


def test_read_boolean_ignores_digits(apply):
    assert apply(text.read_boolean, ["si", "n", "1", "none"]) == [
        True,
        False,
        None,
        None,
    ]


def test_clip_preserves_null_and_bounds_reject_nan(apply):
    values = [-1.0, 0.0, 60.0, 60.01, None]
    assert apply(lambda v: numbers.clip(v, 0, 60), values, "double") == [
        0,
        0,
        60,
        60,
        None,
    ]
    in_range = apply(numbers.DISTANCE_BOUNDS.holds, [*values, math.nan], "double")
    assert in_range == [False, False, True, False, None, False]


def test_percentage_rounds_half_to_even(apply):
    percentages = apply(
        lambda count: numbers.percentage(count, lit(20_000)), [1, 3, 5, 201], "bigint"
    )
    assert percentages == [0.0, 0.02, 0.02, 1.0]


def test_read_time_zero_pads_and_optionally_requires_seconds(apply):
    values = ["9:5:7", "2:30", "24:00:00"]
    assert apply(times.read_time, values) == ["09:05:07", "02:30:00", None]
    assert apply(lambda value: times.read_time(value, True), values) == [
        "09:05:07",
        None,
        None,
    ]


def test_read_timestamp_handles_all_formats(apply):
    dates = [*odd_tables.DATES[:-1], "2024-03-10", "1582-10-10", "9999-12-31"]
    values = [
        f"{date}{sep}{time}"
        for date in dates
        for sep in " Tx"
        for time in odd_tables.TIMES
    ]
    values += dates
    assert apply(times.read_timestamp, values) == [
        brute_force.timestamp(v) for v in values
    ]


def test_calendar_features_on_sunday_in_session_timezone_dst_gap(apply):
    def extract_features(timestamp):
        extra_features = [
            times.weekday_from_sunday(timestamp),
            hour(times.truncate_to_hour(timestamp)),
        ]
        return array(*times.calendar_features(timestamp).values(), *extra_features)

    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 5)]
    assert apply(extract_features, timestamps, "timestamp_ntz") == [
        [2, 6, 1, 3, 0, 2],
        [23, 2, 0, 12, 3, 23],
    ]


def test_header_normalization(apply):
    headers = ["Ride Distance", "Ride Distance ", "Tip %", "Fare (USD)", "Año__2", "?"]
    strict = ["ride_distance_km", "ride_distance", "tip_%", "fare_(usd)", "año__2", "?"]
    generic = ["ride_distance", "ride_distance", "tip_pct", "fare_usd", "año_2", ""]
    assert apply(names.strict_name, headers) == strict
    assert apply(names.generic_name, headers) == generic


def test_fingerprint_distinguishes_nulls_and_field_boundaries(apply):
    rows = [
        ["a", "b"],
        ["ab", ""],
        ["a,b", None],
        [None, "a,b"],
        ["null", "a,b"],
        ["", "a,b"],
    ]
    fingerprints = apply(text.fingerprint, [*rows, rows[0]], "array<string>")
    assert len(set(fingerprints)) == len(rows) and fingerprints[0] == fingerprints[-1]

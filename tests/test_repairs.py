import logging
import math
import re
from datetime import datetime

import pytest

from ridemill.fields import FLAGS, MEASURES, TABLE_FIELDS, TEXT_FIELDS
from ridemill.operators import inference, repair
from ridemill.plans import repairs
from ridemill.plans.validation import STAGING_TABLE
from ridemill.sources.tables import EXPORT_FIELDS
from tests import brute_force
from tests.helpers import (
    assert_same_records,
    assert_same_rows,
    collect_records,
    read_table_records,
    write_files,
)


def cleaned(data_dir: str, table: str, columns) -> list[dict]:
    rows = sorted(read_table_records(data_dir, table), key=lambda row: row["row_id"])
    return [
        {**row, **{name: brute_force.clean_text(row[name]) for name in columns}}
        for row in rows
    ]


def read_typed_exports(data_dir: str) -> list[dict]:
    rows = cleaned(data_dir, "trip_exports", EXPORT_FIELDS)
    decimal_marks = {
        c: brute_force.decimal_mark(row[c] for row in rows)
        for c in ("fare_amount", "price")
    }
    for row in rows:
        row.update(
            {
                name: brute_force.parse_money(row[name], mark)
                for name, mark in decimal_marks.items()
            }
        )
        row.update(
            {c: brute_force.timestamp(row[c]) for c in EXPORT_FIELDS if "date" in c}
        )
        row.update(
            {c: brute_force.boolean(row[c]) for c in ("shared_ride", "paid_online")}
        )
        for name in ("trip_distance", "passenger_count", "promo_flag", "surcharge"):
            row[name] = brute_force.number(row[name])
    return rows


def test_booking_text_is_cleaned(spark, odd_dir):
    expected = cleaned(odd_dir, "bookings_raw", TEXT_FIELDS)
    assert_same_records(repairs.clean_booking_text(spark, odd_dir), expected)


def test_normalized_duplicates_are_dropped_and_logged(spark, odd_dir, caplog):
    rows = cleaned(odd_dir, "bookings_raw", TABLE_FIELDS)
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[c] for c in TABLE_FIELDS), {**row, "copies": 0})[
            "copies"
        ] += 1
    with caplog.at_level(logging.INFO, "ridemill"):
        assert_same_records(
            repairs.drop_repeated_bookings(spark, odd_dir), groups.values()
        )
    assert f"Removed {len(rows) - len(groups)} repeated rows" in caplog.text


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_bookings_are_repaired(spark, request, store, folder):
    data_dir = request.getfixturevalue(folder)
    typed_rows = []
    for row in cleaned(data_dir, "bookings_raw", TABLE_FIELDS):
        day = brute_force.timestamp(f"{row['booking_date']} 0:0")
        values = {
            "date": day,
            "time": brute_force.parse_exact_time(row["booking_time"]),
        }
        values.update({name: row[name] for name in TEXT_FIELDS})
        typed_rows.append(
            values
            | {name: brute_force.parse_money(row[name]) for name in MEASURES + FLAGS}
        )
    expected = brute_force.repair(typed_rows, MEASURES + FLAGS, "date", TEXT_FIELDS)
    for row in expected:
        row.update(
            date=row["date"] and row["date"].date(),
            time=row["time"] and str(row["time"]),
        )

    assert_same_records(
        repairs.clean_bookings_generic(spark, data_dir, store.location), expected
    )
    assert dict(store.read(STAGING_TABLE).dtypes)["incomplete_rides"] == "bigint"


def test_export_values_are_converted(spark, odd_dir):
    expected = read_typed_exports(odd_dir)
    for row in expected:
        row.update(
            {name: None for name, v in row.items() if isinstance(v, float) and v < 0}
        )
    assert_same_records(repairs.convert_export_values(spark, odd_dir), expected)


def test_exports_are_repaired(spark, odd_dir, store):
    numeric_cols = ("trip_distance", *repairs.EXPORT_MONEY, *repairs.EXPORT_COUNTS)
    typed_rows = read_typed_exports(odd_dir)
    expected = brute_force.repair(
        typed_rows, numeric_cols, "pickup_datetime", repairs.EXPORT_TEXT
    )
    assert_same_records(
        repairs.clean_trip_exports(spark, odd_dir, store.location), expected
    )
    stored_dtypes = dict(store.read(STAGING_TABLE).dtypes)
    assert (stored_dtypes["passenger_count"], stored_dtypes["price"]) == (
        "bigint",
        "double",
    )


def expected_type(name: str, raw_values: list) -> tuple:
    values = [
        value for value in raw_values if brute_force.clean_text(value) is not None
    ]
    normalized, decimal_mark = [brute_force.clean_text(value) for value in values], None
    numbers = [brute_force.number(value) for value in values]
    if "date" in name or "timestamp" in name:
        return name, "timestamp", False, None, len(values)
    if None in numbers:
        n_matches = sum(
            bool(re.fullmatch(inference.MONEY_PATTERN, value))
            for value in normalized[:100]
        )
        if 5 * n_matches <= 3 * len(normalized[:100]):
            is_boolean = set(normalized) <= set(
                "true yes y si s false no n nan none null".split()
            )
            return name, "boolean" if is_boolean else "string", False, None, len(values)
        decimal_mark = brute_force.decimal_mark(normalized)
        numbers = [
            brute_force.parse_money(value, decimal_mark) or 0 for value in normalized
        ]
    is_integer = all(number - math.floor(number) <= 1e-8 for number in numbers)
    return (
        name,
        "bigint" if is_integer else "double",
        decimal_mark is not None,
        decimal_mark,
        len(values),
    )


def test_export_column_types_are_inferred(spark, odd_dir):
    rows = sorted(
        read_table_records(odd_dir, "trip_exports"), key=lambda row: row["row_id"]
    )
    expected = [
        expected_type(name, [row[name] for row in rows]) for name in EXPORT_FIELDS
    ]
    assert_same_rows(repairs.infer_column_types(spark, odd_dir).collect(), expected)


def test_type_inference_at_thresholds(spark):
    columns = {
        "three_of_five": (["$1", "$2", "$3", "a", "b"], "string"),
        "four_of_five": (["$1", "$2", "$3", "$4", "b"], "bigint"),
        "money_at_first": (["$1.5"] * 61 + ["words"] * 200, "double"),
        "money_too_late": (["words"] * 40 + ["$1.5"] * 200, "string"),
        "just_above_whole": (["2.000000001", "-4"], "bigint"),
        "just_below_whole": (["2.999999999"], "double"),
        "answers": (["Sí", "N", " none"], "boolean"),
        "mixed_answers": (["yes", "maybe"], "string"),
        "nothing": ([" ", "NA"], "bigint"),
        "long_digits": (["1" + ",234" * 30_000, "x"], "string"),
    }
    rows = [
        (n, *(values[n] if n < len(values) else None for values, _ in columns.values()))
        for n in reversed(range(261))
    ]
    df = spark.createDataFrame(rows, ["n", *columns])
    types_df = inference.infer_types(df, list(columns), ["n"])
    actual = {row.column_name: row.inferred_type for row in types_df.collect()}
    assert actual == {name: dtype for name, (_, dtype) in columns.items()}


def test_winsorize_requires_twenty_values(spark):
    df = spark.range(1, 21).selectExpr(
        "double(id) AS twenty", "double(nullif(id, 20)) AS fewer"
    )
    clipped_df = repair.winsorize(df, repair.compute_column_stats(df, df.columns))
    bounds = clipped_df.selectExpr(
        "min(twenty)", "max(twenty)", "min(fewer)", "max(fewer)"
    ).first()
    assert bounds == pytest.approx((1.19, 19.81, 1, 19))


def test_excluded_columns_keep_outliers_and_nulls_and_large_values_stay_double(spark):
    df = spark.range(30).selectExpr("nullif(id * id, 4) * 1d AS label", "1e30 AS `a.b`")
    repaired = repair.repair(df.union(df), exclude=["label"])
    assert repaired.repeats_removed == 30 and repaired.rows.dtypes == df.dtypes
    assert_same_rows(repaired.rows.collect(), df.collect())


def test_near_integer_values_are_rounded_to_bigint(spark):
    df = spark.sql(
        "SELECT -1e-20 AS a, -2.999999999d AS b, 9007199254740993 AS c, 2.5d AS d"
    )
    normalized_df = repair.normalize_numeric_types(df)
    assert normalized_df.first() == (0, -3, 9007199254740993, 2.5)
    assert [dtype for _, dtype in normalized_df.dtypes] == ["bigint"] * 3 + ["double"]


def test_csv_tree_schema_is_inferred_per_file(spark, tmp_path, store):
    files = {
        "us.csv": b'Pickup DateTime,Fare,Paid?,Note\n2024-01-06 10:30,"$1,234.50",Yes,Caf\xe9\n'
        b"01/08/2024 09:00,$12.00,no,\n2024-01-09,$-5.00,,7\n",
        "eu/one.csv": "pickup_datetime,FARE,Seats\n"
        '2024-01-07 1:00,"€1.000,50",2\n,"7,5",4.0\n'.encode(),
        "eu/copy.csv": 'FARE,Seats\n"7,5",4\n'.encode(),
        "eu/junk.csv": b"Fare,Note,Due Date\nfree,ask at desk\nw,x,y,z\n",
    }
    result = repairs.clean_any_csv_tree(
        spark, write_files(tmp_path / "in", files), store.location
    )
    assert_same_rows(
        result.select("ts", "fare", "paid", "note", "seats", "is_we").collect(),
        [
            (datetime(2024, 1, 6, 10), 1234.5, True, "cafe", 3, 1),
            (datetime(2024, 1, 8, 9), 12.0, False, "unknown", 3, 0),
            (datetime(2024, 1, 9, 0), 506.25, False, "7", 3, 0),
            (datetime(2024, 1, 7, 1), 1000.5, False, "unknown", 2, 1),
            (None, 7.5, False, "unknown", 4, 0),
            (None, None, False, "ask at desk", 3, 0),
        ],
    )
    assert [row.fare_text for row in result.dropna(subset="fare_text").collect()] == [
        "free"
    ]
    summary = {row[0]: row[1:] for row in store.read(repairs.FILE_SUMMARY).collect()}
    assert (summary["us.csv"], summary["eu/junk.csv"], len(summary)) == (
        (4, 3, 0),
        (3, 1, 1),
        4,
    )
    assert dict(result.dtypes)["due_date"] == "timestamp_ntz"
    fare_types = collect_records(
        store.read(repairs.COLUMN_TYPES_KEY).filter("column_name = 'fare'")
    )
    assert {row["file_path"]: row["decimal_mark"] for row in fare_types} == {
        "us.csv": ".",
        "eu/one.csv": ",",
        "eu/copy.csv": ",",
        "eu/junk.csv": None,
    }


@pytest.mark.parametrize("n_numbers", [1, 7])
def test_conflicting_column_types_across_files_preserve_values(
    spark, tmp_path, n_numbers
):
    files = {
        "digits.csv": b"id,code\n"
        + b"".join(b"a,%d\n" % code for code in range(n_numbers)),
        "words.csv": b"id,code\nb,north\nb,south\nb,east\n",
    }
    result = repairs.clean_any_csv_tree(spark, write_files(tmp_path, files))
    expected = [("a", code, None) for code in range(n_numbers)]
    expected += [("b", None, word) for word in ("north", "south", "east")]
    assert_same_rows(result.collect(), expected)


def test_csv_tree_supports_additional_timestamp_formats(spark, tmp_path):
    cases = {
        "2024/03/01": datetime(2024, 3, 1),
        "3/1/2024 7:05": datetime(2024, 3, 1, 7, 5),
        "2024-3-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "10.3.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024/03-01": None,
        "2/30/2024": None,
        "2024-03-01 10:00:00.1234567": None,
    }
    content = "\n".join(
        ["n,due_date", *(f"{n},{text}" for n, text in enumerate(cases))]
    )
    input_dir = write_files(tmp_path, {"a.csv": content.encode()})
    result = repairs.clean_any_csv_tree(
        spark, input_dir, timestamp_formats=["d.M.yyyy HH:mm"]
    )
    expected = [
        (n, ts, None if ts else text) for n, (text, ts) in enumerate(cases.items())
    ]
    assert_same_rows(result.collect(), expected)


def test_column_colliding_with_time_feature_is_renamed(spark):
    df = spark.sql(
        "SELECT DATE '2024-03-01' AS date, 'fiscal-11' AS month, 'x' AS month_"
    )
    repaired = repair.repair(df).rows.first()
    assert (repaired.month, repaired.month_, repaired["month__"]) == (
        3,
        "x",
        "fiscal-11",
    )


def test_clip_quantiles_are_configurable(spark):
    repaired_df = repair.repair(spark.range(101), clip_quantiles=(0.1, 0.8)).rows
    assert repaired_df.selectExpr("min(id)", "max(id)").first() == (10, 80)

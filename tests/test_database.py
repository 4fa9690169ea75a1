from datetime import date, datetime

import pytest
from tests.helpers import assert_same_rows


def test_replace_overwrites_schema_and_round_trips_values(spark, database):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (
            -(2**63),
            'it\'s "東京" 😀 ',
            5e-324,
            dst_gap_timestamp,
            date(2024, 2, 29),
            True,
        ),
        (
            2**63 - 1,
            "x" * 70_000,
            -1.7976931348623157e308,
            datetime(1, 1, 1),
            None,
            False,
        ),
        (None, "", 0.1, None, None, None),
        (None, "", 0.1, None, None, None),
        (0, None, None, datetime(9999, 12, 31, 23, 59, 59), None, None),
    ]
    schema = 'id bigint, `a "name"` string, x double, at timestamp_ntz, day date, flag boolean'
    database.replace("t", spark.range(3))
    database.replace("t", spark.createDataFrame(rows, schema))
    result_df = database.read_table("t", split_by="id")
    assert result_df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(rows, key=repr)


def test_upsert_preserves_omitted_columns_and_tolerates_duplicate_rows(spark, database):
    database.upsert(
        "t", spark.sql("SELECT id, 'old' AS a, 'kept' AS b FROM range(2)"), ["id"]
    )
    updates_df = spark.sql("SELECT id, string(NULL) AS a FROM range(1, 3)")
    database.upsert("t", updates_df.union(updates_df), ["id"])
    expected = [(0, "old", "kept"), (1, None, "kept"), (2, None, None)]
    assert_same_rows(database.read_table("t").collect(), expected)


def test_upsert_rejects_conflicting_rows_for_same_key(spark, database):
    with pytest.raises(ValueError, match="disagree on the key"):
        database.upsert("t", spark.sql("SELECT 1 AS id, id AS n FROM range(2)"), ["id"])
    assert not database.has_table("t")


def test_upsert_supports_composite_key_with_string_column(spark, database):
    forecast_sql = (
        "SELECT 'pier' AS zone, TIMESTAMP_NTZ '2024-01-01' AS hour, {}d AS trips"
    )
    for trips in (1, 2):
        database.upsert("t", spark.sql(forecast_sql.format(trips)), ["zone", "hour"])
    assert database.read_table("t").collect() == [("pier", datetime(2024, 1, 1), 2)]


def test_failed_upsert_leaves_table_unchanged(spark, database):
    database.upsert("t", spark.sql("SELECT id, 0 AS n FROM range(3)"), ["id"])
    with pytest.raises(Exception, match="outside the range"):
        database.upsert(
            "t", spark.sql("SELECT id, id * 2000000000 + 1 AS n FROM range(3)"), ["id"]
        )
    assert {row.n for row in database.read_table("t").collect()} == {0}

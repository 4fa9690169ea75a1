"""Check physical plan properties that matter only at data volumes too large to test directly."""

import re

import pytest

from ridemill.plans import demand, repairs, validation
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        repairs.clean_booking_text,
        repairs.convert_export_values,
        repairs.derive_trip_times,
        repairs.impute_missing_values,
        repairs.winsorize_measures,
        validation.parse_booking_times,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, sample_dir))


def test_hourly_trips_reads_seven_columns_and_shuffles_once(spark, small_dir):
    result_df = demand.hourly_trips(spark, small_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        7
    ]
    assert get_physical_plan(result_df).count("Exchange") == 1

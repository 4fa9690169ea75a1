"""Test jobs with partition-dependent IDs or slices under repeated loss of shuffle output."""

from ridemill.plans import (
    validation,
    validation_sql,
)
from tests.helpers import assert_matches_sql


def test_trip_ids_are_stable_after_shuffle_output_loss(spark, odd_dir, losing_shuffles):
    result_df = validation.clean_bookings_strict(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, validation_sql.STAGED_CLEAN_TRIPS)

"""Strict validation jobs that split raw bookings into clean trips and rejected records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridemill.errors import require_columns
from ridemill.fields import MEASURES, STRICT_FIELDS, TABLE_TO_STRICT
from ridemill.functions.text import present
from ridemill.operators import strict
from ridemill.plans.registry import job
from ridemill.sources.store import Store
from ridemill.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

STAGING_TABLE = "staging"
QUARANTINE_TABLE = "quarantine"

_TIME_COLUMNS = ("ts_exact", "ts_hour", "hour", "dow", "is_weekend", "month", "year")
_MEASURES = [TABLE_TO_STRICT[name] for name in MEASURES]
_OTHER_FIELDS = [name for name in STRICT_FIELDS if name not in _MEASURES]
STAGING_COLUMNS = ("trip_id", "row_id", *_OTHER_FIELDS, *_MEASURES, *_TIME_COLUMNS)


def load_raw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bookings table and rename its columns to the strict field names.

    The Parquet files are checked for required columns first, because reading with the declared
    schema would fill a missing column with nulls and cause every booking to be rejected.
    """
    inferred_df = spark.read.parquet(table_path(data_dir, "bookings_raw"))
    require_columns(strict.with_strict_names(inferred_df), strict.REQUIRED_COLUMNS)
    return strict.with_strict_names(read_table(spark, data_dir, "bookings_raw"))


def stage_clean_trips(
    bookings_df: DataFrame, order_columns: Sequence[str], store: Store
) -> DataFrame:
    """Assign IDs to the clean trips, overwrite the staging table with them and return it."""
    staged_df = store.replace(
        STAGING_TABLE, strict.build_staged_trips(bookings_df, order_columns)
    )
    logger.info("Staged %d clean trips", staged_df.count())
    return staged_df


@job
def clean_bookings_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage valid, completed trips with typed fields, calendar columns and a stable trip ID."""
    bookings_df = load_raw_bookings(spark, data_dir).select("row_id", *STRICT_FIELDS)
    return stage_clean_trips(bookings_df, ["row_id"], Store(spark, output)).select(
        *STAGING_COLUMNS
    )


@job
def rejected_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine bookings that fail strict validation and return them with a rejection reason."""
    rejected_df = strict.filter_rejected_trips(load_raw_bookings(spark, data_dir))
    booking_id = present(col("booking_id")).alias("booking_id")
    quarantine_df = Store(spark, output).replace(QUARANTINE_TABLE, rejected_df)
    return quarantine_df.select(
        "row_id", "source_file", booking_id, "reason", "rules_failed"
    )


@job
def parse_booking_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw booking's date and time, keeping rows that fail to parse."""
    parsed_df = strict.with_booking_times(load_raw_bookings(spark, data_dir))
    return parsed_df.select("row_id", "date", "time", *_TIME_COLUMNS)


@job
def cleaning_funnel_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, rows remaining after each cleaning stage and duplicates per source file."""
    bookings_df = load_raw_bookings(spark, data_dir)
    return strict.compute_cleaning_funnel(bookings_df, "source_file", "row_id")

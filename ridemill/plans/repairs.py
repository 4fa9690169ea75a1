"""Jobs for the repair pipeline, which fixes invalid values instead of rejecting rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, struct, when

from ridemill.errors import MissingColumnsError
from ridemill.fields import (
    FLAGS,
    LABELS,
    MEASURES,
    TABLE_FIELDS,
    TABLE_TO_GENERIC,
    TEXT_FIELDS,
)
from ridemill.functions.names import column, generic_name
from ridemill.functions.numbers import read_money, read_number
from ridemill.functions.text import filled, fingerprint, read_boolean
from ridemill.functions.times import read_date, read_timestamp
from ridemill.operators import inference, repair
from ridemill.plans.ingest import FILE_SUMMARY, MALFORMED, all_columns, open_csv_files
from ridemill.plans.registry import job
from ridemill.plans.validation import STAGING_TABLE
from ridemill.scratch import checkpoint
from ridemill.sources.csv import POSITION
from ridemill.sources.store import Store
from ridemill.sources.tables import EXPORT_FIELDS, read_table

logger = logging.getLogger(__name__)

COLUMN_TYPES_KEY = "column_types"

# Trip export columns, grouped by type.
EXPORT_TIMESTAMPS = ("pickup_datetime", "dropoff_datetime", "updated_by")
EXPORT_MONEY = ("fare_amount", "price")
EXPORT_COUNTS = ("passenger_count", "promo_flag", "surcharge")
EXPORT_BOOLEANS = ("shared_ride", "paid_online")
EXPORT_TEXT = ("pickup_zone", "child_seat", "gate_code", "driver_note")


def _run_repair(typed: DataFrame, **options) -> DataFrame:
    repaired = repair.repair(typed, **options)
    logger.info("Removed %d repeated rows", repaired.repeats_removed)
    return repaired.rows


def _cast_to_doubles(*columns: str) -> list[Column]:
    """Cast to double for a stable output schema, as numbers are stored as integers if possible."""
    return [col(name).cast("double") for name in columns]


def repair_raw_bookings(
    bookings: DataFrame, clip_quantiles: Sequence[float] = repair.CLIP_QUANTILES
) -> DataFrame:
    """Clean, cast and repair raw bookings with generic column names. Extra columns stay strings."""
    parsers = {
        "date": read_date,
        "time": inference.read_exact_time,
        **dict.fromkeys(MEASURES + FLAGS, read_money),
    }
    cleaned = inference.clean_columns(bookings, bookings.columns)
    return _run_repair(
        inference.convert_columns(cleaned, parsers), clip_quantiles=clip_quantiles
    )


@job
def clean_bookings_generic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clip_quantiles: Sequence[float] = repair.CLIP_QUANTILES,
) -> DataFrame:
    """Stage bookings of every status: clean text, deduplicate, clip outliers and impute nulls."""
    raw = read_table(spark, data_dir, "bookings_raw").select(*TABLE_FIELDS)
    repaired = repair_raw_bookings(
        raw.withColumnsRenamed(TABLE_TO_GENERIC), clip_quantiles
    )
    staged = Store(spark, output).replace(STAGING_TABLE, repaired)
    return staged.select(
        "date",
        "time",
        *TEXT_FIELDS,
        *_cast_to_doubles(*MEASURES, *FLAGS),
        "ts",
        *_cast_to_doubles("hour", "dow", "month"),
        col("is_we").cast("int"),
    )


@job
def clean_any_csv_tree(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    timestamp_formats: Sequence[str] = (),
    clip_quantiles: Sequence[float] = repair.CLIP_QUANTILES,
) -> DataFrame:
    """Stage a directory tree of CSV files with unknown schemas, inferring column types per file.

    The result contains all source columns, cast and repaired. A value that fails to parse is
    preserved in ``<column>_text`` and left null in the typed column rather than imputed. The job
    also writes each file's inferred types, column and record counts, and malformed records.
    """
    csv = open_csv_files(spark, folder, recursive=True)
    parsed = all_columns(csv, generic_name).saved()
    lineage_columns = [*csv.origin, *POSITION]
    data_columns = [
        name for name in parsed.table.columns if name not in lineage_columns
    ]
    if not data_columns:
        raise MissingColumnsError(f"All CSV files in {folder} are empty")
    typed, column_types, text_columns = inference.convert_by_source(
        parsed.table, data_columns, "file_path", POSITION, timestamp_formats
    )
    repaired = _run_repair(
        typed.drop(*lineage_columns),
        exclude=text_columns.values(),
        clip_quantiles=clip_quantiles,
    )
    staging = repaired.withColumns(
        {
            name: when(column(text_col).isNull(), column(name))
            for name, text_col in text_columns.items()
        }
    )
    reports = {
        COLUMN_TYPES_KEY: column_types,
        FILE_SUMMARY: csv.summary(parsed),
        MALFORMED: parsed.malformed,
    }
    with Store(spark, output).transaction() as transaction:
        transaction.replace_all({STAGING_TABLE: staging, **reports})
    return transaction.read(STAGING_TABLE)


@job
def clean_booking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the text fields of raw bookings to unquoted, single-spaced, lowercase ASCII."""
    raw = read_table(spark, data_dir, "bookings_raw")
    return inference.clean_columns(raw.select("row_id", *TEXT_FIELDS), TEXT_FIELDS)


@job
def drop_repeated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw bookings after cleaning, returning each group's first row and row count."""
    raw = read_table(spark, data_dir, "bookings_raw")
    cleaned = inference.clean_columns(raw, TABLE_FIELDS)
    first_row = F.min(struct("row_id", "source_file", "booking_id")).alias("first")
    deduplicated = checkpoint(
        cleaned.groupBy(fingerprint(array(*TABLE_FIELDS)))
        .agg(first_row, count("*").alias("copies"))
        .select("first.*", "copies")
    )
    n_duplicates = deduplicated.agg(F.sum(col("copies") - 1)).first()[0]
    logger.info("Removed %d repeated rows", n_duplicates or 0)
    return deduplicated


def _load_raw_measures(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    raw = read_table(spark, data_dir, "bookings_raw").select(
        "row_id", *MEASURES, *extra_columns
    )
    return inference.convert_columns(raw, dict.fromkeys(MEASURES, read_number))


@job
def winsorize_measures(
    spark: SparkSession,
    data_dir: str,
    clip_quantiles: Sequence[float] = repair.CLIP_QUANTILES,
) -> DataFrame:
    """Clip each measure of the raw bookings to exact quantiles, by default 1% and 99%."""
    measures = _load_raw_measures(spark, data_dir)
    return repair.winsorize(
        measures, repair.compute_column_stats(measures, MEASURES, *clip_quantiles)
    )


@job
def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with their exact medians and missing labels with ``unknown``."""
    bookings = inference.convert_columns(
        _load_raw_measures(spark, data_dir, *LABELS), dict.fromkeys(LABELS, filled)
    )
    stats = repair.compute_column_stats(bookings, MEASURES)
    imputable_columns = [*LABELS, *(name for name in MEASURES if stats[name].n_values)]
    n_filled = sum(isnull(name).cast("int") for name in imputable_columns)
    return repair.impute(bookings.withColumn("n_filled", n_filled), stats)


@job
def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type: timestamp, number, money, boolean or text."""
    exports = read_table(spark, data_dir, "trip_exports")
    return inference.infer_types(exports, EXPORT_FIELDS, ["row_id"])


def _cast_exports(exports: DataFrame) -> DataFrame:
    cleaned = inference.clean_columns(exports, EXPORT_FIELDS)
    parsers = {
        **dict.fromkeys(EXPORT_TIMESTAMPS, read_timestamp),
        **dict.fromkeys(("trip_distance", *EXPORT_COUNTS), read_number),
        **dict.fromkeys(EXPORT_BOOLEANS, read_boolean),
        **inference.build_money_readers(cleaned, EXPORT_MONEY),
    }
    return inference.convert_columns(cleaned, parsers)


@job
def convert_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the exports' money, distance and boolean columns, and set invalid negatives to null."""
    typed = repair.nullify_negatives(
        _cast_exports(read_table(spark, data_dir, "trip_exports"))
    )
    return typed.select("row_id", *EXPORT_MONEY, "trip_distance", *EXPORT_BOOLEANS)


@job
def derive_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features and trip duration from the exports' timestamp strings."""
    timestamp_columns = ("pickup_datetime", "dropoff_datetime")
    exports = read_table(spark, data_dir, "trip_exports").select(
        "row_id", *timestamp_columns
    )
    typed = inference.convert_columns(
        exports, dict.fromkeys(timestamp_columns, read_timestamp)
    )
    return typed.withColumns(repair.build_time_features(typed))


@job
def clean_trip_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clip_quantiles: Sequence[float] = repair.CLIP_QUANTILES,
) -> DataFrame:
    """Run the full repair pipeline on the trip exports and stage the result."""
    exports = read_table(spark, data_dir, "trip_exports")
    repaired = _run_repair(
        _cast_exports(exports), row_id="row_id", clip_quantiles=clip_quantiles
    )
    staged = Store(spark, output).replace(STAGING_TABLE, repaired)
    return staged.select(
        "row_id",
        *EXPORT_TIMESTAMPS,
        *EXPORT_TEXT,
        *_cast_to_doubles("trip_distance", *EXPORT_MONEY, *EXPORT_COUNTS),
        *EXPORT_BOOLEANS,
        "ts",
        *_cast_to_doubles("hour", "dow", "month", "duration_min"),
        col("is_we").cast("int"),
    )

"""Data cleaning for typed rows: deduplicate, then repair invalid values, outliers and nulls."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    hour,
    lit,
    month,
    pmod,
    rint,
    substring,
    weekday,
)
from pyspark.sql.types import IntegralType, NumericType

from ridemill.fields import UNKNOWN
from ridemill.functions.names import column, make_unique_names
from ridemill.functions.numbers import clip, finite_or_null, negative_to_null
from ridemill.functions.times import truncate_to_hour, is_weekend, minutes_between
from ridemill.operators.profiling import melt
from ridemill.operators.quantiles import summarize
from ridemill.scratch import materialize

# Columns that cannot be negative.
NON_NEGATIVE_COLUMNS = (
    "distance_km",
    "distance",
    "trip_distance",
    "fare",
    "fare_amount",
    "price",
    "amount",
    "revenue",
    "cost",
)

# Candidate columns for the trip start time, in order of preference.
START_TIME_COLUMNS = (
    "pickup_datetime",
    "datetime",
    "timestamp",
    "date",
    "request_datetime",
    "start_time",
)
END_TIME_COLUMN = "dropoff_datetime"

# Outliers are clipped to these quantiles, in columns with enough values to estimate them.
CLIP_LOW, CLIP_HIGH = CLIP_QUANTILES = (0.01, 0.99)
MIN_VALUES_TO_CLIP = 20

# A number that exceeds its floor by no more than this is treated as an integer.
INTEGER_TOLERANCE = 1e-8


class ColumnStats(NamedTuple):
    """Numeric column statistics for clipping and imputation. Quantiles are None if it is empty."""

    n_values: int = 0
    low: float | None = None
    median: float | None = None
    high: float | None = None


class RepairResult(NamedTuple):
    """The result of ``repair``."""

    rows: DataFrame
    repeats_removed: int


def get_numeric_columns(rows: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``."""
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def compute_column_stats(
    rows: DataFrame,
    columns: Sequence[str],
    low: float = CLIP_LOW,
    high: float = CLIP_HIGH,
) -> dict[str, ColumnStats]:
    """Compute the exact clipping quantiles and median of the given columns in one scan."""
    column_stats = dict.fromkeys(columns, ColumnStats())
    if columns:
        numeric_df = rows.select(
            *(column(name).cast("double").alias(name) for name in columns)
        )
        quantiles = {"low": low, "median": 0.5, "high": high}
        summary = summarize(melt(numeric_df, columns), ["column_name"], quantiles)
        for name, *values in summary.select(
            "column_name", *ColumnStats._fields
        ).collect():
            column_stats[name] = ColumnStats(*values)
    return column_stats


def winsorize(rows: DataFrame, column_stats: Mapping[str, ColumnStats]) -> DataFrame:
    """Clip columns to their quantile bounds, skipping nulls and columns with too few values."""
    return rows.withColumns(
        {
            name: clip(column(name), stats.low, stats.high)
            for name, stats in column_stats.items()
            if stats.n_values >= MIN_VALUES_TO_CLIP
        }
    )


def impute(
    rows: DataFrame,
    column_stats: Mapping[str, ColumnStats],
    exclude: Collection[str] = (),
) -> DataFrame:
    """Fill nulls with the median for numbers, ``unknown`` for strings and false for booleans."""
    fill_by_type = {"string": UNKNOWN, "boolean": False}
    fill_values = {name: fill_by_type.get(dtype) for name, dtype in rows.dtypes}
    fill_values.update({name: stats.median for name, stats in column_stats.items()})
    return rows.withColumns(
        {
            name: coalesce(column(name), lit(fill_value))
            for name, fill_value in fill_values.items()
            if fill_value is not None and name not in exclude
        }
    )


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, so missing values have one representation."""
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {name: finite_or_null(column(name)) for name in double_cols}
    )


def nullify_negatives(
    rows: DataFrame, columns: Collection[str] = NON_NEGATIVE_COLUMNS
) -> DataFrame:
    """Replace negative values with null in ``columns``, ignoring absent or non-numeric columns."""
    return rows.withColumns(
        {
            name: negative_to_null(column(name))
            for name in get_numeric_columns(rows)
            if name in columns
        }
    )


def build_time_features(rows: DataFrame) -> dict[str, Column]:
    """Build calendar and duration features from the available date and timestamp columns.

    A separate ``time`` column (``HH:mm:ss``) supplies the hour, since a date alone has none.
    """
    dtypes = dict(rows.dtypes)
    datetime_cols = [
        name for name, dtype in dtypes.items() if dtype in ("date", "timestamp_ntz")
    ]
    start_col = next(
        (name for name in START_TIME_COLUMNS if name in datetime_cols), None
    )
    features = {}
    if start_col is not None:
        start = col(start_col).cast("timestamp_ntz")
        features = {
            "ts": truncate_to_hour(start),
            "hour": hour(start),
            "dow": weekday(start),
            "is_we": is_weekend(start),
            "month": month(start),
        }
        if END_TIME_COLUMN in datetime_cols:
            end = col(END_TIME_COLUMN).cast("timestamp_ntz")
            features["duration_min"] = negative_to_null(minutes_between(start, end))
    if dtypes.get("time") == "string":
        features["hour"] = substring("time", 1, 2).try_cast("int")
    return features


def drop_repeats(rows: DataFrame, row_id: str | None = None) -> DataFrame:
    """Deduplicate rows, recording each row's number of occurrences in ``_copies``.

    ``row_id`` is excluded from the comparison and its minimum is kept. Duplicates are partially
    aggregated before the shuffle, so heavily duplicated rows do not cause skew.
    """
    dedup_cols = [column(name) for name in rows.columns if name != row_id]
    min_id = [F.min(row_id).alias(row_id)] if row_id else []
    grouped = rows.groupBy(*dedup_cols).agg(count("*").alias("_copies"), *min_id)
    return grouped.select(*map(column, rows.columns), "_copies")


def normalize_numeric_types(
    rows: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Cast each numeric column to ``bigint`` if all values are integers, otherwise ``double``."""
    numeric_cols = get_numeric_columns(rows, exclude)
    if not numeric_cols:
        return rows

    def needs_double(number: Column) -> Column:
        return bool_or(
            (pmod(number, lit(1)) > INTEGER_TOLERANCE) | (F.abs(number) >= 2.0**63)
        )

    def cast_column(name: str, use_double: bool | None) -> Column:
        if use_double:
            return column(name).cast("double")
        is_integer = isinstance(rows.schema[name].dataType, IntegralType)
        return (column(name) if is_integer else rint(column(name))).cast("bigint")

    double_flags = rows.agg(
        *(needs_double(column(name)) for name in numeric_cols)
    ).first()
    return rows.withColumns(
        dict(zip(numeric_cols, map(cast_column, numeric_cols, double_flags)))
    )


def repair(
    rows: DataFrame,
    row_id: str | None = None,
    exclude: Collection[str] = (),
    clip_quantiles: Sequence[float] = CLIP_QUANTILES,
) -> RepairResult:
    """Run the full cleaning pipeline on typed rows.

    In order: deduplicate, nullify invalid negatives, clip outliers, add time features (which are
    not clipped), impute nulls, and cast integer-valued columns to ``bigint``. Dates, times and
    timestamps are never imputed. Columns in ``exclude``, such as a model's target, are used for
    deduplication but are not clipped, imputed or cast. A column whose name collides with a time
    feature is kept, with an underscore appended.
    """
    low, high = clip_quantiles
    if not 0 <= low < 0.5 < high <= 1:
        raise ValueError(
            f"The quantiles {low} and {high} must lie on both sides of the median"
        )
    features = build_time_features(rows)
    rename_map = dict(zip(rows.columns, make_unique_names(rows.columns, features)))
    excluded_cols = {rename_map.get(name) for name in (row_id, "time", *exclude)}
    deduplicated = materialize(
        drop_repeats(rows.toDF(*rename_map.values()), row_id), "distinct"
    )
    duplicates_removed = deduplicated.agg(F.sum(col("_copies") - 1)).first()[0] or 0

    enriched = nullify_negatives(deduplicated.drop("_copies")).withColumns(features)
    # Clipping at the outer quantiles cannot change the median, so one scan provides the
    # statistics for both clipping and imputation.
    column_stats = compute_column_stats(
        enriched, get_numeric_columns(enriched, excluded_cols), low, high
    )
    clipped = winsorize(
        enriched,
        {name: column_stats[name] for name in column_stats if name not in features},
    )
    imputed = impute(clipped, column_stats, excluded_cols)
    return RepairResult(
        normalize_numeric_types(imputed, excluded_cols), duplicates_removed
    )

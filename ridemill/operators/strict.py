"""Strict cleaning: keep completed trips with valid required fields, and cast their columns.

Inputs hold raw strings under the strict field names. Extra columns pass through unchanged.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    size,
    split,
    substring_index,
    when,
    year,
)

from ridemill.errors import require_columns
from ridemill.fields import LABELS, MEASURES, STRICT_FIELDS, TABLE_TO_STRICT
from ridemill.functions.numbers import (
    DISTANCE_BOUNDS,
    DURATION_BOUNDS,
    FARE_BOUNDS,
    Bounds,
    looks_numeric,
    read_number,
)
from ridemill.functions.text import fingerprint, is_completed, present, strip
from ridemill.functions.times import (
    combine_date_time,
    calendar_features,
    truncate_to_hour,
    is_time,
    read_date,
    read_time,
)
from ridemill.operators.numbering import in_order, with_row_numbers

REQUIRED_COLUMNS = ("date", "time", "ride_distance_km", "booking_value", "avg_ctat_min")


def with_strict_names(bookings: DataFrame) -> DataFrame:
    """Rename the fields of the raw booking table to their strict names."""
    return bookings.withColumnsRenamed(TABLE_TO_STRICT)


def _in_bounds(name: str, bounds: Bounds) -> Column:
    text = col(name)
    return looks_numeric(text) & bounds.holds(text.try_cast("double"))


def build_trip_rules(bookings: DataFrame) -> dict[str, Column]:
    """Return the predicates a clean trip must satisfy, keyed by rejection reason.

    They never evaluate to null. A feed without a status column is assumed to contain only
    completed trips.
    """
    require_columns(bookings, REQUIRED_COLUMNS)
    status = (
        col("booking_status")
        if "booking_status" in bookings.columns
        else lit("completed")
    )
    rules = {
        "bad_timestamp": is_time(col("time")) & isnotnull(read_date(col("date"))),
        "bad_distance": _in_bounds("ride_distance_km", DISTANCE_BOUNDS),
        "bad_value": _in_bounds("booking_value", FARE_BOUNDS),
        "bad_duration": _in_bounds("avg_ctat_min", DURATION_BOUNDS),
        "not_completed": is_completed(strip(status)),
    }
    return {
        reason: coalesce(is_valid, lit(False)) for reason, is_valid in rules.items()
    }


def _all_of(*conditions: Column) -> Column:
    return functools.reduce(operator.and_, conditions)


def with_booking_times(bookings: DataFrame) -> DataFrame:
    """Parse ``date`` and ``time``, and add ``ts_exact``, ``ts_hour`` and calendar columns."""
    timestamp = col("ts_exact")
    return (
        bookings.withColumn("date", read_date(col("date")))
        .withColumns(
            {
                "time": read_time(col("time")),
                "ts_exact": combine_date_time(col("date"), col("time")),
            }
        )
        .withColumns(
            {
                "ts_hour": truncate_to_hour(timestamp),
                **calendar_features(timestamp),
                "year": year(timestamp),
            }
        )
    )


def _parse_label(text: Column) -> Column:
    return when(isnotnull(present(text)), strip(text))


def cast_bookings(bookings: DataFrame) -> DataFrame:
    """Cast booking fields and add calendar columns. Unparseable values become null."""
    parsers = {name: present for name in STRICT_FIELDS if name not in ("date", "time")}
    parsers.update({name: _parse_label for name in LABELS})
    parsers.update({TABLE_TO_STRICT[name]: read_number for name in MEASURES})
    parsed_cols = {
        name: parse(col(name))
        for name, parse in parsers.items()
        if name in bookings.columns
    }
    return with_booking_times(bookings.withColumns(parsed_cols))


def filter_clean_trips(bookings: DataFrame) -> DataFrame:
    """Return the typed bookings that pass every rule, without deduplicating or shuffling."""
    return cast_bookings(bookings.filter(_all_of(*build_trip_rules(bookings).values())))


def filter_rejected_trips(bookings: DataFrame) -> DataFrame:
    """Return invalid raw bookings with their first failure ``reason`` and ``rules_failed`` count."""
    failures = [
        when(~is_valid, reason)
        for reason, is_valid in build_trip_rules(bookings).items()
    ]
    return (
        bookings.withColumn("_faults", concat_ws(",", *failures))
        .filter(col("_faults") != "")
        .withColumn("reason", substring_index("_faults", ",", 1))
        .withColumn("rules_failed", size(split("_faults", ",")))
        .drop("_faults")
    )


def is_clean_trip(bookings: DataFrame) -> Column:
    """Return whether a raw booking passes every rule from ``build_trip_rules``."""
    return _all_of(*build_trip_rules(bookings).values())


def with_fallback_ids(bookings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``booking_id`` from each record's 0-based input position if the column is missing."""
    if "booking_id" in bookings.columns:
        return bookings
    numbered = with_row_numbers(bookings, "booking_id", order_cols, start=0)
    return numbered.withColumn("booking_id", col("booking_id").cast("string"))


def build_staged_trips(bookings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Run the full strict cleaning pipeline and assign a deterministic ``trip_id``.

    Trips are numbered 1..n by time, booking id and ``order_cols``, which must order the records
    uniquely. Casting happens after the sort because the sort evaluates its input twice.
    """
    trips = with_fallback_ids(bookings, order_cols).filter(is_clean_trip(bookings))
    timestamp = combine_date_time(read_date(col("date")), col("time"))
    sort_keys = {"_moment": timestamp, "_id": present(col("booking_id"))}
    sort_order = ["_moment", asc_nulls_last("_id"), *order_cols]
    sorted_trips = in_order(trips.withColumns(sort_keys), sort_order).drop(*sort_keys)
    return with_row_numbers(cast_bookings(sorted_trips), "trip_id")


def compute_cleaning_funnel(
    bookings: DataFrame, group_col: str, order_col: str
) -> DataFrame:
    """Count rows read, rows remaining after each stage, and duplicates per ``group_col`` value.

    A duplicate matches an earlier row, from any source, on all twenty raw fields.
    """
    rules = build_trip_rules(bookings)
    in_bounds = _all_of(
        rules["bad_distance"], rules["bad_value"], rules["bad_duration"]
    )
    stages_passed = (
        when(~rules["bad_timestamp"], 0)
        .when(~in_bounds, 1)
        .when(~rules["not_completed"], 2)
        .otherwise(3)
    )
    row_hash = fingerprint(array(*(present(col(name)) for name in STRICT_FIELDS)))
    first_occurrences = (
        bookings.select(group_col, order_col, row_hash.alias("content"))
        .groupBy("content")
        .agg(min_by(group_col, order_col).alias(group_col))
        .select(group_col, lit(True).alias("is_original"))
    )
    combined = bookings.select(group_col, stages_passed.alias("passed")).unionByName(
        first_occurrences, allowMissingColumns=True
    )
    return combined.groupBy(group_col).agg(
        count("passed").alias("rows_read"),
        count_if(col("passed") >= 1).alias("with_timestamp"),
        count_if(col("passed") >= 2).alias("within_bounds"),
        count_if(col("passed") >= 3).alias("rows_kept"),
        (count("passed") - count("is_original")).alias("n_repeats"),
    )

"""Column expressions for parsing, range-checking and rounding numbers."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_divide,
    when,
)

# Stricter than a cast, which would also accept "7d", "inf" and hexadecimal floats.
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# A number without an exponent, and with few enough digits to avoid overflowing a double.
_AMOUNT_PATTERN = r"\A-?(?=\.?\d)0*+\d{0,308}+(?:\.\d*+)?\z"


class Bounds(NamedTuple):
    """The valid range of a measure. The upper bound is always inclusive."""

    low: float
    high: float
    low_included: bool

    def holds(self, value: Column) -> Column:
        """Check whether the value is in range. Returns null for null and false for NaN."""
        meets_lower_bound = value >= self.low if self.low_included else value > self.low
        return meets_lower_bound & (value <= self.high)


# Plausible distance (km), fare and duration (minutes) of a single trip.
DISTANCE_BOUNDS = Bounds(0.0, 60.0, low_included=False)
FARE_BOUNDS = Bounds(0.0, 2000.0, low_included=True)
DURATION_BOUNDS = Bounds(0.0, 240.0, low_included=False)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def looks_numeric(text: Column) -> Column:
    """Check for a decimal number, with optional sign, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def read_number(text: Column) -> Column:
    """Parse the text as a finite double, returning null if it is invalid."""
    return when(looks_numeric(text), finite_or_null(text.try_cast("double")))


def read_money(text: Column, decimal_mark: str = ".") -> Column:
    """Parse a monetary amount, ignoring everything but digits, minus signs and the decimal mark."""
    if decimal_mark not in (".", ","):
        raise ValueError(
            f"The decimal mark must be a point or a comma, not {decimal_mark!r}"
        )
    cleaned = regexp_replace(text, rf"[^\d{decimal_mark}-]++", "")
    normalized = (
        cleaned if decimal_mark == "." else replace(cleaned, lit(","), lit("."))
    )
    return get(regexp_extract_all(normalized, lit(_AMOUNT_PATTERN), 0), 0).try_cast(
        "double"
    )


def zero_to_null(value: Column) -> Column:
    """Replace zero and non-finite values with null. The exports use zero for a missing measure."""
    return when(value != 0, finite_or_null(value))


def negative_to_null(value: Column) -> Column:
    """Replace negative values with null, keeping zero."""
    return when(value >= 0, value)


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percentage(count: Column, total: Column) -> Column:
    """Compute ``100 * count / total`` for two counts, rounded half-even to two decimal places."""
    unrounded = try_divide(
        count.cast("decimal(19,0)") * 100, total.cast("decimal(19,0)")
    )
    return bround(unrounded, 2).cast("double")

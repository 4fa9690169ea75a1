"""Column expressions for dates, times and calendar attributes.

Bookings use wall-clock times, so everything here is ``timestamp_ntz`` and no result depends on
the session time zone. That rules out ``date_trunc``, ``date_format`` and ``timestamp_diff``, which
convert through the session time zone and shift times that fall in a daylight saving gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    dayofweek,
    expr,
    hour,
    length,
    lit,
    octet_length,
    regexp_replace,
    substr,
    substring,
    timestamp_add,
    translate,
    try_to_timestamp,
    unix_date,
    unix_micros,
    upper,
    weekday,
    when,
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_MONTH_FIRST_DATE = rf"\d\d/\d\d/{_YEAR}"
_HOUR_MINUTE = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_SECOND = r"(?::[0-5]?\d)"


def read_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date, returning null if it is invalid."""
    year = substring(text, 7, 4)
    month = substring(text, 1, 2)
    day = substring(text, 4, 2)
    return (
        when(text.rlike(rf"\A{_ISO_DATE}\z"), text)
        .when(text.rlike(rf"\A{_MONTH_FIRST_DATE}\z"), concat_ws("-", year, month, day))
        .try_cast("date")
    )


def is_time(text: Column, require_seconds: bool = False) -> Column:
    """Check whether the text is a time of day in ``H:M:S`` or ``H:M`` format."""
    return text.rlike(rf"\A{_HOUR_MINUTE}{_SECOND}{'' if require_seconds else '?'}\z")


def _parse_time_on_epoch_date(time_text: Column) -> Column:
    return concat(lit("1970-01-01 "), time_text).try_cast("timestamp_ntz")


def read_time(text: Column, require_seconds: bool = False) -> Column:
    """Normalize an ``H:M:S`` or ``H:M`` time to ``HH:mm:ss``, returning null if it is invalid."""
    formatted = substring(_parse_time_on_epoch_date(text).cast("string"), 12, 8)
    padded = when(octet_length(text) == 8, text).otherwise(formatted)
    return when(is_time(text, require_seconds), padded)


def combine_date_time(date: Column, time_text: Column) -> Column:
    """Combine a date and a time string into a timestamp; null if either is null or invalid."""
    timestamp = timestamp_add(
        "DAY", unix_date(date), _parse_time_on_epoch_date(time_text)
    )
    return when(is_time(time_text), timestamp)


def read_timestamp(text: Column) -> Column:
    """Parse a date and optional time (default midnight) after a space or ``T``; null if invalid."""
    time_text = when(length(text) == 10, "0:0").when(
        substring(text, 11, 1).isin(" ", "T", "t"), substr(text, lit(12))
    )
    return combine_date_time(read_date(substring(text, 1, 10)), time_text)


def read_loose_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp more leniently than ``read_timestamp``, for files of unknown origin.

    Also accepts ``yyyy/MM/dd``, single-digit months and days, and fractional seconds. ``formats``
    lists additional Spark datetime patterns, such as ``d.M.yyyy``, which are tried first.
    """
    year_first = regexp_replace(text, rf"\A(\d\d?)/(\d\d?)/({_YEAR})(?!\d)", "$3/$1/$2")
    time_pattern = rf"{_HOUR_MINUTE}(?:{_SECOND}(?:\.\d{{1,6}})?)?"
    is_supported = year_first.rlike(
        rf"\A{_YEAR}([-/])\d\d?\1\d\d?(?:[ Tt]{time_pattern})?\z"
    )
    fallback = when(is_supported, translate(year_first, "/t", "-T")).try_cast(
        "timestamp_ntz"
    )

    def parse_with_format(pattern: str) -> Column:
        # Spark can only try-parse a pattern as a time-zone-aware timestamp, so append a UTC offset.
        utc_ts = try_to_timestamp(concat(upper(text), lit(" Z")), lit(f"{pattern} X"))
        epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
        return timestamp_add("MICROSECOND", unix_micros(utc_ts), epoch)

    return coalesce(*map(parse_with_format, formats), fallback)


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add wall-clock hours to a timestamp."""
    return timestamp_add("HOUR", lit(hours), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def weekday_from_sunday(timestamp: Column) -> Column:
    """Return the day of week in the warehouse convention: Sunday 0 to Saturday 6."""
    return dayofweek(timestamp) - 1


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or a null timestamp."""
    return when(weekday(timestamp) >= 5, 1).otherwise(0)


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Build the calendar features used by the models. ``dow`` runs from Monday 0 to Sunday 6."""
    return {
        "hour": hour(timestamp),
        "dow": weekday(timestamp),
        "is_weekend": is_weekend(timestamp),
        "month": F.month(timestamp),
    }

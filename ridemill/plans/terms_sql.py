"""Shared SQL fragments for the ``*_sql`` modules, which define the jobs' DuckDB reference queries.

The queries favor readability over scalability. Tests compare job output against their results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from ridemill.fields import MEASURES, TABLE_FIELDS
from ridemill.functions.text import MISSING_MARKERS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def each(columns: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a select list that applies an expression to each column, preserving its name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in columns)


def union_all(names: Iterable[str], build_query: Callable[[str], str]) -> str:
    """Build one query per name and combine them with UNION ALL."""
    return " UNION ALL ".join(f"({build_query(name)})" for name in names)


def present(text: str) -> str:
    """Convert missing-value markers to null."""
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def filled(text: str) -> str:
    """Convert missing-value markers and blank strings to null."""
    return f"CASE WHEN NOT regexp_full_match({text}, '{_WHITESPACE_PATTERN}*') THEN {present(text)} END"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalized_name(text: str) -> str:
    """Trim spaces, lowercase, and convert empty strings to null."""
    return f"nullif(lower(trim({text}, ' ')), '')"


def finite(value: str) -> str:
    """Convert NaN and infinite values to null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Parse a string as a finite number, returning null if invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def date(text: str) -> str:
    """Parse a date in ``YYYY-MM-DD`` or ``MM/DD/YYYY`` format."""
    return rf"""CASE WHEN {text} LIKE '%0000%' THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({text}, '%Y-%m-%d')
        WHEN regexp_full_match({text}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({text}, '%m/%d/%Y')
        END::DATE"""


def time(text: str) -> str:
    """Parse a time of day with optional seconds."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?:\d\d?(:\d\d?)?')
        THEN try_strptime({text}, ['%H:%M:%S', '%H:%M'])::TIME END"""


def timestamp(text: str) -> str:
    """Parse a timestamp from a date string with an optional time component."""
    return f"""{date(f"{text}[:10]")} + CASE WHEN length({text}) = 10 THEN TIME '00:00:00'
        WHEN {text}[11] IN (' ', 'T', 't') THEN {time(f"{text}[12:]")} END"""


def calendar_columns(ts: str) -> str:
    """Build a select list of hour, day of week (Monday = 0), weekend flag and month."""
    return f"""hour({ts})::INT AS hour, (isodow({ts}) - 1)::INT AS dow,
        coalesce(isodow({ts}) > 5, false)::INT AS is_weekend, month({ts})::INT AS month"""


COMPLETED = "lower(booking_status) = 'completed'"

# Raw bookings with missing values as null, measures parsed, and a flag per validation rule.
CHECKED_BOOKINGS = f"""(
    SELECT *,
        ts_exact IS NOT NULL AS has_timestamp,
        coalesce(ride_distance > 0 AND ride_distance <= 60, false) AS has_distance,
        coalesce(booking_value BETWEEN 0 AND 2000, false) AS has_value,
        coalesce(avg_ctat > 0 AND avg_ctat <= 240, false) AS has_duration,
        coalesce(lower({strip_whitespace("booking_status")}) = 'completed', false) AS is_completed,
        has_timestamp AND has_distance AND has_value AND has_duration AND is_completed AS is_clean
    FROM (
        SELECT row_id, source_file, received_at,
            {date("booking_date")} + {time("booking_time")} AS ts_exact,
            [{", ".join(map(present, TABLE_FIELDS))}] AS content,
            {each(TABLE_FIELDS, lambda name: number(name) if name in MEASURES else present(name))}
        FROM bookings_raw))"""

CLEAN_TRIPS = f"(SELECT * FROM {CHECKED_BOOKINGS} WHERE is_clean)"

# Staged bookings with a parsed timestamp and normalized location and product names.
KEYED_STAGING = f"""(
    SELECT *, booking_date + {time("booking_time")} AS ts_exact,
        {normalized_name("pickup_location")} AS pickup_name, {normalized_name("drop_location")} AS drop_name,
        coalesce({normalized_name("vehicle_type")}, 'unknown') AS product_name
    FROM staged_bookings)"""

ZONE_SERIES = f"""(
    SELECT pickup_name AS zone_name, date_trunc('hour', ts_exact) AS ts_hour, count(*) AS trips
    FROM {KEYED_STAGING}
    WHERE {COMPLETED} AND ts_exact IS NOT NULL AND pickup_name IS NOT NULL
    GROUP BY ALL)"""

WAREHOUSE_SERIES = f"""(
    SELECT date_trunc('hour', ts_exact) AS ts_hour, count(*) AS trips
    FROM wh_trip WHERE {COMPLETED} AND ts_exact IS NOT NULL
    GROUP BY ALL)"""

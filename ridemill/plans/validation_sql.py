"""DuckDB SQL for the expected results of the strict validation jobs."""

from ridemill.fields import LABELS, MEASURES, TABLE_TO_STRICT
from ridemill.plans.terms_sql import (
    CHECKED_BOOKINGS,
    CLEAN_TRIPS,
    calendar_columns,
    date,
    strip_whitespace,
    time,
)

_TIME_COLUMNS = f"""ts_exact, date_trunc('hour', ts_exact) AS ts_hour,
    {calendar_columns("ts_exact")}, year(ts_exact)::INT AS year"""

_FIELDS = ", ".join(
    f"{strip_whitespace(name) if name in LABELS else name} AS {TABLE_TO_STRICT[name]}"
    for name in sorted(list(TABLE_TO_STRICT)[2:], key=lambda name: name in MEASURES)
)

STAGED_CLEAN_TRIPS = f"""
    SELECT row_number() OVER (ORDER BY ts_exact, booking_id NULLS LAST, row_id) AS trip_id, row_id,
        ts_exact::DATE AS date, strftime(ts_exact, '%H:%M:%S') AS time, {_FIELDS}, {_TIME_COLUMNS}
    FROM {CLEAN_TRIPS}"""

BOOKING_TIMES = f"""
    SELECT row_id, day AS date, clock::VARCHAR AS time, {_TIME_COLUMNS}
    FROM (SELECT row_id, {date("booking_date")} AS day, {time("booking_time")} AS clock,
            day + clock AS ts_exact
          FROM bookings_raw)"""

REJECTED_BOOKINGS = f"""
    SELECT row_id, source_file, booking_id,
        CASE WHEN NOT has_timestamp THEN 'bad_timestamp' WHEN NOT has_distance THEN 'bad_distance'
             WHEN NOT has_value THEN 'bad_value' WHEN NOT has_duration THEN 'bad_duration'
             ELSE 'not_completed' END AS reason,
        5 - has_timestamp::INT - has_distance::INT - has_value::INT - has_duration::INT
          - is_completed::INT AS rules_failed
    FROM {CHECKED_BOOKINGS} WHERE NOT is_clean"""

FUNNEL_BY_FILE = f"""
    SELECT source_file, count(*) AS rows_read,
        count(*) FILTER (has_timestamp) AS with_timestamp,
        count(*) FILTER (has_timestamp AND has_distance AND has_value AND has_duration)
            AS within_bounds,
        count(*) FILTER (is_clean) AS rows_kept,
        count(*) FILTER (row_id > first_row_id) AS n_repeats
    FROM (SELECT *, min(row_id) OVER (PARTITION BY content) AS first_row_id FROM {CHECKED_BOOKINGS})
    GROUP BY source_file"""

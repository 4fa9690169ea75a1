"""DuckDB reference queries for the repair jobs that do not require Unicode decomposition."""

from ridemill.fields import LABELS, MEASURES
from ridemill.plans.terms_sql import each, filled, number, timestamp

_PARSED_BOOKINGS = f"""(
    SELECT row_id, {each(MEASURES, number)}, {each(LABELS, filled)} FROM bookings_raw)"""


def _winsorize_sql(name: str) -> str:
    low, high = (
        f"quantile_cont({name}, {quantile}) OVER ()" for quantile in (0.01, 0.99)
    )
    return f"""CASE WHEN count({name}) OVER () < 20 THEN {name}
        WHEN {name} < {low} THEN {low} WHEN {name} > {high} THEN {high} ELSE {name} END"""


WINSORIZED_MEASURES = (
    f"SELECT row_id, {each(MEASURES, _winsorize_sql)} FROM {_PARSED_BOOKINGS}"
)

IMPUTED_VALUES = f"""
    SELECT row_id,
        {each(MEASURES, lambda name: f"coalesce(b.{name}, median(b.{name}) OVER ())")},
        {each(LABELS, lambda name: f"coalesce(b.{name}, 'unknown')")},
        {" + ".join(f"(b.{m} IS NULL AND count(b.{m}) OVER () > 0)::INT" for m in MEASURES)}
        + {" + ".join(f"(b.{name} IS NULL)::INT" for name in LABELS)} AS n_filled
    FROM {_PARSED_BOOKINGS} b"""

TRIP_TIMES = f"""
    SELECT row_id, pickup AS pickup_datetime, dropoff AS dropoff_datetime,
        date_trunc('hour', pickup) AS ts, hour(pickup)::INT AS hour,
        (isodow(pickup) - 1)::INT AS dow, coalesce(isodow(pickup) > 5, false)::INT AS is_we,
        month(pickup)::INT AS month,
        CASE WHEN dropoff >= pickup THEN date_diff('second', pickup, dropoff) / 60 END
            AS duration_min
    FROM (SELECT row_id, {timestamp("pickup_datetime")} AS pickup,
            {timestamp("dropoff_datetime")} AS dropoff
          FROM trip_exports)"""

"""DuckDB reference queries for the exact profiling jobs."""

from ridemill.fields import MEASURES, TABLE_FIELDS, TEXT_FIELDS
from ridemill.plans.terms_sql import (
    KEYED_STAGING,
    WAREHOUSE_SERIES,
    filled,
    finite,
    union_all,
)
from ridemill.sources.tables import EXPORT_FIELDS

_STAGED_TYPES = {
    **dict.fromkeys(TABLE_FIELDS, "string"),
    **dict.fromkeys(MEASURES, "double"),
    "booking_date": "date",
    "loaded_at": "timestamp_ntz",
}

# Compute null_pct in hundredths of a percent with integer arithmetic, rounding half to even.
_COUNT_AGGREGATES = """count(v) AS non_null, count(*) - count(v) AS n_null,
    CASE WHEN count(*) > 0 THEN n_null * 10000 // count(*)
        + (2 * (n_null * 10000 % count(*)) + n_null * 10000 // count(*) % 2 > count(*))::INT
    END / 100 AS null_pct,
    count(DISTINCT v) AS n_unique"""

_SUMMARY_AGGREGATES = """count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, max(v) AS max_value"""


def _staged_counts_sql(name: str) -> str:
    value = finite(name) if name in MEASURES else name
    return f"""SELECT '{name}' AS column_name, '{_STAGED_TYPES[name]}' AS dtype, {_COUNT_AGGREGATES}
        FROM (SELECT {value} AS v FROM staged_bookings)"""


def _raw_counts_sql(name: str) -> str:
    table = "bookings_raw" if name in TABLE_FIELDS else "trip_exports"
    return f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {_COUNT_AGGREGATES}
        FROM (SELECT {filled(name)} AS v FROM {table})"""


def _summary_by_product_sql(name: str) -> str:
    return f"""SELECT product_name, '{name}' AS measure_name, {_SUMMARY_AGGREGATES}
        FROM (SELECT product_name, {finite(name)} AS v FROM {KEYED_STAGING})
        GROUP BY product_name"""


def _top_values_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name,
            row_number() OVER (ORDER BY count(*) DESC, {name})::INT AS rank_no,
            {name} AS field_value, count(*) AS n_rows
        FROM staged_bookings WHERE {name} IS NOT NULL GROUP BY {name} QUALIFY rank_no <= 10"""


def _missing_by_run_sql(name: str) -> str:
    return f"""SELECT run_no, '{name}' AS column_name, count(*) AS n_rows,
            count(*) - count({finite(name)}) AS n_missing
        FROM prediction_batches GROUP BY run_no"""


def _first_values_sql(name: str) -> str:
    return f"""SELECT '{name}' AS column_name, row_number() OVER (ORDER BY row_id)::INT AS value_no,
            row_id, {name} AS field_value
        FROM bookings_raw WHERE {filled(name)} IS NOT NULL QUALIFY value_no <= 100"""


STAGING_QUALITY = f"""
    SELECT *, row_number() OVER (ORDER BY null_pct DESC, n_unique, column_name)::INT AS rank_no
    FROM ({union_all(_STAGED_TYPES, _staged_counts_sql)})"""

EMPTIEST_RAW_COLUMNS = f"""
    SELECT row_number() OVER (ORDER BY null_pct DESC, n_unique, table_name, column_name)::INT
            AS rank_no,
        table_name, column_name, n_null, null_pct, n_unique
    FROM ({union_all(TABLE_FIELDS + EXPORT_FIELDS, _raw_counts_sql)}) QUALIFY rank_no <= 20"""

HOURLY_DEMAND_SUMMARY = f"""
    SELECT {_SUMMARY_AGGREGATES} FROM (SELECT trips::DOUBLE AS v FROM {WAREHOUSE_SERIES})"""

COMMON_HOURLY_COUNTS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, trips)::INT AS rank_no,
        trips, count(*) AS n_hours
    FROM {WAREHOUSE_SERIES} GROUP BY trips QUALIFY rank_no <= 10"""

MEASURES_BY_PRODUCT = union_all(MEASURES, _summary_by_product_sql)

TOP_VALUE_COUNTS = union_all(TEXT_FIELDS, _top_values_sql)

MISSING_MODEL_VALUES = union_all(
    (
        "ride_distance_km",
        "booking_value",
        "avg_ctat_min",
        "fare_pred",
        "duration_pred_min",
    ),
    _missing_by_run_sql,
)

FIRST_VALUES_PER_COLUMN = union_all(TABLE_FIELDS, _first_values_sql)

"""DuckDB reference queries for the demand feature jobs."""

from ridemill.operators.series import FEATURES, HISTORY_FEATURES
from ridemill.plans.terms_sql import (
    CLEAN_TRIPS,
    WAREHOUSE_SERIES,
    ZONE_SERIES,
    calendar_columns,
    each,
)


def _with_features(series_sql: str, partition_clause: str = "") -> str:
    return f"""SELECT *, {calendar_columns("ts_hour")},
            lag(trips, 24) OVER in_order::DOUBLE AS trips_lag24,
            lag(trips, 168) OVER in_order::DOUBLE AS trips_lag168,
            avg(trips) OVER (in_order ROWS 23 PRECEDING) AS trips_roll24
        FROM {series_sql} WINDOW in_order AS ({partition_clause} ORDER BY ts_hour)"""


def _z_score_sql(name: str) -> str:
    return f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
        ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END
        AS z_{name.removeprefix("trips_")}"""


_CLEAN_SERIES = f"""(
    SELECT date_trunc('hour', ts_exact) AS ts_hour, count(booking_id) AS trips
    FROM {CLEAN_TRIPS} GROUP BY ALL)"""

_TRAINING_ROWS = f"({_with_features(WAREHOUSE_SERIES)} ORDER BY ts_hour OFFSET 168)"

HOURLY_TRIPS = f"SELECT *, {calendar_columns('ts_hour')} FROM {_CLEAN_SERIES}"

DEMAND_FEATURES = _with_features(_CLEAN_SERIES)

ZONE_DEMAND_FEATURES = _with_features(ZONE_SERIES, "PARTITION BY zone_name")

GAP_FILLED_ZONE_DEMAND = f"""
    WITH series AS {ZONE_SERIES},
    hours AS (
        SELECT zone_name, min(ts_hour) AS first_hour,
            unnest(generate_series(min(ts_hour), max(ts_hour), INTERVAL 1 HOUR)) AS moment
        FROM series GROUP BY zone_name)
    SELECT h.zone_name, moment AS ts_hour, coalesce(s.trips, 0) AS trips,
        CASE WHEN moment - INTERVAL 1 DAY >= first_hour THEN coalesce(d.trips, 0) END
            AS trips_day_before,
        CASE WHEN moment - INTERVAL 7 DAY >= first_hour THEN coalesce(w.trips, 0) END
            AS trips_week_before
    FROM hours h
    LEFT JOIN series s ON s.zone_name = h.zone_name AND s.ts_hour = moment
    LEFT JOIN series d ON d.zone_name = h.zone_name AND d.ts_hour = moment - INTERVAL 1 DAY
    LEFT JOIN series w ON w.zone_name = h.zone_name AND w.ts_hour = moment - INTERVAL 7 DAY
    WHERE moment::DATE IN (SELECT ts_hour::DATE FROM series)"""

ZONE_FUTURE_HOURS = f"""
    WITH origins AS (
        SELECT zone_name, max(ts_hour) AS last_hour,
            list_avg(list(trips ORDER BY ts_hour DESC)[:24]) AS recent_mean,
            unnest(generate_series(1, 168))::INT AS step
        FROM {ZONE_SERIES} GROUP BY zone_name)
    SELECT zone_name, last_hour + to_hours(step) AS ts_hour, step, {calendar_columns("ts_hour")},
        last_hour, recent_mean
    FROM origins"""

HORIZON_FEATURES = f"""
    WITH training AS {_TRAINING_ROWS},
    extended AS (
        SELECT *, 0 AS step FROM {WAREHOUSE_SERIES}
        UNION ALL
        SELECT (SELECT max(ts_hour) FROM {WAREHOUSE_SERIES}) + to_hours(step), NULL, step::INT
        FROM generate_series(1, 168) steps(step))
    SELECT ts_hour, step, hour, dow, is_weekend, month,
        {each(HISTORY_FEATURES, lambda n: f"coalesce({n}, (SELECT median({n}) FROM training))")}
    FROM ({_with_features("extended")}) WHERE step > 0 AND ts_hour IS NOT NULL"""

STANDARDIZED_FEATURES = f"""
    SELECT ts_hour, trips, {", ".join(map(_z_score_sql, FEATURES))} FROM {_TRAINING_ROWS}"""

ZONE_FOLDS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY zone_name ORDER BY ts_hour) - 1 AS i,
            count(*) OVER (PARTITION BY zone_name) AS n
        FROM {ZONE_SERIES}),
    roles AS (
        SELECT *, i < n - (5 - fold_no) * (n // 6) AS trains,
            NOT trains AND i < n - (4 - fold_no) * (n // 6) AS tests
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold_no FROM numbered WHERE n >= 6))
    SELECT zone_name, fold_no, count(*) FILTER (trains) AS n_train,
        count(*) FILTER (tests) AS n_test, max(ts_hour) FILTER (trains) AS train_end,
        min(ts_hour) FILTER (tests) AS test_start, max(ts_hour) FILTER (tests) AS test_end,
        (sum(trips) FILTER (trains))::BIGINT AS train_trips,
        (sum(trips) FILTER (tests))::BIGINT AS test_trips
    FROM roles GROUP BY zone_name, fold_no"""

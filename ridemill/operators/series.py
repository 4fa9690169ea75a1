"""Hourly demand time series and feature engineering.

A series table has the columns ``series``, ``ts_hour`` and ``trips``, and may hold the whole city
or thousands of zones. Bookings are aggregated by hour first, which caps each series at 8,784
rows a year however busy its zone is. Window partitions therefore stay small and free of skew
at any booking volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from ridemill.functions.text import is_completed, name_key
from ridemill.functions.times import (
    add_hours,
    combine_date_time,
    calendar_features,
    truncate_to_hour,
)
from ridemill.operators.joins import lookup_join
from ridemill.operators.numbering import with_row_numbers
from ridemill.operators.ranking import top_n_per_group
from ridemill.scratch import checkpoint

DAY, WEEK = 24, 168
CITY_SERIES_NAME = "city"
NUM_FOLDS = 5
# Each gap-filling task sorts three rows per hourly count, about 30 MB in total.
COUNTS_PER_TASK = 100_000

CALENDAR_FEATURES = ("hour", "dow", "is_weekend", "month")
HISTORY_FEATURES = ("trips_lag24", "trips_lag168", "trips_roll24")
FEATURES = CALENDAR_FEATURES + HISTORY_FEATURES

_LAG_HOURS = {"trips": 0, "trips_day_before": DAY, "trips_week_before": WEEK}


def _series_window() -> WindowSpec:
    return Window.partitionBy("series").orderBy("ts_hour")


def _count_per_hour(
    rows: DataFrame, series_key: Column, count_col: str = "*"
) -> DataFrame:
    grouped = rows.groupBy(
        series_key.alias("series"), truncate_to_hour(col("ts_exact")).alias("ts_hour")
    )
    return grouped.agg(F.count(count_col).alias("trips")).dropna()


def build_clean_trip_series(trips: DataFrame) -> DataFrame:
    """Build the citywide series from clean trips. Trips without a booking id are not counted."""
    return _count_per_hour(trips, lit(CITY_SERIES_NAME), "booking_id")


def build_fact_series(facts: DataFrame) -> DataFrame:
    """Build the citywide series from completed warehouse facts that have a timestamp."""
    return _count_per_hour(
        facts.filter(is_completed(col("booking_status"))), lit(CITY_SERIES_NAME)
    )


def build_zone_series(staged: DataFrame) -> DataFrame:
    """Build one series per pickup zone from completed staged bookings."""
    completed = staged.filter(is_completed(col("booking_status")))
    timestamped = completed.withColumn(
        "ts_exact", combine_date_time(col("booking_date"), col("booking_time"))
    )
    return _count_per_hour(timestamped, name_key(col("pickup_location")))


def with_calendar_features(series: DataFrame) -> DataFrame:
    """Add the hour, weekday, weekend flag and month of ``ts_hour``."""
    return series.withColumns(calendar_features(col("ts_hour")))


def with_history_features(
    series: DataFrame,
    value_col: str = "trips",
    lags: Sequence[int] = (DAY, WEEK),
    means: Sequence[int] = (DAY,),
    include_current: bool = True,
) -> DataFrame:
    """Add lag (``<value_col>_lag<n>``) and rolling mean (``<value_col>_roll<n>``) features.

    ``n`` counts rows, not clock hours. By default the mean includes the current row, which leaks
    the target and inflates model scores; with ``include_current=False`` it ends one row earlier.
    """
    window = _series_window()
    frame_end = 0 if include_current else -1
    value = col(value_col).cast("double")
    features = {
        f"{value_col}_lag{offset}": lag(value, offset).over(window) for offset in lags
    }
    for size in means:
        features[f"{value_col}_roll{size}"] = avg(value).over(
            window.rowsBetween(frame_end + 1 - size, frame_end)
        )
    return series.withColumns(features)


def with_features(series: DataFrame) -> DataFrame:
    """Add all seven demand features."""
    return with_history_features(with_calendar_features(series))


def build_training_rows(series: DataFrame) -> DataFrame:
    """Return the feature rows that have both lags, dropping the first 168 rows of each series."""
    return with_features(series).filter(isnotnull("trips_lag168"))


def build_imputed_features(series: DataFrame) -> DataFrame:
    """Return all feature rows, imputing missing lags with the rolling mean."""
    return with_features(series).withColumns(
        {
            name: coalesce(name, "trips_roll24")
            for name in ("trips_lag24", "trips_lag168")
        }
    )


def standardize(rows: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Z-score columns per series using the population standard deviation; constants become 0."""
    window = Window.partitionBy("series")

    def z_score(name: str) -> Column:
        has_variance = F.min(name).over(window) < F.max(name).over(window)
        centred = col(name) - avg(name).over(window)
        return when(has_variance, centred / stddev_pop(name).over(window)).otherwise(
            0.0
        )

    return rows.withColumns({name: z_score(name) for name in names})


def get_latest_rows(series: DataFrame, rows: int) -> DataFrame:
    """Return the latest rows of each series, ranked by ``age`` (1 is the most recent)."""
    return top_n_per_group(series, ["series"], [desc("ts_hour")], rows, "age")


def compute_tail_stats(series: DataFrame, rows: int = DAY) -> DataFrame:
    """Summarize the latest rows of each series to get its forecast origin and fallback values."""
    return (
        get_latest_rows(series, rows)
        .groupBy("series")
        .agg(
            F.max("ts_hour").alias("last_hour"),
            max_by("trips", "ts_hour").alias("last_trips"),
            F.max("age").alias("tail_rows"),
            F.min("ts_hour").alias("tail_start"),
            avg("trips").alias("recent_mean"),
            sort_array(collect_list(struct("ts_hour", "trips"))).alias("tail"),
        )
    )


def generate_future_hours(origins: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Explode each row into the hours after its ``last_hour``, adding ``step`` and ``ts_hour``."""
    steps = origins.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn("ts_hour", add_hours(col("last_hour"), col("step")))


def build_horizon_features(series: DataFrame, horizon: int = WEEK) -> DataFrame:
    """Build feature rows for each series' forecast horizon from its history alone.

    Lags and rolling means that are null because they depend on future hours are imputed with
    the feature's median over the series' training rows.
    """
    is_last = isnull(lead("ts_hour").over(_series_window()))
    step = col("step")
    extended = (
        series.withColumn("steps", when(is_last, horizon).otherwise(0))
        .withColumn("step", explode(sequence(lit(0), "steps")))
        .withColumn("ts_hour", add_hours(col("ts_hour"), step))
        .withColumn("trips", when(step == 0, col("trips")))
    )
    is_training = (step == 0) & isnotnull("trips_lag168")

    def impute_median(name: str) -> Column:
        median = F.median(when(is_training, col(name))).over(
            Window.partitionBy("series")
        )
        return coalesce(name, median)

    return (
        with_features(extended)
        .withColumns({name: impute_median(name) for name in HISTORY_FEATURES})
        .filter(step > 0)
        .select("series", "ts_hour", "step", *FEATURES)
    )


def with_test_fold(
    rows: DataFrame, num_folds: int = NUM_FOLDS, min_rows: int = 0
) -> DataFrame:
    """Add ``fold_no``: the row's test fold, or -1 for early rows used only for training.

    Each series ends in ``num_folds`` equal test blocks, and a fold trains on all rows before its
    block. Labelling rows once, instead of copying them into every fold, lets one aggregation
    cover all folds. Series with fewer than ``min_rows`` rows, or too few to split, are dropped.
    """
    window = _series_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("_size")
    position = col("_position")
    blocks_from_end = floor((size - position) / floor(size / (num_folds + 1)))
    return (
        rows.withColumns(
            {
                "_size": F.count("*").over(full_window),
                "_position": row_number().over(window),
            }
        )
        .filter(size >= max(min_rows, num_folds + 1))
        .withColumn(
            "fold_no", greatest(num_folds - 1 - blocks_from_end, lit(-1)).cast("int")
        )
        .drop("_size", "_position")
    )


def summarize_folds(series: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return train and test row counts, time bounds and trip totals per series and fold."""
    blocks = (
        with_test_fold(series, num_folds)
        .groupBy("series", "fold_no")
        .agg(
            F.count("*").alias("n_test"),
            F.min("ts_hour").alias("test_start"),
            F.max("ts_hour").alias("test_end"),
            F.sum("trips").alias("test_trips"),
        )
    )
    window = Window.partitionBy("series").orderBy("fold_no")
    train_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "series",
        "fold_no",
        F.sum("n_test").over(train_window).alias("n_train"),
        "n_test",
        F.max("test_end").over(train_window).alias("train_end"),
        "test_start",
        "test_end",
        F.sum("test_trips").over(train_window).alias("train_trips"),
        "test_trips",
    ).filter(col("fold_no") >= 0)


def _with_hour_index(rows: DataFrame, day_index: DataFrame) -> DataFrame:
    """Filter to the days in ``day_index`` and add ``hour_no``, an index over those days' hours.

    An outlier booking centuries away therefore adds one day rather than every day in between.
    """
    joined = lookup_join(
        rows.withColumn("day", col("ts_hour").cast("date")), day_index, "day"
    )
    hour_no = col("day_no") * DAY + hour("ts_hour")
    return joined.filter(isnotnull("day_no")).withColumn("hour_no", hour_no)


def _week_index(hour_index_col: str) -> Column:
    return floor(col(hour_index_col) / WEEK)


def _explode_weeks(series: DataFrame) -> DataFrame:
    """Split each series into weeks (``hour_no`` to ``last_no``), keeping its ``first_hour``."""
    spans = series.groupBy("series").agg(
        F.min("ts_hour").alias("first_hour"),
        F.min("hour_no").alias("first_no"),
        F.max("hour_no").alias("last_no"),
    )
    week = explode(sequence(_week_index("first_no"), _week_index("last_no")))
    week_start = col("week") * WEEK
    return spans.withColumn("week", week).select(
        "series",
        "first_hour",
        greatest("first_no", week_start).alias("hour_no"),
        least("last_no", week_start + WEEK - 1).alias("last_no"),
    )


def _runs(weeks: DataFrame, counts: DataFrame, num_partitions: int) -> DataFrame:
    """Split weeks into runs (``start_no`` to ``end_no``) at each hour that has a count.

    Each run holds the counts at its start hour, and ``<count>_from``, the first hour at which
    each count is defined. Partitioning by series and week spreads a long or busy series across
    many tasks.
    """
    partition_keys = [col("series"), _week_index("hour_no")]
    combined = weeks.unionByName(counts, allowMissingColumns=True).repartition(
        num_partitions, *partition_keys
    )
    window = Window.partitionBy(*partition_keys).orderBy("hour_no")
    hour_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    first_hour = F.max("first_hour").over(window)
    last_no = F.max("last_no").over(window)
    columns = {
        "start_no": col("hour_no"),
        "end_no": least(lead("hour_no").over(window) - 1, last_no),
        "is_in_series": col("hour_no") <= last_no,
    }
    for name, lag_hours in _LAG_HOURS.items():
        columns[name] = F.max(when(col("delay") == lag_hours, col("trips"))).over(
            hour_window
        )
        columns[f"{name}_from"] = add_hours(first_hour, lag_hours)
    runs = combined.withColumns(columns).select("series", *columns)
    # When several rows share an hour, only the last one has a non-empty run.
    return runs.filter(col("is_in_series") & (col("start_no") <= col("end_no")))


def _explode_hours(runs: DataFrame, day_index: DataFrame) -> DataFrame:
    """Explode each run into one row per hour, adding ``hour_no`` and ``ts_hour``."""
    hour_no = col("hour_no")
    hours = runs.withColumn("hour_no", explode(sequence("start_no", "end_no")))
    joined = lookup_join(
        hours.withColumn("day_no", floor(hour_no / DAY)), day_index, "day_no"
    )
    return joined.withColumn(
        "ts_hour", add_hours(col("day").cast("timestamp_ntz"), hour_no % DAY)
    )


def fill_gaps(series: DataFrame) -> DataFrame:
    """Fill each series' missing hours with 0 and add lags of exactly one day and one week.

    Days with no rows in any series are treated as outages and excluded. Missing hours can far
    outnumber observed ones, so they are generated last, after all shuffles and sorts.
    """
    series = checkpoint(series)
    active_days = series.select(col("ts_hour").cast("date").alias("day")).distinct()
    day_index = with_row_numbers(active_days, "day_no", ["day"])
    # Shift each count to the three hours that use it, so a single sort fills all columns.
    exploded = series.withColumn("delay", explode(lit(list(_LAG_HOURS.values()))))
    shifted = exploded.withColumn("ts_hour", add_hours(col("ts_hour"), col("delay")))
    counts = (
        _with_hour_index(shifted, day_index)
        .select("series", "hour_no", "delay", "trips")
        .dropna()
    )
    # Set the partition count explicitly; Spark would otherwise size tasks by their small input.
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(series.count() / COUNTS_PER_TASK))
    runs = _runs(
        _explode_weeks(_with_hour_index(series, day_index)), counts, num_partitions
    )

    def count_or_zero(name: str) -> Column:
        is_defined = col("ts_hour") >= col(f"{name}_from")
        count = when(col("hour_no") == col("start_no"), col(name))
        return when(is_defined, zeroifnull(count)).alias(name)

    return _explode_hours(runs, day_index).select(
        "series", "ts_hour", *map(count_or_zero, _LAG_HOURS)
    )

"""The star schema: a trip fact table with time, location and product dimensions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    day,
    expr,
    hour,
    isnotnull,
    lit,
    monotonically_increasing_id,
    month,
    when,
    year,
)

from ridemill.errors import require_columns
from ridemill.fields import TABLE_TO_STRICT, UNKNOWN
from ridemill.functions.numbers import zero_to_null
from ridemill.functions.text import name_key
from ridemill.functions.times import (
    combine_date_time,
    truncate_to_hour,
    is_weekend,
    seconds_between,
    weekday_from_sunday,
)
from ridemill.operators.joins import LookupTable, lookup_join
from ridemill.operators.merging import filter_new_rows
from ridemill.operators.numbering import with_row_numbers
from ridemill.scratch import checkpoint
from ridemill.session import run_concurrently

Grain = Literal["exact", "hour"]

LOCATION_ROLES = ("pickup", "drop")
LOCATION_KEY = ("location_name", "location_type")

# Maps each fact measure to the strict name of its source field.
FACT_MEASURES = {
    "ride_distance_km": "ride_distance_km",
    "booking_value": "booking_value",
    "duration_min": "avg_ctat_min",
    "arrive_time_min": "avg_vtat_min",
    "driver_ratings": "driver_ratings",
    "customer_rating": "customer_rating",
}
FACT_LABELS = (
    "booking_status",
    "cancelled_by_customer",
    "cancelled_by_driver",
    "incomplete_ride",
)
FACT_KEYS = ("datetime_hour_id", "pickup_location_id", "drop_location_id", "product_id")
FACT_COLUMNS = ("booking_id", *FACT_KEYS, *FACT_MEASURES, *FACT_LABELS, "ts_exact")

# Stored as SQL text so that a view defined from it resolves its tables again on every read.
HOURLY_DEMAND_VIEW = """
    SELECT datetime_hour_id,
           timestampadd(HOUR, cal_hour, CAST(cal_date AS TIMESTAMP_NTZ)) AS ts_hour,
           times.ts_hour AS dim_ts,
           cal_hour AS hour, dow, is_weekend, cal_month AS month, trips, bookings
    FROM (SELECT CAST(ts_exact AS DATE) AS cal_date,
                 hour(ts_exact) AS cal_hour,
                 count_if(lower(booking_status) = 'completed') AS trips,
                 count(*) AS bookings
          FROM {facts}
          GROUP BY ALL)
    JOIN {times} AS times USING (cal_date, cal_hour)
    WHERE trips > 0
"""


class Dimensions(NamedTuple):
    """The three dimension tables. The first column of each is its surrogate key."""

    times: DataFrame
    locations: DataFrame
    products: DataFrame


def conform(staging: DataFrame, grain: Grain = "hour") -> DataFrame:
    """Project a typed staging table, strict or generic, to natural keys and fact values.

    The keys are ``ts_hour`` (the timestamp at the given grain), ``pickup_name``, ``drop_name``
    and ``product_name``. Zero measures and fields missing from staging become null.
    """
    if grain not in ("exact", "hour"):
        raise ValueError(f"The grain must be 'exact' or 'hour', not {grain!r}")
    renamed = staging.withColumnsRenamed(
        {
            name: strict_name
            for name, strict_name in TABLE_TO_STRICT.items()
            if strict_name not in staging.columns
        }
    )
    require_columns(renamed, ["date", "time"])

    def col_or_null(name: str, dtype: str = "string") -> Column:
        return (col(name) if name in renamed.columns else lit(None)).cast(dtype)

    timestamp = col("ts_exact")
    return renamed.select(
        combine_date_time(col_or_null("date", "date"), col_or_null("time")).alias(
            "ts_exact"
        ),
        *(
            name_key(col_or_null(f"{role}_location")).alias(f"{role}_name")
            for role in LOCATION_ROLES
        ),
        coalesce(name_key(col_or_null("vehicle_type")), lit(UNKNOWN)).alias(
            "product_name"
        ),
        *(
            zero_to_null(col_or_null(source, "double")).alias(target)
            for target, source in FACT_MEASURES.items()
        ),
        *(col_or_null(name).alias(name) for name in ("booking_id", *FACT_LABELS)),
    ).withColumn(
        "ts_hour", timestamp if grain == "exact" else truncate_to_hour(timestamp)
    )


def drop_null_timestamps(conformed: DataFrame) -> DataFrame:
    """Drop rows without a timestamp, which cannot be loaded as facts."""
    return conformed.filter(isnotnull("ts_exact"))


def extract_natural_keys(conformed: DataFrame) -> DataFrame:
    """Return one row per distinct natural key in a single scan, with the other keys null.

    All three dimensions can be built from this small result instead of the full bookings.
    """
    keys = ("ts_hour", "pickup_name", "drop_name", "product_name")
    grouped = conformed.groupingSets([[key] for key in keys], *keys)
    return checkpoint(grouped.agg(count("*")).select(*keys))


def with_calendar_attributes(times: DataFrame) -> DataFrame:
    """Add or recompute the calendar attributes of ``ts_hour``."""
    timestamp = col("ts_hour")
    return times.withColumns(
        {
            "cal_date": timestamp.cast("date"),
            "cal_year": year(timestamp),
            "cal_month": month(timestamp),
            "cal_day": day(timestamp),
            "cal_hour": hour(timestamp),
            "dow": weekday_from_sunday(timestamp),
            "is_weekend": is_weekend(timestamp),
        }
    )


def extract_time_members(conformed: DataFrame) -> DataFrame:
    """Return the distinct ``ts_hour`` values with their calendar attributes."""
    return with_calendar_attributes(conformed.select("ts_hour").dropna().distinct())


def extract_location_members(conformed: DataFrame) -> DataFrame:
    """Return the distinct location names for each role."""
    name_cols = [col(f"{role}_name").alias(role) for role in LOCATION_ROLES]
    locations = conformed.unpivot([], name_cols, "location_type", "location_name")
    return locations.select(*LOCATION_KEY).distinct().dropna()


def extract_product_members(conformed: DataFrame) -> DataFrame:
    """Return the distinct products, always including ``unknown``."""
    unknown_member = conformed.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN)
    )
    return conformed.select("product_name").dropna().union(unknown_member).distinct()


def time_surrogate_key(timestamp: Column) -> Column:
    """Compute the surrogate key of a rebuilt time dimension from the seconds since year 1.

    Facts can derive this key without a join.
    """
    return seconds_between(expr("TIMESTAMP_NTZ '0001-01-01'"), timestamp) + 1


def with_surrogate_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Prepend unique positive ids without a shuffle. Write the result before using the ids."""
    return df.select((monotonically_increasing_id() + 1).alias(id_col), "*")


def build_time_dimension(conformed: DataFrame) -> DataFrame:
    """Build the time dimension for a full warehouse rebuild."""
    return extract_time_members(conformed).select(
        time_surrogate_key(col("ts_hour")).alias("datetime_hour_id"), "*"
    )


def build_location_dimension(conformed: DataFrame) -> DataFrame:
    """Build the location dimension for a full warehouse rebuild."""
    return with_surrogate_keys(extract_location_members(conformed), "location_id")


def build_product_dimension(conformed: DataFrame) -> DataFrame:
    """Build the product dimension for a full warehouse rebuild."""
    return with_surrogate_keys(extract_product_members(conformed), "product_id")


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in a column, or 0 if there is no positive id."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0)


def build_new_members(
    dimension: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    high_water_mark: int = 0,
) -> DataFrame:
    """Return candidates missing from a dimension, with ids above its own and ``high_water_mark``."""
    id_col = dimension.columns[0]
    first_id = max(get_max_id(dimension, id_col), high_water_mark) + 1
    return with_row_numbers(
        filter_new_rows(dimension, candidates, key), id_col, start=first_id
    )


def with_canonical_ids(members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``kept_id``: the lowest id among the dimension rows with the same natural key."""
    canonical_ids = members.groupBy(*key).agg(
        F.min(members.columns[0]).alias("kept_id")
    )
    return checkpoint(
        lookup_join(members, canonical_ids, *key).select(*members.columns, "kept_id")
    )


def repair_foreign_keys(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Remap each foreign key to its dimension row's ``kept_id``, or to null if it is orphaned.

    ``n_redirected`` and ``n_cleared`` count the remapped and nulled keys of each fact.
    """
    referenced_dims = (
        dimensions.times,
        dimensions.locations,
        dimensions.locations,
        dimensions.products,
    )
    joined = facts
    canonical_ids = {name: col(f"kept_{name}") for name in FACT_KEYS}
    for name, dimension in zip(FACT_KEYS, referenced_dims):
        id_mapping = dimension.select(dimension.columns[0], "kept_id").toDF(
            name, f"kept_{name}"
        )
        joined = lookup_join(joined, id_mapping, name)

    def count_changes(is_changed: Callable[[Column, Column], Column]) -> Column:
        return sum(
            when(is_changed(col(old), new), 1).otherwise(0)
            for old, new in canonical_ids.items()
        )

    return joined.select(
        *(canonical_ids.get(name, col(name)).alias(name) for name in facts.columns),
        count_changes(lambda old, new: old != new).alias("n_redirected"),
        count_changes(lambda old, new: old.isNotNull() & new.isNull()).alias(
            "n_cleared"
        ),
    )


def _build_id_lookup(
    dimension: DataFrame, key: str, booking_key: str, fact_id: str
) -> LookupTable:
    grouped = dimension.groupBy(col(key).alias(booking_key))
    return LookupTable(
        checkpoint(grouped.agg(F.min(dimension.columns[0]).alias(fact_id))),
        [booking_key],
    )


class FactBuilder:
    """Builds facts from conformed bookings by looking up surrogate keys in stored dimensions.

    If a dimension has duplicate natural keys, the lowest id is used, so joins never duplicate a
    booking. Unmatched keys get a null id. With ``computed_time_ids``, the time dimension is
    assumed to use ``time_surrogate_key`` and is not read.
    """

    def __init__(self, dimensions: Dimensions, computed_time_ids: bool = False):
        times, locations, products = dimensions
        lookup_builders = [
            partial(
                _build_id_lookup, products, "product_name", "product_name", "product_id"
            )
        ]
        for role in LOCATION_ROLES:
            role_locations = locations.filter(col("location_type") == role)
            role_cols = (f"{role}_name", f"{role}_location_id")
            lookup_builders.append(
                partial(_build_id_lookup, role_locations, "location_name", *role_cols)
            )
        if not computed_time_ids:
            lookup_builders.append(
                partial(
                    _build_id_lookup, times, "ts_hour", "ts_hour", "datetime_hour_id"
                )
            )
        self._lookups = run_concurrently(times.sparkSession, *lookup_builders)
        self._computed_time_ids = computed_time_ids

    def __call__(self, conformed: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one fact per booking that has a timestamp, with ``passthrough_cols`` first."""
        facts = drop_null_timestamps(conformed)
        for lookup in self._lookups:
            facts = lookup(facts)
        if self._computed_time_ids:
            facts = facts.withColumn(
                "datetime_hour_id", time_surrogate_key(col("ts_hour"))
            )
        return facts.select(*passthrough_cols, *FACT_COLUMNS)


def _location_names_by_role(locations: DataFrame) -> list[DataFrame]:
    names = locations.select("location_id", "location_name")
    return [
        names.toDF(f"{role}_location_id", f"{role}_name") for role in LOCATION_ROLES
    ]


def _join_lookups(df: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Join each lookup table on its first column. Table sizes are measured concurrently."""
    lookup_builders = (
        partial(LookupTable, table, table.columns[:1]) for table in tables
    )
    for lookup in run_concurrently(df.sparkSession, *lookup_builders):
        df = lookup(df)
    return df


def with_location_names(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``pickup_name`` and ``drop_name`` for the two location ids, or null if unmatched."""
    return _join_lookups(df, _location_names_by_role(locations))


def join_dimensions(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize facts by adding ``ts_hour``, ``dow``, both location names and the product."""
    times = dimensions.times.select("datetime_hour_id", "ts_hour", "dow")
    return _join_lookups(
        facts,
        [times, dimensions.products, *_location_names_by_role(dimensions.locations)],
    )


def hourly_demand(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Count completed ``trips`` and all ``bookings`` per hour, once per matching ``times`` row."""
    return facts.sparkSession.sql(HOURLY_DEMAND_VIEW, facts=facts, times=times)

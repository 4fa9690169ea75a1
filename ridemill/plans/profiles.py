"""Data profiling jobs that compute exact or sketch-based statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, lit

from ridemill.fields import MEASURES, TABLE_FIELDS, TEXT_FIELDS, UNKNOWN
from ridemill.functions.numbers import finite_or_null, read_number
from ridemill.functions.text import filled, name_key
from ridemill.operators import profiling, sketches
from ridemill.operators.ranking import top_n
from ridemill.operators.repair import CLIP_HIGH, CLIP_LOW
from ridemill.operators.series import CITY_SERIES_NAME, build_fact_series
from ridemill.plans.registry import job
from ridemill.sources.tables import EXPORT_FIELDS, read_table


@job
def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column's data type and its non-null, null and distinct counts."""
    return profiling.build_quality_report(
        read_table(spark, data_dir, "staged_bookings")
    )


@job
def worst_columns(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the columns with the highest null rates across the raw feeds."""

    def profile_table(table: str, columns: tuple[str, ...]) -> DataFrame:
        raw = read_table(spark, data_dir, table)
        counts = profiling.profile_columns(raw, columns, raw_text=True)
        return counts.select(lit(table).alias("table_name"), "*").drop("non_null")

    profiles = profile_table("bookings_raw", TABLE_FIELDS).union(
        profile_table("trip_exports", EXPORT_FIELDS)
    )
    return top_n(
        profiles,
        [*profiling.quality_report_order(), "table_name", "column_name"],
        limit,
    )


@job
def describe_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed trips per hour, returning one row even for empty input."""
    hourly = build_fact_series(read_table(spark, data_dir, "wh_trip"))
    counts = hourly.select("series", col("trips").cast("double").alias("value"))
    placeholder_row = spark.range(1, numPartitions=1).select(
        lit(CITY_SERIES_NAME), lit(None)
    )
    return profiling.describe(counts.union(placeholder_row), ["series"]).drop("series")


@job
def common_hourly_counts(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent hourly counts of completed trips."""
    hourly = build_fact_series(read_table(spark, data_dir, "wh_trip"))
    counts = hourly.groupBy("trips").agg(count("*").alias("n_hours"))
    return top_n(counts, [desc("n_hours"), "trips"], limit)


@job
def describe_measures_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each staged measure by vehicle type."""
    product = coalesce(name_key(col("vehicle_type")), lit(UNKNOWN))
    staged = read_table(spark, data_dir, "staged_bookings").withColumn(
        "product_name", product
    )
    values = profiling.melt(staged, MEASURES, ["product_name"])
    summary = profiling.describe(values, ["product_name", "column_name"])
    return summary.withColumnRenamed("column_name", "measure_name")


@job
def top_value_counts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most frequent values in each text column of the staging table."""
    top_values = profiling.get_top_values(
        read_table(spark, data_dir, "staged_bookings"), TEXT_FIELDS, limit
    )
    return top_values.select(
        "column_name", "rank_no", col("value").alias("field_value"), "n_rows"
    )


@job
def missing_model_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing features, targets and predictions in each prediction run."""
    columns = (
        "ride_distance_km",
        "booking_value",
        "avg_ctat_min",
        "fare_pred",
        "duration_pred_min",
    )
    batches = read_table(spark, data_dir, "prediction_batches")
    return profiling.count_missing_numeric(batches, columns, by=["run_no"])


@job
def first_values_per_column(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return each raw column's first non-missing values in input order, as type inference uses."""
    raw = read_table(spark, data_dir, "bookings_raw")
    sample = profiling.get_first_values(raw, TABLE_FIELDS, ["row_id"], limit)
    return sample.select(
        "column_name", "value_no", "row_id", col("value").alias("field_value")
    )


@job
def approx_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed in one scan: exact null counts, distinct counts with about 1% error."""
    values = profiling.melt(read_table(spark, data_dir, "bookings_raw"), TABLE_FIELDS)
    hashes = values.select(
        "column_name",
        lit(1).alias("seen"),
        sketches.hash_value(filled(col("value"))).alias("hash"),
    )
    return (
        profiling.add_placeholder_rows(hashes, TABLE_FIELDS)
        .groupBy("column_name")
        .agg(
            count("hash").alias("non_null"),
            (count("seen") - count("hash")).alias("n_null"),
            sketches.estimate_distinct_count(col("hash"), precision_bits=14).alias(
                "approx_unique"
            ),
        )
    )


@job
def approx_repair_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw measure's clipping bounds and median, with at most 0.01% rank error."""
    value = col("value")
    quantiles = {"p01": CLIP_LOW, "p50": 0.5, "p99": CLIP_HIGH}
    raw_values = profiling.melt(read_table(spark, data_dir, "bookings_raw"), MEASURES)
    return (
        profiling.add_placeholder_rows(
            raw_values.withColumn("value", read_number(value)), MEASURES
        )
        .groupBy(col("column_name").alias("measure_name"))
        .agg(
            count(value).alias("n_values"),
            *sketches.estimate_quantiles(value, quantiles, rank_error=0.0001),
        )
    )


@job
def approx_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count and fare quartiles for each pickup zone."""
    fare = finite_or_null(col("booking_value"))
    quartiles = {"fare_p25": 0.25, "fare_p50": 0.5, "fare_p75": 0.75}
    distinct_customers = sketches.estimate_distinct_count(
        sketches.hash_value(col("customer_id")), 13
    )
    return (
        read_table(spark, data_dir, "staged_bookings")
        .groupBy(name_key(col("pickup_location")).alias("zone_name"))
        .agg(
            count("*").alias("bookings"),
            count(fare).alias("n_fares"),
            distinct_customers.alias("approx_customers"),
            *sketches.estimate_quantiles(fare, quartiles, rank_error=0.002),
        )
        .filter(isnotnull("zone_name"))
    )


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as busy zones, that make up at least 1% of a raw text column.

    The threshold is slightly below 1% so that sketch error cannot cause false negatives.
    """
    values = profiling.melt_non_missing(
        read_table(spark, data_dir, "bookings_raw"), TEXT_FIELDS
    )
    heavy_hitters = sketches.estimate_frequent_values(
        values, "column_name", min_share=0.0075
    )
    return heavy_hitters.select(
        "column_name", col("value").alias("field_value"), "n_values", "approx_count"
    )

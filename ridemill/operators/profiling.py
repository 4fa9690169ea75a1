"""Exact column profiling. Each profile scans its table once, regardless of column count."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    when,
    zeroifnull,
)

from ridemill.functions.names import column
from ridemill.functions.numbers import finite_or_null, percentage
from ridemill.functions.text import filled
from ridemill.operators.quantiles import summarize
from ridemill.operators.ranking import top_n_per_group, top_n

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "max_value": 1.0,
}


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``id_cols``, ``column_name`` and ``value``."""
    return df.unpivot(
        list(id_cols), [column(name) for name in columns], "column_name", "value"
    )


def melt_non_missing(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot raw string columns, dropping blanks and missing-value markers."""
    return melt(df, columns, id_cols).filter(isnotnull(filled(col("value"))))


def add_placeholder_rows(melted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an all-null row per column, so that grouping by ``column_name`` includes empty columns."""
    one_row = melted.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(explode(lit(list(columns))).alias("column_name"))
    return melted.unionByName(placeholders, allowMissingColumns=True)


def profile_columns(
    df: DataFrame, columns: Sequence[str], raw_text: bool = False
) -> DataFrame:
    """Compute ``non_null``, ``n_null``, ``null_pct`` and exact ``n_unique`` per string column.

    With ``raw_text``, blanks and missing-value markers count as null. Grouping by value first
    distributes a column's distinct values across the cluster and pre-aggregates frequent ones.
    """
    counts = (
        melt(df, columns).groupBy("column_name", "value").agg(count("*").alias("n"))
    )
    if raw_text:
        counts = counts.withColumn("value", filled(col("value")))
    n_rows = zeroifnull(F.sum("n"))
    n_null = zeroifnull(F.sum(when(isnull("value"), col("n"))))
    return (
        add_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            (n_rows - n_null).alias("non_null"),
            n_null.alias("n_null"),
            percentage(n_null, n_rows).alias("null_pct"),
            count("value").alias("n_unique"),
        )
    )


def quality_report_order() -> list[Column]:
    """Return the quality report sort order: most nulls first, then fewest distinct values."""
    return [desc("null_pct"), asc("n_unique")]


def build_quality_report(df: DataFrame) -> DataFrame:
    """Run ``profile_columns`` on all columns of a typed table, adding ``dtype`` and ``rank_no``."""

    def cast_to_string(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
        value = (
            finite_or_null(column(name)) + 0.0
            if dtype in ("float", "double")
            else column(name)
        )
        return value.cast("string").alias(name)

    counts = profile_columns(
        df.select(*(cast_to_string(*field) for field in df.dtypes)), df.columns
    )
    dtypes = create_map(*(lit(item) for field in df.dtypes for item in field))
    return top_n(
        counts, [*quality_report_order(), "column_name"], len(df.columns)
    ).select(
        "column_name",
        dtypes[col("column_name")].alias("dtype"),
        *counts.columns[1:],
        "rank_no",
    )


def describe(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``value`` per group."""
    return summarize(
        df.withColumn("value", finite_or_null(col("value"))), by, SUMMARY_QUANTILES
    )


def count_missing_numeric(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and missing values (null, NaN or infinite) per group and numeric column."""
    n_rows = count("*")
    missing_counts = [
        (n_rows - count(finite_or_null(column(name)))).alias(name) for name in columns
    ]
    counts = df.groupBy(*by).agg(n_rows.alias("n_rows"), *missing_counts)
    return melt(counts, columns, [*by, "n_rows"]).select(
        *by, "column_name", "n_rows", col("value").alias("n_missing")
    )


def get_top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return each column's most frequent non-null values, with ``n_rows`` and ``rank_no``."""
    counts = (
        melt(df, columns)
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    return top_n_per_group(counts, ["column_name"], [desc("n_rows"), "value"], limit)


def _find_position_cutoffs(
    df: DataFrame, columns: Sequence[str], position_col: str, limit: int
) -> dict[str, int]:
    """Find an upper bound on the position of each column's first ``limit`` non-missing values.

    Columns with fewer values are omitted. Values are counted in at most 8,192 log-scale buckets,
    starting at the minimum position, each about 0.5% wider than the previous one.
    """
    min_position = df.agg(F.min(position_col)).first()[0] or 0
    bucket_id = floor(
        log2(col(position_col).cast("double") - float(min_position) + 1) * 128
    )
    counts = array(*(count(filled(column(name))) for name in columns))
    buckets = (
        df.filter(isnotnull(position_col))
        .groupBy(bucket_id)
        .agg(F.max(position_col), counts)
    )
    cutoffs, running_counts = {}, Counter()
    for _, max_position, bucket_counts in sorted(buckets.collect()):
        running_counts.update(dict(zip(columns, bucket_counts)))
        cutoffs = {
            name: max_position for name in columns if running_counts[name] >= limit
        } | cutoffs
    return cutoffs


def get_first_values(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each raw string column's first non-missing values per group, numbered in ``value_no``.

    The first ``order_by`` column must be an integer column. Without groups, values past each
    column's approximate cutoff position are pruned first, so only a few values are sorted.
    """
    if not by:
        position = col(order_by[0])
        cutoffs = _find_position_cutoffs(df, columns, order_by[0], limit)
        df = df.withColumns(
            {
                name: when(position > cutoff, None).otherwise(column(name))
                for name, cutoff in cutoffs.items()
            }
        )
    melted = melt_non_missing(df, columns, [*by, *order_by])
    return top_n_per_group(melted, [*by, "column_name"], order_by, limit, "value_no")

"""Exact quantiles and moments for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory, and its
sketches are approximate. This module first counts each distinct value, which reduces prices and
ratings to a few thousand rows, then computes quantiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from ridemill.scratch import checkpoint

VALUES_PER_TASK = 5_000_000


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Add the count of preceding values (``before``) and the group's ``total`` and ``mean``."""
    window = Window.partitionBy(*by).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("n").over(group_window)
    return counts.withColumns(
        {
            "before": F.sum("n").over(running_window) - col("n"),
            "total": total,
            "mean": try_divide(F.sum("mass").over(group_window), total),
        }
    )


def _with_cumulative_counts_by_range(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add cumulative counts for high-cardinality data, summing each range partition separately."""
    partitioned = checkpoint(
        counts.repartitionByRange(*by, "value").withColumn(
            "slice", spark_partition_id()
        )
    )
    range_totals = partitioned.groupBy(*by, "slice").agg(
        F.sum("n").alias("n"), F.sum("mass").alias("mass")
    )
    # Struct comparison is null-safe, so the join retains groups with a null key.
    join_key = struct(*by, "slice").alias("place")
    offsets = _with_cumulative_counts(range_totals, by, "slice").select(
        join_key, "before", "total", "mean"
    )
    local_offset = F.sum("n").over(Window.partitionBy("place").orderBy("value")) - col(
        "n"
    )
    joined = partitioned.select("*", join_key).join(offsets, "place")
    return joined.withColumn("before", col("before") + local_offset)


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate between the two values around the 0-based position ``p * (n - 1)``."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("before") <= rank, col("value")))

    position = (col("total") - 1) * probability
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def summarize(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``n_values``, ``mean_value``, sample ``std_value`` and the named quantiles per group.

    ``df`` must have a numeric ``value`` column. Nulls are ignored, but an all-null group still
    produces a row. Probabilities 0 and 1 give the minimum and the maximum.
    """
    counts = checkpoint(df.groupBy(*by, "value").agg(count("value").alias("n")))
    weighted = counts.withColumn("mass", col("n") * col("value"))
    if counts.count() <= values_per_task:
        ranked = _with_cumulative_counts(weighted, by, "value")
    else:
        ranked = _with_cumulative_counts_by_range(weighted, by)

    n_values = F.sum("n")
    sum_of_squares = F.sum(col("n") * F.pow(col("value") - col("mean"), 2))
    variance_numerator = when(count("value") > 1, sum_of_squares).otherwise(0.0)
    return ranked.groupBy(*by).agg(
        n_values.alias("n_values"),
        F.max("mean").alias("mean_value"),
        when(n_values > 1, sqrt(variance_numerator / (n_values - 1))).alias(
            "std_value"
        ),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )

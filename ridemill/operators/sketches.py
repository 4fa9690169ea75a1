"""Approximate profiling aggregates that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

# Frequency estimates are accurate to about 4 / MAX_TRACKED_VALUES of the total value count.
MAX_TRACKED_VALUES = 10_000


def hash_value(value: Column) -> Column:
    """Return a 64-bit hash of a value for counting, preserving nulls."""
    return when(isnotnull(value), xxhash64(value))


def estimate_distinct_count(hashes: Column, precision_bits: int) -> Column:
    """Estimate the distinct count of ``hash_value`` results with a HyperLogLog aggregate.

    The standard error is ``2 ** (-precision_bits / 2)``, and the result is nearly exact at low
    cardinality. Values are hashed first because the sketch would skip empty strings.
    """
    return hll_sketch_estimate(hll_sketch_agg(hashes, precision_bits))


def estimate_quantiles(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return named quantile aggregates from one sketch, each within ``rank_error * n`` ranks."""
    estimates = percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return [get(estimates, index).alias(name) for index, name in enumerate(quantiles)]


def estimate_frequent_values(
    df: DataFrame, group_col: str, min_share: float
) -> DataFrame:
    """Return each group's values whose ``approx_count`` is at least ``min_share * n_values``."""
    top_k = math.ceil(1 / min_share)
    sketch = expr(f"approx_top_k(value, {top_k}, {MAX_TRACKED_VALUES})")
    return (
        df.groupBy(group_col)
        .agg(count("value").alias("n_values"), sketch.alias("top"))
        .select(group_col, "n_values", inline("top").alias("value", "approx_count"))
        .filter(col("approx_count") >= col("n_values") * min_share)
    )

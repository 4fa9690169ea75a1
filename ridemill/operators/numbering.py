"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from ridemill.scratch import checkpoint

# monotonically_increasing_id stores the row position in the low 33 bits, below the partition ID.
_POSITION_BITS = 33


def partition_offset(df: DataFrame, partition_id: Column, size: Column) -> Column:
    """Return, for each row, the sum of ``size`` over all rows with a lower ``partition_id``.

    One total per partition is collected to the driver, so ``df`` must be deterministic.
    """
    totals = dict(df.groupBy(partition_id).agg(F.sum(size)).collect())
    preceding_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = json.dumps(list(itertools.accumulate(preceding_totals, initial=0)))
    return get(from_json(lit(offsets), "array<bigint>"), partition_id)


def in_order(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by input partition ID to avoid skew from equal sort keys."""
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.orderBy(*order_by, "_origin").drop("_origin")


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive numbers from ``start`` as ``output_col``, ordered by ``order_by`` if given.

    Rows are sorted globally and numbered within each partition. Only the partition sizes are
    collected, to offset each partition's numbers by the row count of the preceding partitions.
    """
    if order_by:
        df = in_order(df, order_by)
    indexed = checkpoint(df.withColumn(output_col, monotonically_increasing_id()))

    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    position = col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed.withColumn(
        output_col, start + partition_offset(indexed, partition_id, lit(1)) + position
    )

"""Reproducible random train/test split with an exact test set size."""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

SEED = 42
TEST_FRACTION = Fraction(1, 5)

# Each pass extends the hash prefix by up to 12 bits, so it collects at most 4,096 counts.
_SHIFTS = (52, 40, 28, 16, 4, 0)


class TrainTestSplit(NamedTuple):
    """All ``rows`` with an ``is_test`` flag, plus the total and test row counts."""

    rows: DataFrame
    n_rows: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(~col("is_test"))


def split(
    df: DataFrame, key: str, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> TrainTestSplit:
    """Assign the ``ceil(test_fraction * n)`` rows with the lowest ``key`` hashes to the test set.

    ``key`` must be unique. The hash threshold is found by counting rows under progressively longer
    hash prefixes, so rows are neither sorted nor shuffled, and the result is independent of row
    order and partitioning.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    key_hash = xxhash64(lit(seed), key)

    def count_by_prefix(candidates_df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(
            candidates_df.groupBy(shiftright(key_hash, shift)).count().collect()
        )

    counts = count_by_prefix(df, _SHIFTS[0])
    n_rows = sum(count for _, count in counts)
    n_test = n_remaining = math.ceil(test_fraction * n_rows)
    if n_rows == 0:
        return TrainTestSplit(df.withColumn("is_test", lit(False)), 0, 0)

    for shift, next_shift in zip(_SHIFTS, (*_SHIFTS[1:], None)):
        for prefix, count in counts:
            if count >= n_remaining:
                break
            n_remaining -= count
        if count == n_remaining:
            max_test_hash = ((prefix + 1) << shift) - 1
            return TrainTestSplit(
                df.withColumn("is_test", key_hash <= max_test_hash), n_rows, n_test
            )
        if next_shift is not None:
            counts = count_by_prefix(
                df.filter(shiftright(key_hash, shift) == prefix), next_shift
            )
    raise ValueError(f"No exact split exists, because values of {key} repeat")

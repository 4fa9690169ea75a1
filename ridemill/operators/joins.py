"""Joins from a large table to a dimension when size and skew are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from ridemill.scratch import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 << 20
ROWS_PER_TASK = 2_000_000
MAX_HOT_KEYS = 10_000


def fits_broadcast(
    rows: DataFrame, limit_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether ``rows``, serialized as uncompressed JSON, fits within ``limit_bytes``."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left join with a shuffle, salting each hot key in ``rows`` across as many tasks as needed.

    Only the ``lookup_df`` rows for hot keys are replicated. Null keys are salted too. Salting only
    affects partitioning, so hot keys beyond ``MAX_HOT_KEYS`` are still joined correctly.
    """
    key_hash = xxhash64(*on)
    hot_keys = broadcast(
        checkpoint(
            rows.groupBy(key_hash.alias("_key"))
            .agg(ceil(count("*") / rows_per_task).alias("_salts"))
            .filter(col("_salts") > 1)
            .orderBy(desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
    )
    n_salts = coalesce("_salts", lit(1))
    # Input partitions are bounded in size, so salting by partition ID spreads even identical rows
    # evenly. Unlike a random salt, it is also deterministic across task retries.
    partition_id = spark_partition_id()

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return tagged.withColumn("_salt", salt).drop("_key", "_salts")

    replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1))).hint(
        "merge"
    )
    return (
        add_salt(rows, pmod(partition_id, n_salts))
        .join(replicated, [*on, "_salt"], "left")
        .drop("_salt")
    )


class LookupTable:
    """A table with one row per join key that can be reused across left joins.

    Its size is measured once. A small table is broadcast to avoid a shuffle; a larger one is
    joined with ``salted_join``.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        on: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self._table = lookup_df
        self._on = list(on)
        self._is_small = fits_broadcast(lookup_df, broadcast_bytes)

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Left join the lookup columns onto ``rows``, with nulls for unmatched keys."""
        if self._is_small:
            return rows.join(broadcast(self._table), self._on, "left")
        return salted_join(rows, self._table, self._on)


def lookup_join(rows: DataFrame, lookup_df: DataFrame, *on: str) -> DataFrame:
    """Left join ``lookup_df`` onto ``rows`` with a single-use ``LookupTable``."""
    return LookupTable(lookup_df, on)(rows)

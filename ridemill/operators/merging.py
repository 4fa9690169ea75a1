"""Upsert and insert-if-absent operations, implemented as joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def filter_new_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key does not exist in ``target``."""
    return batch.join(target.select(*key_cols), list(key_cols), "left_anti")


def upsert(target: DataFrame, batch: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted into it. Both must have one row per key.

    Batch values overwrite existing values, even when null. Columns missing from the batch keep
    their existing value, and are null in inserted rows.
    """
    preserved_cols = [name for name in target.columns if name not in batch.columns]
    upserted = (
        batch.join(target.select(*key_cols, *preserved_cols), list(key_cols), "left")
        if preserved_cols
        else batch
    )
    return target.join(
        batch.select(*key_cols), list(key_cols), "left_anti"
    ).unionByName(upserted)


def upsert_newer(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Like ``upsert``, but keep target rows that have a higher version. Nulls sort lowest."""
    update_cols = [name for name in batch.columns if name not in key_cols]
    joined = target.join(
        batch.select(*key_cols, struct(*update_cols).alias("_sent")),
        list(key_cols),
        "full",
    )
    incoming = col("_sent")
    should_update = incoming.isNotNull() & (
        struct(*(incoming[name] for name in version_cols)) >= struct(*version_cols)
    )
    merged = {
        name: when(should_update, incoming[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined.withColumns(merged).drop("_sent")

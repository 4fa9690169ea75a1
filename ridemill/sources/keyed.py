"""Store tables with one row per key, and strategies for merging a batch into them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, least, lit
from pyspark.sql.types import StructType

from ridemill.operators.merging import filter_new_rows, upsert, upsert_newer
from ridemill.operators.ranking import get_latest_per_key
from ridemill.scratch import checkpoint
from ridemill.sources.store import Transaction


def bucket_by_month(column_name: str) -> str:
    """Return a monthly bucket expression, for tables whose batches span a short time range."""
    return f"year({column_name}) * 12 + month({column_name})"


def bucket_by_days(column_name: str, days: int = 1) -> str:
    """Like ``bucket_by_month``, but with one bucket per ``days`` days, for large tables."""
    return f"floor(unix_date(date({column_name})) / {days})"


class KeyedTable(NamedTuple):
    """A table with a unique key. ``bucket_by`` must be functionally dependent on the key.

    Every merge creates the table if it does not exist.
    """

    name: str
    key: Sequence[str]
    bucket_by: str | None = None

    @property
    def has_key(self) -> Column:
        """A condition that is true when all key columns are non-null."""
        return least(lit(True), *map(isnotnull, self.key))

    @property
    def rejects(self) -> str:
        """The name of the quarantine table for this table's rejected rows."""
        return f"{self.name}_rejected"

    @property
    def ledger(self) -> str:
        """The name of the table that tracks which input rows have been processed."""
        return f"{self.name}_consumed"

    def set_aside(self, transaction: Transaction, rejected_df: DataFrame) -> None:
        """Append rejected rows, unmodified, to the quarantine table."""
        transaction.append(self.rejects, rejected_df)

    def ensure(self, transaction: Transaction, schema: StructType) -> None:
        """Create an empty table, or add any missing columns to the existing one."""
        if transaction.has(self.name):
            transaction.widen(self.name, schema)
        else:
            transaction.create(self.name, schema, self.bucket_by)

    def merge(
        self,
        transaction: Transaction,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the buckets affected by the batch with ``merge_fn(existing_df, batch_df)``."""
        batch_df, affected_folders = self._prepare(transaction, batch_df)
        merged_df = merge_fn(transaction.read(self.name, affected_folders), batch_df)
        transaction.append(self.name, merged_df, instead_of=affected_folders)

    def upsert(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Insert new keys and update the batch's columns for existing ones. Keys must be unique."""
        self.merge(
            transaction,
            batch_df,
            lambda target, source: upsert(target, source, self.key),
        )

    def keep_latest(
        self, transaction: Transaction, batch_df: DataFrame, version_cols: Sequence[str]
    ) -> None:
        """Upsert the latest record per key by ``version_cols``, regardless of batch order."""
        self.merge(
            transaction,
            get_latest_per_key(batch_df, self.key, version_cols),
            lambda target, source: upsert_newer(target, source, self.key, version_cols),
        )

    def insert_new(self, transaction: Transaction, batch_df: DataFrame) -> None:
        """Append rows with new keys without rewriting existing data. Keys must be unique."""
        batch_df, affected_folders = self._prepare(transaction, batch_df)
        # Semi-join first so that Spark can avoid shuffling the table when the batch is small.
        matched_df = transaction.read(self.name, affected_folders).join(
            batch_df, list(self.key), "left_semi"
        )
        transaction.append(self.name, filter_new_rows(matched_df, batch_df, self.key))

    def _prepare(
        self, transaction: Transaction, batch_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        self.ensure(transaction, batch_df.schema)
        if transaction.folders(self.name):
            batch_df = checkpoint(batch_df)
        return batch_df, transaction.folders(self.name, like=batch_df)

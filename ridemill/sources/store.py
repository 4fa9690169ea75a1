"""Parquet output tables with atomic commits.

Plain Parquet has neither transactions nor ``MERGE``, and overwriting a folder loses the table
if the job fails midway. So every write goes to a new folder, and a small versioned JSON manifest
then lists the folders that make up each table. Readers see only folders in the latest manifest.
"""

from __future__ import annotations

import bisect
import itertools
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ridemill.errors import ConcurrentWriteError
from ridemill.functions.names import column
from ridemill.scratch import new_scratch_folder
from ridemill.session import CODEGEN_SETTINGS, using_defaults, run_concurrently
from ridemill.sources.folder import Folder

MAX_BUCKETS = 1024
FOLDERS_PER_MERGE = 16
_SMALL_BUCKET_COUNT = 8
_BUCKET_COLUMN = "store_bucket"
_TIER_PATTERN = re.compile(r"-tier(\d+)")


def _write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    with using_defaults(df.sparkSession, CODEGEN_SETTINGS):
        # Skip _SUCCESS markers, as the manifest already records which folders are complete.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(path, partitionBy=partition_by)


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Binary search for the latest version to avoid a listing. Versions are contiguous from 1."""

    def is_unused(version: int) -> bool:
        return not folder.exists(_commit_path(version))

    upper_bound = next(filter(is_unused, (1 << power for power in itertools.count())))
    return (
        bisect.bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
        )
        - 1
    )


def _tier(folder: str) -> int | None:
    """Return a folder's compaction tier, or None if it is external and so not auto-compacted."""
    if ":" in folder:
        return None
    return int(match[1]) if (match := _TIER_PATTERN.search(folder)) else 0


class Snapshot:
    """A store's tables as of one commit, with that commit's small ``properties`` metadata."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self._folder = folder
        self.version = _find_latest_version(folder)
        manifest = (
            json.loads(folder.read_text(_commit_path(self.version)))
            if self.version
            else {}
        )
        self.properties: dict[str, Any] = manifest.get("properties", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def folders(self, name: str, like: DataFrame | None = None) -> list[str]:
        """List the table's Parquet folders, pruned to the buckets of the rows in ``like`` if given.

        Paths are relative to the store so that it can be moved. Only external ones are full URIs.
        """
        buckets = self._table(name)["bucket_by_folder"]
        if like is None or all(bucket is None for bucket in buckets.values()):
            return list(buckets)
        affected = {
            None,
            *(row[0] for row in like.select(self._bucket(name)).distinct().collect()),
        }
        return [folder for folder, bucket in buckets.items() if bucket in affected]

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or a subset of its folders. Later commits do not affect the result."""
        folders = self.folders(name) if folders is None else folders
        if not folders:
            return self.spark.range(0).select().to(self._schema(name)).limit(0)
        paths = [
            folder if ":" in folder else f"{self._folder.uri}/{folder}"
            for folder in folders
        ]
        return self.spark.read.schema(self._schema(name)).parquet(*paths)

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise LookupError(f"There is no table {name} in {self._folder.uri}")
        return self._tables[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def _bucket(self, name: str) -> Column:
        return expr(
            f"pmod(coalesce({self._table(name)['bucket_by']}, 0), {MAX_BUCKETS})"
        )


class Transaction(Snapshot):
    """A multi-table transaction. It reads its own writes, which others see only after commit.

    Threads may share a transaction as long as they modify different tables.
    """

    def create(
        self, name: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with this name.

        ``bucket_by`` is an integer SQL expression, such as the month of the key. Rows are
        partitioned by it, so that a later batch reads or rewrites only the buckets it affects.
        """
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "bucket_by": bucket_by,
            "bucket_by_folder": {},
        }

    def drop(self, name: str) -> None:
        """Drop a table from the manifest, if it exists."""
        self._tables.pop(name, None)

    def adopt(
        self, name: str, path: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Register external Parquet data as a table, without copying or modifying it."""
        self.create(name, schema, bucket_by)
        self._table(name)["bucket_by_folder"][Folder(self.spark, path).uri] = None

    def widen(self, name: str, schema: StructType) -> None:
        """Add any columns of ``schema`` missing from the table. They are null for existing rows."""
        current_schema = self._schema(name)
        new_fields = [
            field
            for field in schema.toNullable()
            if field.name not in current_schema.names
        ]
        self._table(name)["schema"] = StructType(
            [*current_schema, *new_fields]
        ).jsonValue()

    def hide_columns(self, name: str, *columns: str) -> None:
        """Drop columns from a table's schema without rewriting its files."""
        remaining_fields = [
            field for field in self._schema(name) if field.name not in columns
        ]
        self._table(name)["schema"] = StructType(remaining_fields).jsonValue()

    def replace(
        self, name: str, df: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table, including its schema, and return the written data."""
        self.create(name, df.schema, bucket_by)
        self.append(name, df)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """``replace`` several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """``append`` to several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.append, *table) for table in tables.items())
        )

    def append_apart(
        self,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the unbucketed table named by ``table_name``, in a single pass.

        ``columns_by_table`` lists each table's columns. Other columns should be null in its rows.
        """
        for name, columns in columns_by_table.items():
            self._expect(name, df.select(*map(column, columns)))
        part = self._new_part(next(iter(columns_by_table)))
        _write_parquet(
            df.withColumn(_BUCKET_COLUMN, table_name),
            f"{self._folder.uri}/{part}",
            _BUCKET_COLUMN,
        )
        for subfolder in self._folder.names(f"{part}/{_BUCKET_COLUMN}=*"):
            self._table(subfolder.partition("=")[2])["bucket_by_folder"][
                f"{part}/{subfolder}"
            ] = None

    def append(
        self, name: str, df: DataFrame, instead_of: Sequence[str] = (), tier: int = 0
    ) -> None:
        """Append to a table, creating it if needed, and unregister the ``instead_of`` folders."""
        self._expect(name, df)
        table = self._table(name)
        schema = self._schema(name)
        part = self._new_part(name, tier)
        path = f"{self._folder.uri}/{part}"
        buckets = table["bucket_by_folder"]
        if table["bucket_by"] is None:
            _write_parquet(df.to(schema), path)
            buckets[part] = None
        else:
            bucketed_df = df.to(schema).withColumn(_BUCKET_COLUMN, self._bucket(name))
            replaced_buckets = {buckets[folder] for folder in instead_of}
            if None in replaced_buckets or len(replaced_buckets) > _SMALL_BUCKET_COUNT:
                # Without repartitioning, every task could write a small file to every bucket.
                bucketed_df = bucketed_df.repartitionByRange(
                    _BUCKET_COLUMN, F.hash(*map(column, schema.names))
                )
            _write_parquet(bucketed_df, path, _BUCKET_COLUMN)
            for subfolder in self._folder.names(f"{part}/{_BUCKET_COLUMN}=*"):
                buckets[f"{part}/{subfolder}"] = int(subfolder.partition("=")[2])
        for folder in instead_of:
            del buckets[folder]

    def compact(self, name: str) -> None:
        """Rewrite the entire table into well-sized files."""
        self.append(
            name, self.read(name).hint("rebalance"), instead_of=self.folders(name)
        )

    def commit(self) -> None:
        """Compact accumulated folders, then publish all changes atomically with a single rename."""
        for name in self._tables:
            self._merge_crowded_folders(name)
        version = self.version + 1
        manifest = {
            "version": version,
            "properties": self.properties,
            "tables": self._tables,
        }
        if not self._folder.publish_text(_commit_path(version), json.dumps(manifest)):
            raise ConcurrentWriteError(
                f"{self._folder.uri} changed during the transaction"
            )

    def _expect(self, name: str, df: DataFrame) -> None:
        if not self.has(name):
            self.create(name, df.schema)
        if sorted(df.columns) != sorted(expected_cols := self._schema(name).names):
            raise ValueError(
                f"{name} has the columns {expected_cols}, not {df.columns}"
            )

    def _new_part(self, name: str, tier: int = 0) -> str:
        return f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex}-tier{tier}"

    def _merge_crowded_folders(self, name: str) -> None:
        """Compact a bucket's same-tier folders into one of the next tier at ``FOLDERS_PER_MERGE``.

        Tiered compaction keeps both the folder count and write amplification logarithmic in
        the number of appends.
        """
        for tier in itertools.count():
            folders_by_bucket = defaultdict(list)
            for folder, bucket in self._table(name)["bucket_by_folder"].items():
                if _tier(folder) == tier:
                    folders_by_bucket[bucket].append(folder)
            to_compact = [
                path
                for paths in folders_by_bucket.values()
                if len(paths) >= FOLDERS_PER_MERGE
                for path in paths
            ]
            if not to_compact:
                return
            self.append(
                name,
                self.read(name, to_compact).hint("rebalance"),
                to_compact,
                tier + 1,
            )


class Store:
    """A folder of output tables, written by one job at a time.

    ``location`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, location or new_scratch_folder(spark, "store"))
        self.location = self._folder.uri

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self.spark, self._folder)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own transaction, and return the written data."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes in the block atomically, or none of them if it raises.

        A job that records its progress in the transaction's ``properties`` can determine after
        a restart exactly which batches were committed.
        """
        transaction = Transaction(self.spark, self._folder)
        yield transaction
        transaction.commit()

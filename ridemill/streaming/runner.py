"""Write streams to a store with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridemill.scratch import checkpoint, new_scratch_folder
from ridemill.session import overriding, using_defaults
from ridemill.sources.files import list_files
from ridemill.sources.store import Store, Transaction
from ridemill.sources.tables import SCHEMAS

# Split a backlog into several batches to limit the work lost if the job is interrupted.
MAX_BATCH_BYTES = 64 << 30
MAX_BATCH_FILES = 100_000

# By default Spark skips files over a week older than the newest, as copied backfills often are.
_MAX_FILE_AGE = "36500d"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Use few partitions: hourly state is small, and every state partition writes files on each batch.
_STATE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


class WatchedFiles(NamedTuple):
    """The files under a folder whose names end in ``suffix``, as matched by ``list_files``."""

    spark: SparkSession
    folder: str
    suffix: str
    batch_files: int


def watch_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land under a folder, using an input table's schema."""
    limits = {"maxFileAge": _MAX_FILE_AGE, "maxBytesPerTrigger": batch_bytes}
    reader = spark.readStream.options(recursiveFileLookup=True, **limits)
    return reader.schema(SCHEMAS[table_name]).parquet(folder)


def watch_files(
    spark: SparkSession, folder: str, suffix: str, batch_files: int = MAX_BATCH_FILES
) -> WatchedFiles:
    """Create a ``FileJob`` source. Files must land atomically: upload ``a.csv.part`` and rename."""
    return WatchedFiles(spark, folder, suffix, batch_files)


def _trigger_options(interval: str | None) -> dict:
    return {"processingTime": interval} if interval else {"availableNow": True}


class FileJob(NamedTuple):
    """A job that applies each batch of new files, given as ``list_files`` rows, to a store.

    Spark's file source skips names that start with a dot or an underscore. So each trigger lists
    the folder as a batch job would, and the processed paths are committed with the batch's changes.
    """

    name: str
    files: WatchedFiles
    apply_batch: Callable[[Transaction, DataFrame], None]

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Poll for new files at an ``interval`` such as ``"1 minute"``, or once if omitted."""
        ticks_df = store.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return (
            ticks_df.writeStream.option(
                "checkpointLocation", new_scratch_folder(store.spark, "ticks")
            )
            .foreachBatch(lambda *_: self._catch_up(store))
            .trigger(**_trigger_options(interval))
            .start()
        )

    def run(self, store: Store, interval: str | None = None) -> None:
        """``start`` and block. Without ``interval``, process the available files and return."""
        self.start(store, interval).awaitTermination()

    def _catch_up(self, store: Store) -> None:
        spark, folder, suffix, batch_files = self.files
        files_df = list_files(spark, folder, suffix, recursive=True)
        ledger_table = f"{self.name}_consumed"
        snapshot = store.snapshot()
        if snapshot.has(ledger_table):
            files_df = checkpoint(
                files_df.join(snapshot.read(ledger_table), "file_path", "left_anti")
            )
        # Run the initial batch even if it is empty, so that the tables are created.
        n_batches = max(
            math.ceil(files_df.count() / batch_files),
            int(not snapshot.has(ledger_table)),
        )
        for batch_id in range(n_batches):
            batch_df = files_df.filter(
                f"pmod(hash(file_path), {n_batches}) = {batch_id}"
            )
            with store.transaction() as transaction:
                self.apply_batch(transaction, batch_df)
                transaction.append(ledger_table, batch_df.select("file_path"))


class StreamJob(NamedTuple):
    """A job that applies each micro-batch of a stream to a store.

    A batch's changes and its ID are committed atomically, so a batch that Spark replays after a
    restart is detected and skipped. With ``counts_hours``, the stream is a running hourly count
    in update mode, and each batch contains the hours that changed.
    """

    name: str
    rows: DataFrame
    apply_batch: Callable[[Transaction, DataFrame], None]
    counts_hours: bool = False

    def start(self, store: Store, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` like ``"1 minute"``, or ``availableNow``."""
        last_batch_key = f"stream.{self.name}.last_batch"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.snapshot().properties.get(last_batch_key, -1):
                # A replayed batch must still be evaluated for the streaming state to advance.
                batch_df.write.format("noop").mode("append").save()
                return
            with store.transaction() as transaction:
                self.apply_batch(transaction, batch_df)
                transaction.properties[last_batch_key] = batch_id

        with overriding(
            store.spark, _STATE_PARTITION_SETTINGS if self.counts_hours else {}
        ):
            return (
                self.rows.writeStream.outputMode(
                    "update" if self.counts_hours else "append"
                )
                .option("checkpointLocation", f"{store.location}/_streams/{self.name}")
                .foreachBatch(commit_batch)
                .trigger(**_trigger_options(interval))
                .start()
            )

    def run(self, store: Store, interval: str | None = None) -> None:
        """``start`` and block. Without ``interval``, process the available input and return."""
        # Cap listing parallelism, as by default Spark launches one task per file in a batch.
        parallelism = store.spark.sparkContext.defaultParallelism
        with using_defaults(
            store.spark, {_LISTING_PARALLELISM_SETTING: str(parallelism)}
        ):
            self.start(store, interval).awaitTermination()

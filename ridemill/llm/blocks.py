"""Hash-partition a corpus into blocks of a few megabytes, which tasks process as arrays.

The texts are shuffled once. An operator can then make several passes over each block, each time
with the messages addressed to it, and Spark reuses that shuffle for all passes in a query. A block
is determined only by the ids it contains, so failed tasks can safely be retried.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from ridemill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    pack_uint64_windows,
    from_binary,
    mix64,
    concat_ranges,
    to_binary,
)
from ridemill.llm.columns import select_texts_with_id

BLOCK_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_PARTITION_BYTES = 128 << 20
_ROW_BYTES = 32


class WordSpans(NamedTuple):
    """Start and stop positions of the words in a block, with per-document word offsets."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each word in ``data``, reading it in eight-byte chunks."""
        n_chunks = (self.stops - self.starts + 7) >> 3
        positions = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        bytes_left = (np.repeat(self.stops, n_chunks) - positions).view(np.uint64)
        chunks = pack_uint64_windows(data)[positions] >> (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        return np.add.reduceat(
            mix64(chunks + bytes_left * GOLDEN_GAMMA), sizes_to_offsets(n_chunks)[:-1]
        )


class Block(NamedTuple):
    """The ids and UTF-8 bytes of one block's documents, sorted by id and then by text."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        """Build a block from its rows, which may be in any order."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].to_numpy(),
            *from_binary(rows["text"]),
        )

    def words(self) -> WordSpans:
        """Split the text into word spans on ASCII whitespace and document boundaries."""
        is_word_byte = np.pad(
            (self.data != 32) & ((self.data < 9) | (self.data > 13)), 1
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return WordSpans(
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, self.bounds),
        )

    def cut_out(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Remove sorted, disjoint spans from ``data``.

        Returns the removed spans and the remaining text of each document.
        """
        span_offsets = np.searchsorted(starts, self.bounds)
        doc_starts = np.repeat(self.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        remaining_text = to_binary(
            self.data[keep_mask],
            self.bounds - sizes_to_offsets(stops - starts)[span_offsets],
        )
        return pa.ListArray.from_arrays(span_offsets, spans), remaining_text


def measure_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the in-memory size of the documents in bytes."""
    return docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0


def partitions_for(
    spark: SparkSession, size_bytes: int, min_partition_bytes: int = BLOCK_BYTES
) -> int:
    """Return the shuffle partition count, adjusted to avoid very large or very small partitions."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = max(configured, math.ceil(size_bytes / _PARTITION_BYTES))
    return max(min(target_partitions, math.ceil(size_bytes / min_partition_bytes)), 1)


class BlockedCorpus:
    """Documents with a non-null id, hash-partitioned by id into blocks of about ``block_bytes``.

    This spreads duplicates, sources and consecutive ids across all blocks. Rows with the same id
    always share a block, so ids should be unique or nearly unique to avoid skew.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts_df = select_texts_with_id(docs)
        size_bytes = measure_corpus_bytes(texts_df)
        self.count = max(math.ceil(size_bytes / block_bytes), 1)
        self.block_bytes = block_bytes
        self._partitions = partitions_for(docs.sparkSession, size_bytes, block_bytes)
        block = pmod(xxhash64("doc_id"), lit(self.count)).cast("int")
        self._rows = texts_df.select(
            block.alias("block"), "doc_id", col("text").cast("binary")
        )

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        """Repartition and group ``df`` by ``key``, using the same partition count as the blocks."""
        return df.repartition(self._partitions, key).groupBy(key)

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        blocks = self.grouped(self._rows, "block")
        return blocks.applyInArrow(lambda rows: func(Block.of(rows)), schema)

    def visit_with(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``visit``, but also pass ``func`` the block's messages, cogrouped on ``block``."""
        cogrouped = self.grouped(self._rows, "block").cogroup(
            self.grouped(messages_df, "block")
        )
        return cogrouped.applyInArrow(
            lambda rows, messages: func(Block.of(rows), messages), schema
        )

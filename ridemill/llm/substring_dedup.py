"""Word-level substring deduplication using prefix doubling.

A long window can only be a duplicate if all its subwindows are. The first pass looks up the corpus
frequency of every window a quarter of the target length. Each later pass doubles the length and
checks only windows whose subwindows repeat, until it reaches the target or no candidates remain.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridemill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    first_of,
    merge_spans,
    mix64,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from ridemill.llm.blocks import BLOCK_BYTES, SPANS_TYPE, Block, BlockedCorpus
from ridemill.llm.census import (
    REQUEST_SCHEMA,
    HashLookup,
    RoutingPlan,
    unpack_responses,
    find_first_occurrences,
    compute_frequency_classes,
    unpack_memo,
)

WINDOW_WORDS = 20

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text binary"
)


def doubling_lengths(window_size: int) -> list[int]:
    """Return the window length per level, e.g. 5, 10 and 20, capped at ``window_size``."""
    lengths = [math.ceil(window_size / 4)]
    while lengths[-1] < window_size:
        lengths.append(min(2 * lengths[-1], window_size))
    return lengths


class _Windows:
    """Sliding windows over one block at every level, each identified by its first word's index."""

    def __init__(self, block: Block, lengths: list[int], routes: RoutingPlan):
        self._block = block
        self._lengths = lengths
        self._routes = routes
        self._last_level = len(lengths) - 1
        self._words = block.words()
        self._document = parent_indices(self._words.bounds)
        self._shortest = window_hashes(self._words.hashes(block.data), lengths[0])

    def start(self) -> pa.Table:
        """Build requests for all level-0 windows, skipping documents below the target length."""
        word_counts = np.diff(self._words.bounds)
        n_windows = np.where(
            word_counts >= self._lengths[-1], word_counts - self._lengths[0] + 1, 0
        )
        return self._ask(0, concat_ranges(self._words.bounds[:-1], n_windows))

    def extend(self, level: int, responses: pa.Table) -> pa.Table:
        """Build requests for the windows at ``level`` whose subwindows are all duplicated."""
        window_starts, lookup = self._recall(level - 1, responses)
        duplicate_starts = window_starts[unpack_responses(responses)[lookup.rank] > 0]
        step = self._lengths[level] - self._lengths[level - 1]
        left = duplicate_starts[:-step]
        right = duplicate_starts[step:]
        is_candidate = (right - left == step) & (
            self._document[left] == self._document[right]
        )
        return self._ask(level, left[is_candidate])

    def finish(self, responses: pa.Table) -> pa.Table:
        """Remove duplicate full-length windows, keeping the first occurrence of each."""
        words = self._words
        window_starts, lookup = self._recall(self._last_level, responses)
        is_first = (unpack_responses(responses)[lookup.rank] > 0) & first_of(
            lookup.rank, window_starts
        )
        duplicate_starts = window_starts[~is_first]
        starts, stops = merge_spans(
            duplicate_starts, duplicate_starts + self._lengths[-1], words.bounds
        )
        n_removed = np.diff(
            sizes_to_offsets(stops - starts)[np.searchsorted(starts, words.bounds)]
        )
        spans, text = self._block.cut_out(words.starts[starts], words.stops[stops - 1])
        columns = [self._block.doc_ids, np.diff(words.bounds), n_removed, spans, text]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "spans", "text"])

    def _names(
        self, level: int, window_starts: np.ndarray, weight: np.uint64 = GOLDEN_GAMMA
    ) -> np.ndarray:
        """Hash each window. Above level 0, combine the hashes of its left and right subwindows."""
        if level == 0:
            return self._shortest[window_starts]
        step = self._lengths[level] - self._lengths[level - 1]
        left = self._names(level - 1, window_starts)
        right = self._names(level - 1, window_starts + step)
        return mix64(left * weight + right)

    def _inquiry(self, level: int, window_starts: np.ndarray) -> HashLookup:
        return HashLookup(
            self._block.number, self._names(level, window_starts), self._routes
        )

    def _ask(self, level: int, window_starts: np.ndarray) -> pa.Table:
        is_requested = np.zeros(len(self._document), bool)
        is_requested[window_starts] = True
        request_bitmap = np.packbits(is_requested).tobytes()
        if level < self._last_level:
            return self._inquiry(level, window_starts).how_often(memo=request_bitmap)
        secondary_hashes = self._names(level, window_starts, weight=GOLDEN_GAMMA >> 2)
        doc_ids = self._block.doc_ids[self._document[window_starts]]
        return self._inquiry(level, window_starts).who_is_first(
            secondary_hashes, doc_ids, request_bitmap
        )

    def _recall(self, level: int, responses: pa.Table) -> tuple[np.ndarray, HashLookup]:
        window_starts = np.flatnonzero(np.unpackbits(unpack_memo(responses)))
        return window_starts, self._inquiry(level, window_starts)


def remove_repeated_windows(
    docs: DataFrame, window_size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs earlier.

    Occurrences are ordered by document ID, then by position. Words are delimited by ASCII
    whitespace. Duplicates are detected in the original input, not in the text left after removal.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed UTF-8 byte ``spans`` and the
    deduplicated ``text`` for each document. Whitespace outside the spans is preserved, and texts
    shorter than a window are unchanged. Rows that share an ID are separate documents, ordered by
    text. Rows with a null ID cannot be ordered and are dropped, as are all other columns.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    corpus = BlockedCorpus(docs, block_bytes)
    lengths = doubling_lengths(window_size)
    make_windows = partial(_Windows, lengths=lengths, routes=RoutingPlan.of(corpus))

    def extend_windows(level: int, block: Block, responses: pa.Table) -> pa.Table:
        return make_windows(block).extend(level, responses)

    requests_df = corpus.visit(
        lambda block: make_windows(block).start(), REQUEST_SCHEMA
    )
    for level in range(1, len(lengths)):
        responses_df = compute_frequency_classes(corpus, requests_df)
        requests_df = corpus.visit_with(
            responses_df, partial(extend_windows, level), REQUEST_SCHEMA
        )
    responses_df = find_first_occurrences(corpus, requests_df)
    deduped_df = corpus.visit_with(
        responses_df,
        lambda block, responses: make_windows(block).finish(responses),
        _RESULT_SCHEMA,
    )
    return deduped_df.withColumn("text", col("text").cast("string"))

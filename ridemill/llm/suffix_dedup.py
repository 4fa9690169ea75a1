"""Exact substring deduplication using a suffix array built by bucket-pointer refinement.

Shuffling every suffix of a corpus is infeasible, so suffixes are partitioned by minimizer. A
suffix's *window* is its first ``length`` bytes, and its *anchor* is the minimum hash of the
window's long n-grams. Equal windows have equal anchors, so the suffix array splits into one
independent partition per anchor, and an anchor that occurs once has no duplicates. Adjacent
suffixes usually share an anchor and are shuffled together as one *segment* of text.

Each task sorts the suffixes of its segments following Schürmann and Stoye: first into buckets
by their leading q bytes, then by the bucket pointers of suffixes at later offsets. Suffixes that
end up in the same bucket have the same window. Hashes are used only for partitioning; duplicates
are confirmed by comparing bytes.
"""

from __future__ import annotations

import itertools
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ridemill.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    pack_uint64_windows,
    first_of,
    from_binary,
    merge_spans,
    mix64,
    concat_ranges,
    run_offsets,
    to_binary,
    window_hashes,
)
from ridemill.llm.blocks import BLOCK_BYTES, SPANS_TYPE, Block, BlockedCorpus
from ridemill.llm.census import (
    REQUEST_SCHEMA,
    HashLookup,
    RoutingPlan,
    unpack_responses,
    compute_frequency_classes,
    build_message_headers,
)

MATCH_BYTES = 100
HOT_ANCHOR_THRESHOLD = 1 << 15

_QGRAM_BYTES = 8
# Small enough for the working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 16

_ORIGIN_DTYPE = np.dtype(
    [
        ("bucket", "<i4"),
        ("block", "<i4"),
        ("anchor", "<u4"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("doc_id", "<i8"),
    ]
)
# A row holds either segments or the spans of a block that are already known to be duplicates.
_MESSAGE_SCHEMA = "bucket int, block int, origins binary, content binary, spans binary"
_DUPLICATE_SPANS_SCHEMA = "block int, spans binary"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two suffixes of at least that length share a pointer iff their first ``depth`` bytes match.
    """
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine(
        suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray, prefix_len: int
    ) -> None:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(slots * is_start)
        tied = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        if prefix_len < depth and len(tied):
            # The updated pointers already distinguish ``prefix_len`` bytes at any later offset.
            suffixes = suffixes[tied]
            offset = min(prefix_len, depth - prefix_len)
            keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
            refine(suffixes, slots[tied], keys, prefix_len + offset)

    q = min(_QGRAM_BYTES, depth)
    positions = np.arange(len(data))
    refine(positions, positions, pack_uint64_windows(data) >> np.uint64(64 - 8 * q), q)
    return pointers[: len(data)]


class _Segments(NamedTuple):
    """Ordered byte spans of a block, each covering complete windows that share an anchor."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(field[selector] for field in self))

    def split_copies(self, text: bytes) -> tuple[_Segments, _Segments]:
        """Split the segments by content into first occurrences and duplicates."""
        seen: dict[bytes, int] = {}
        spans = zip(self.starts.tolist(), self.stops.tolist())
        first_starts = np.array(
            [seen.setdefault(text[start:stop], start) for start, stop in spans]
        )
        return self.take(first_starts == self.starts), self.take(
            first_starts != self.starts
        )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where a new n-gram becomes the anchor, and those anchors."""
    words = pack_uint64_windows(data) >> np.uint64(64 - 8 * min(length, 8))
    n_words = max(length // 20, 1)
    min_hashes = gram_hashes = window_hashes(mix64(words), n_words, stride=8)
    covered = 1
    grams_per_window = max(length - 8 * n_words, 0) + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    min_hashes = min_hashes[: len(data) - length + 1]
    # An identical n-gram can replace the one leaving the window. Splitting there too keeps equal
    # windows in separate segments, so a duplicate window always produces a duplicate anchor.
    is_start = run_start_mask(min_hashes)
    is_start[1:] |= min_hashes[:-1] == gram_hashes[: len(min_hashes) - 1]
    return np.flatnonzero(is_start), mix64(min_hashes[is_start])


def _split_into_segments(block: Block, length: int) -> _Segments:
    """Group all windows that do not cross a document boundary into segments."""
    splits = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for pos in range(0, len(block.data) - length + 1, _CHUNK_BYTES):
        changes = _find_anchor_changes(
            block.data[pos : pos + _CHUNK_BYTES + length - 1], length
        )
        splits.append(changes[0] + pos)
        anchors.append(changes[1])
    splits = np.concatenate(splits)
    bounds = np.sort(np.concatenate([splits, block.bounds]))
    bounds = bounds[run_start_mask(bounds)]
    starts = bounds[:-1]
    document_ends = block.bounds[np.searchsorted(block.bounds, starts, side="right")]
    stops = np.minimum(bounds[1:] + length - 1, document_ends)
    starts, stops = starts[stops - starts >= length], stops[stops - starts >= length]
    split_idx = np.searchsorted(splits, starts, side="right") - 1
    return _Segments(starts, stops, np.concatenate(anchors)[split_idx])


def _explode_windows(segments: _Segments, text: bytes, length: int) -> _Segments:
    """Return one segment per window, using the hash of the full window as its anchor."""
    starts = concat_ranges(
        segments.starts, segments.stops - segments.starts - length + 1
    )
    anchors = [
        xxhash.xxh3_64_intdigest(text[start : start + length])
        for start in starts.tolist()
    ]
    return _Segments(starts, starts + length, np.array(anchors, np.uint64))


def _count_anchors(length: int, census: RoutingPlan, block: Block) -> pa.Table:
    segments, _ = _split_into_segments(block, length).split_copies(block.data.tobytes())
    return HashLookup(block.number, segments.anchors, census).how_often()


def _pack_segments(
    sender: int,
    origins: np.ndarray,
    content: np.ndarray,
    dup_spans: pa.Table,
    per_relay: int = 1,
) -> pa.Table:
    """Build shuffle messages from segments sorted by bucket, passing ``dup_spans`` through."""
    rows, bounds = build_message_headers(sender, origins["bucket"] // per_relay)
    rows = rows.append_column("origins", to_binary(origins, bounds))
    rows = rows.append_column(
        "content", to_binary(content, sizes_to_offsets(origins["size"])[bounds])
    )
    span_rows = dup_spans.append_column(
        "bucket", pa.array(dup_spans["block"].to_numpy() // per_relay)
    )
    return pa.concat_tables([rows, span_rows], promote_options="default")


def _unpack_segments(messages: pa.Table) -> tuple[np.ndarray, pa.Array, pa.Table]:
    """Unpack shuffle messages into segment origins, segment bytes and known duplicate spans."""
    segment_rows = messages.select(["origins", "content"]).drop_null()
    origins, _ = from_binary(segment_rows["origins"], _ORIGIN_DTYPE)
    segments = to_binary(
        from_binary(segment_rows["content"])[0], sizes_to_offsets(origins["size"])
    )
    return origins, segments, messages.select(["block", "spans"]).drop_null()


def _group_spans_by_block(
    blocks: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    """Group spans into one row per block."""
    order = np.argsort(blocks)
    runs = run_offsets(blocks[order])
    spans = to_binary(
        np.column_stack([starts, stops])[order].astype(np.int32).ravel(), 2 * runs
    )
    return pa.table(
        {"block": blocks[order[runs[:-1]]].astype(np.int32), "spans": spans}
    )


def _route_segments(
    length: int,
    census: RoutingPlan,
    routes: RoutingPlan,
    crowded_pieces: int,
    block: Block,
    messages: pa.Table,
) -> pa.Table:
    """Route each distinct segment with a repeated anchor to that anchor's bucket.

    Duplicates within the block do not depend on the sort result, so only their spans are sent.
    """
    text = block.data.tobytes()
    segments, duplicates = _split_into_segments(block, length).split_copies(text)
    frequency = unpack_responses(messages)[
        HashLookup(block.number, segments.anchors, census).rank
    ]
    is_hot = frequency > math.log2(crowded_pieces)
    windows, dup_windows = _explode_windows(
        segments.take(is_hot), text, length
    ).split_copies(text)
    routed = _Segments(
        *map(np.concatenate, zip(segments.take((frequency > 0) & ~is_hot), windows))
    )
    routed = routed.take(np.argsort(routed.anchors))

    origins = np.empty(len(routed.starts), _ORIGIN_DTYPE)
    origins["bucket"], origins["block"] = routes.buckets(routed.anchors), block.number
    origins["anchor"], origins["start"] = routed.anchors, routed.starts
    origins["size"] = routed.stops - routed.starts
    origins["doc_id"] = block.doc_ids[
        np.searchsorted(block.bounds, routed.starts, side="right") - 1
    ]
    spans = zip(routed.starts.tolist(), routed.stops.tolist())
    content = np.frombuffer(
        b"".join([text[start:stop] for start, stop in spans]), np.uint8
    )
    duplicates = _Segments(*map(np.concatenate, zip(duplicates, dup_windows)))
    starts, stops = merge_spans(duplicates.starts, duplicates.stops, block.bounds)
    dup_spans = _group_spans_by_block(np.full(len(starts), block.number), starts, stops)
    return _pack_segments(block.number, origins, content, dup_spans, routes.per_relay)


def _deduplicate_segments(
    origins: np.ndarray, segments: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of first occurrences and of duplicates, sorted by anchor and corpus order."""
    order = np.lexsort([origins["start"], origins["doc_id"], origins["anchor"]])
    content_ids = segments.dictionary_encode().indices.to_numpy()
    is_first = first_of(content_ids[order], np.arange(len(order)))
    return order[is_first], order[~is_first]


def _combine_segments(relay: pa.Table) -> pa.Table:
    """Deduplicate a relay's segments, forwarding each duplicate as a full-length span."""
    origins, segments, known_spans = _unpack_segments(relay)
    distinct, duplicates = _deduplicate_segments(origins, segments)
    routed = distinct[np.argsort(origins["bucket"][distinct])]
    dups = origins[duplicates]
    new_spans = _group_spans_by_block(
        dups["block"], dups["start"], dups["start"] + dups["size"]
    )
    content = from_binary(segments.take(routed))[0]
    dup_spans = pa.concat_tables([known_spans, new_spans])
    return _pack_segments(
        relay["relay"][0].as_py(), origins[routed], content, dup_spans
    )


def _find_duplicate_windows(
    segments: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and relative start and stop of each run of duplicate windows."""
    data, bounds = from_binary(segments)
    windows = concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)
    duplicates = windows[~first_of(bucket_pointers(data, length)[windows], windows)]
    segment_idx = np.searchsorted(bounds, duplicates, side="right") - 1
    runs = run_offsets(duplicates - np.arange(len(duplicates)), segment_idx)
    offsets = duplicates - bounds[segment_idx]
    return segment_idx[runs[:-1]], offsets[runs[:-1]], offsets[runs[1:] - 1] + length


def _find_duplicate_spans(length: int, bucket: pa.Table) -> pa.Table:
    """Find the duplicate spans in a bucket's segments and group them by source block."""
    origins, segments, known_spans = _unpack_segments(bucket)
    distinct, duplicates = _deduplicate_segments(origins, segments)
    matches = [(duplicates, np.zeros_like(duplicates), origins["size"][duplicates])]

    anchor_bounds = run_offsets(origins["anchor"][distinct])
    chunk_ids = (
        sizes_to_offsets(origins["size"][distinct])[anchor_bounds[:-1]] // _CHUNK_BYTES
    )
    for low, high in itertools.pairwise(anchor_bounds[run_offsets(chunk_ids)]):
        segment_idx, starts, stops = _find_duplicate_windows(
            segments.take(distinct[low:high]), length
        )
        matches.append((distinct[low + segment_idx], starts, stops))

    segment_idx, starts, stops = map(np.concatenate, zip(*matches))
    blocks = origins["block"][segment_idx]
    offsets = origins["start"][segment_idx]
    return pa.concat_tables(
        [known_spans, _group_spans_by_block(blocks, offsets + starts, offsets + stops)]
    )


def _remove_spans(block: Block, messages: pa.Table) -> pa.Table:
    starts, stops = from_binary(messages["spans"], np.int32)[0].reshape(-1, 2).T
    spans, retained_bytes = block.cut_out(*merge_spans(starts, stops, block.bounds))
    columns = [block.doc_ids, np.diff(block.bounds), spans, retained_bytes]
    return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    block_bytes: int = BLOCK_BYTES,
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Matches may overlap but never cross
    documents, and are evaluated against the original input. To mitigate skew, an anchor with more
    than ``crowded_pieces`` segments, such as a short line shared by many documents, is partitioned
    by window instead. This redistributes the work without changing the result.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the
    ``kept`` bytes, which may be invalid UTF-8 if a span splits a character. Texts shorter than
    ``length`` are unchanged. Rows with the same id are separate documents, ordered by text. Rows
    with a null id cannot be ordered and are dropped, as are extra columns.
    """
    if length < 1:
        raise ValueError("A match needs at least one byte")
    blocks = BlockedCorpus(docs, block_bytes)
    count_plan = RoutingPlan.of(blocks)
    routes = RoutingPlan.of(blocks, blocks_per_bucket=1)
    requests = blocks.visit(partial(_count_anchors, length, count_plan), REQUEST_SCHEMA)
    route_block = partial(_route_segments, length, count_plan, routes, crowded_pieces)
    segments = blocks.visit_with(
        compute_frequency_classes(blocks, requests), route_block, _MESSAGE_SCHEMA
    )
    if routes.per_relay > 1:
        relays = routes.relays(blocks, segments)
        segments = relays.applyInArrow(
            lambda relay: _combine_segments(relay), _MESSAGE_SCHEMA
        )
    buckets = blocks.grouped(segments, "bucket")
    dup_spans = buckets.applyInArrow(
        lambda bucket: _find_duplicate_spans(length, bucket), _DUPLICATE_SPANS_SCHEMA
    )
    return blocks.visit_with(dup_spans, _remove_spans, _RESULT_SCHEMA)

"""Corpus-wide lookups of the frequency and first occurrence of each block's hashes.

A corpus has about as many window hashes as words, so shuffling one row per hash would move several
times more data than the text itself. Instead, a block sends each distinct hash once, packed into
one request row per hash range (a *bucket*), and receives one response byte per hash in the same
order. Positions are never shuffled.

With a very large number of buckets, those rows would be nearly empty, and a hot key that appears in
every block would be sent to its bucket by all of them. In that case requests go through *relays*,
combiners that each pre-aggregate the requests from a subset of blocks to a subset of buckets. This
limits each task's fan-in and fan-out to a small multiple of the square root of the block count: a
few thousand at 100 TB. The results are the same with or without relays.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from ridemill.llm.arrays import (
    first_of,
    from_binary,
    parent_indices,
    run_offsets,
    to_binary,
)
from ridemill.llm.blocks import BlockedCorpus

REQUEST_SCHEMA = (
    "bucket int, block int, keys binary, payload binary, memo binary, turns binary"
)

_RESPONSE_SCHEMA = "bucket int, block int, memo binary, answers binary"
_BLOCKS_PER_BUCKET = 2
# Below this much text per request row, per-row overhead costs more than a second shuffle would.
_MIN_TEXT_BYTES_PER_ROW = 128


class RoutingPlan(NamedTuple):
    """The number of buckets and the number of buckets per relay (1 if there are no relays)."""

    n_buckets: int
    per_relay: int

    @classmethod
    def of(
        cls, corpus: BlockedCorpus, blocks_per_bucket: int = _BLOCKS_PER_BUCKET
    ) -> RoutingPlan:
        """Build a plan giving each bucket and relay about ``blocks_per_bucket`` blocks of data."""
        n_buckets = math.ceil(corpus.count / blocks_per_bucket)
        is_direct = n_buckets * _MIN_TEXT_BYTES_PER_ROW <= corpus.block_bytes
        return cls(n_buckets, 1 if is_direct else math.isqrt(n_buckets))

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes evenly by their upper 32 bits, preserving sort order."""
        return (hashes >> 32) * np.uint64(self.n_buckets) >> 32

    def relays(self, corpus: BlockedCorpus, rows: DataFrame) -> GroupedData:
        """Assign a ``relay`` to rows addressed to ``bucket // per_relay`` and group by it."""
        relay = col("bucket") * self.per_relay + col("block") % self.per_relay
        return corpus.grouped(rows.withColumn("relay", relay), "relay")


def build_message_headers(
    block: int, buckets: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return one header row per bucket and its entry offsets. Entries must be sorted by bucket."""
    offsets = run_offsets(buckets)
    bucket_ids = buckets[offsets[:-1]].astype(np.int32)
    return (
        pa.table({"bucket": bucket_ids, "block": np.full_like(bucket_ids, block)}),
        offsets,
    )


def _pack_requests(
    sender: int,
    buckets: np.ndarray,
    keys: np.ndarray,
    payload: np.ndarray,
    memo: bytes | None = None,
    per_relay: int = 1,
) -> pa.Table:
    """Pack entries sorted by bucket. ``turns`` holds each entry's bucket index within its relay."""
    if per_relay > 1:
        headers, offsets = build_message_headers(sender, buckets // per_relay)
        local_buckets = to_binary((buckets % per_relay).astype(np.uint16), offsets)
    else:
        headers, offsets = build_message_headers(sender, buckets)
        local_buckets = pa.nulls(len(headers), pa.binary())
    memos = [None if row_index else memo for row_index in range(len(headers))]
    return (
        headers.append_column("keys", to_binary(keys, offsets))
        .append_column("payload", to_binary(payload, offsets))
        .append_column("memo", pa.array(memos, pa.binary()))
        .append_column("turns", local_buckets)
    )


class HashLookup:
    """A block's sorted ``distinct`` hashes, and each input hash's index (``rank``) among them.

    The lookup is deterministic, so a later pass can rebuild it to decode the responses.
    """

    def __init__(self, block: int, hashes: np.ndarray, routes: RoutingPlan):
        self.distinct, self.rank = np.unique(hashes, return_inverse=True)
        self._block, self._routes = block, routes

    def how_often(
        self, counts: np.ndarray | None = None, memo: bytes | None = None
    ) -> pa.Table:
        """Build requests for ``compute_frequency_classes``. Input hashes count once by default."""
        counts = np.bincount(self.rank) if counts is None else counts
        counts = np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16)
        return self._ask(self.distinct.astype(np.uint32), counts, memo)

    def who_is_first(
        self, check_hashes: np.ndarray, doc_ids: np.ndarray, memo: bytes
    ) -> pa.Table:
        """Build requests for ``find_first_occurrences``. Input hashes must be in corpus order.

        For each input hash, ``check_hashes`` holds a second, independent hash and ``doc_ids`` holds
        its document id.
        """
        first_indices = np.full(len(self.distinct), len(self.rank))
        np.minimum.at(first_indices, self.rank, np.arange(len(self.rank)))
        return self._ask(check_hashes[first_indices], doc_ids[first_indices], memo)

    def _ask(
        self, keys: np.ndarray, payload: np.ndarray, memo: bytes | None
    ) -> pa.Table:
        buckets = self._routes.buckets(self.distinct)
        return _pack_requests(
            self._block, buckets, keys, payload, memo, self._routes.per_relay
        )


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Return a block's results, one per distinct hash in its ``HashLookup``."""
    return from_binary(responses.sort_by("bucket")["answers"])[0]


def unpack_memo(responses: pa.Table) -> np.ndarray:
    """Return the memo bytes a block attached to its requests; empty if it sent no requests."""
    return from_binary(responses["memo"].drop_null())[0]


class _LookupSpec(NamedTuple):
    """The data types and aggregation functions for one kind of lookup.

    ``decide`` and ``heirs`` both take each entry's key group and payload. ``decide`` computes a
    bucket's results, and ``heirs`` returns a mask of the entries to which a relay forwards its
    result. ``merge`` combines two payloads.
    """

    key_type: type
    payload_type: type
    merge: np.ufunc
    decide: Callable[[np.ndarray, np.ndarray], np.ndarray]
    heirs: Callable[[np.ndarray, np.ndarray], np.ndarray]


def _pack_responses(
    requests: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    headers = requests.select(["bucket", "block", "memo"])
    return headers.append_column(
        "answers", to_binary(results.astype(np.uint8), offsets)
    )


class _RelayCombiner:
    """Pre-aggregates the requests at one relay. The result is independent of row order."""

    def __init__(self, rows: pa.Table, spec: _LookupSpec):
        self._rows, self._poll = rows, spec
        self._keys, self._bounds = from_binary(rows["keys"], spec.key_type)
        self._payload = from_binary(rows["payload"], spec.payload_type)[0].astype(
            np.int64
        )
        self._turns = from_binary(rows["turns"], np.uint16)[0]
        self._order = np.lexsort([self._keys, self._turns])
        self._runs = run_offsets(self._turns[self._order], self._keys[self._order])

    def ask(self, per_relay: int) -> pa.Table:
        """Build requests with one entry per distinct key, using the relay as the sender."""
        starts = self._runs[:-1]
        first_indices = self._order[starts]
        buckets = self._rows["bucket"][0].as_py() * per_relay + self._turns[
            first_indices
        ].astype(int)
        merged = self._poll.merge.reduceat(self._payload[self._order], starts)
        return _pack_requests(
            self._rows["relay"][0].as_py(), buckets, self._keys[first_indices], merged
        )

    def pass_on(self, responses: pa.Table) -> pa.Table:
        """Fan out the relay's responses to the requesting blocks."""
        groups = np.empty_like(self._order)
        groups[self._order] = parent_indices(self._runs)
        results = unpack_responses(responses)[groups] * self._poll.heirs(
            groups, self._payload
        )
        return _pack_responses(self._rows, results, self._bounds)


def _resolve_in_buckets(
    corpus: BlockedCorpus, requests_df: DataFrame, spec: _LookupSpec
) -> DataFrame:
    def resolve_bucket(requests: pa.Table) -> pa.Table:
        keys, offsets = from_binary(requests["keys"], spec.key_type)
        payload, _ = from_binary(requests["payload"], spec.payload_type)
        groups = np.unique(keys, return_inverse=True)[1]
        return _pack_responses(requests, spec.decide(groups, payload), offsets)

    return corpus.grouped(requests_df, "bucket").applyInArrow(
        resolve_bucket, _RESPONSE_SCHEMA
    )


def _resolve_requests(
    corpus: BlockedCorpus, requests_df: DataFrame, spec: _LookupSpec
) -> DataFrame:
    routes = RoutingPlan.of(corpus)
    if routes.per_relay == 1:
        return _resolve_in_buckets(corpus, requests_df, spec)
    relays = routes.relays(corpus, requests_df)
    merged_df = relays.applyInArrow(
        lambda rows: _RelayCombiner(rows, spec).ask(routes.per_relay), REQUEST_SCHEMA
    )
    responses_df = _resolve_in_buckets(
        corpus, merged_df, spec._replace(payload_type=np.int64)
    )
    cogrouped = relays.cogroup(corpus.grouped(responses_df, "block"))
    return cogrouped.applyInArrow(
        lambda rows, responses: _RelayCombiner(rows, spec).pass_on(responses),
        _RESPONSE_SCHEMA,
    )


def compute_frequency_classes(
    corpus: BlockedCorpus, requests_df: DataFrame
) -> DataFrame:
    """Return ``ceil(log2(count))`` per hash, where 0 guarantees it occurs only once in the corpus.

    Only 32 bits are compared within a bucket. Rare collisions can overestimate a count but never
    underestimate it, and equal hashes always get the same result.
    """

    def compute_log2_counts(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2(np.bincount(groups, counts))).astype(np.uint8)[groups]

    def select_all(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.ones(len(groups), bool)

    return _resolve_requests(
        corpus,
        requests_df,
        _LookupSpec(np.uint32, np.uint16, np.add, compute_log2_counts, select_all),
    )


def find_first_occurrences(corpus: BlockedCorpus, requests_df: DataFrame) -> DataFrame:
    """For each hash, return 1 to the block with the lowest document id and 0 to all others.

    64 bits are compared within a bucket of about a million entries, so the collision probability is
    under 1 in 10 ** 13 per entry regardless of corpus size.
    """
    return _resolve_requests(
        corpus,
        requests_df,
        _LookupSpec(np.uint64, np.int64, np.minimum, first_of, first_of),
    )

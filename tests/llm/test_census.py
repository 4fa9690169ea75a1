"""Tests for corpus-wide hash lookups, with and without relays, and the operators that use them."""

import math
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from ridemill.llm.arrays import parent_indices
from ridemill.llm.blocks import BLOCK_BYTES, BlockedCorpus
from ridemill.llm.census import (
    REQUEST_SCHEMA,
    HashLookup,
    RoutingPlan,
    unpack_responses,
    find_first_occurrences,
    compute_frequency_classes,
)
from ridemill.llm.jaccard_join import jaccard_join
from ridemill.llm.substring_dedup import remove_repeated_windows
from ridemill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import test_jaccard_join, test_suffix_dedup
from tests.llm.corpora import assert_rows, documents, make_corpus_with_duplicates

SMALL_BLOCK_SIZE = 1000


def skewed_one_word_texts():
    """Return single-word documents, a third of which share the same hot key."""
    return [
        (doc_id, f"word{doc_id % 1400}" if doc_id % 3 else "hot")
        for doc_id in range(2000)
    ]


@pytest.mark.parametrize(
    "block_bytes, is_relayed", [(20_000, False), (SMALL_BLOCK_SIZE, True)]
)
def test_frequency_classes_and_first_occurrences_match_reference(
    spark, block_bytes, is_relayed
):
    rows = skewed_one_word_texts()
    blocks = BlockedCorpus(documents(spark, rows), block_bytes)
    routing_plan = RoutingPlan.of(blocks)
    assert (routing_plan.per_relay > 1) == is_relayed

    def build_lookup(block):
        return HashLookup(block.number, block.words().hashes(block.data), routing_plan)

    def request_first_occurrences(block):
        doc_ids = block.doc_ids[parent_indices(block.words().bounds)]
        return build_lookup(block).who_is_first(
            block.words().hashes(block.data), doc_ids, b""
        )

    def read_responses(block, messages):
        rank = build_lookup(block).rank
        is_first = np.isin(np.arange(len(rank)), np.unique(rank, return_index=True)[1])
        columns = [
            block.doc_ids,
            unpack_responses(messages)[rank].astype(int),
            is_first,
        ]
        return pa.table(columns, ["doc_id", "answer", "first_in_block"])

    schema = "doc_id bigint, answer bigint, first_in_block boolean"
    requests = blocks.visit(
        lambda block: build_lookup(block).how_often(), REQUEST_SCHEMA
    )
    classes = blocks.visit_with(
        compute_frequency_classes(blocks, requests), read_responses, schema
    )
    counts = Counter(word for _, word in rows)
    expected = [(doc_id, math.ceil(math.log2(counts[word]))) for doc_id, word in rows]
    assert_rows(classes.select("doc_id", "answer"), expected)

    responses = find_first_occurrences(
        blocks, blocks.visit(request_first_occurrences, REQUEST_SCHEMA)
    )
    first_docs = blocks.visit_with(responses, read_responses, schema).filter(
        "answer = 1 AND first_in_block"
    )
    assert_rows(
        first_docs.select("doc_id"),
        {word: (doc_id,) for doc_id, word in rows[::-1]}.values(),
    )


def test_task_fan_in_is_bounded_at_100_terabytes():
    blocks = SimpleNamespace(count=10**14 // BLOCK_BYTES, block_bytes=BLOCK_BYTES)
    routing_plan = RoutingPlan.of(blocks)
    assert max(routing_plan.per_relay, blocks.count / routing_plan.per_relay) < 10_000


@pytest.mark.parametrize("crowded_pieces", [2, 1000])
def test_suffix_dedup_with_relays_matches_reference(
    spark, losing_shuffles, crowded_pieces
):
    rows = make_corpus_with_duplicates(5)
    result = remove_repeated_bytes(
        documents(spark, rows), 100, SMALL_BLOCK_SIZE, crowded_pieces
    )
    expected = [
        (doc_id, deduped)
        for doc_id, _, _, deduped in test_suffix_dedup.reference_suffix_dedup(rows, 100)
    ]
    assert_rows(result.select("doc_id", "kept"), expected)


def test_substring_dedup_with_relays_matches_direct_routing(spark):
    docs = documents(spark, make_corpus_with_duplicates(6))
    expected = [
        tuple(row.values())
        for row in remove_repeated_windows(docs).toArrow().to_pylist()
    ]
    assert_rows(remove_repeated_windows(docs, block_bytes=SMALL_BLOCK_SIZE), expected)


def test_jaccard_join_with_relays_matches_reference(spark):
    rows = make_corpus_with_duplicates(7)
    clusters = jaccard_join(documents(spark, rows), block_bytes=SMALL_BLOCK_SIZE).groups
    assert_rows(clusters, test_jaccard_join.reference_jaccard_clusters(rows))

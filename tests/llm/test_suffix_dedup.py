"""Tests for byte-level substring deduplication against a sliding-window reference."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridemill.llm.suffix_dedup import bucket_pointers, remove_repeated_bytes
from tests.llm.corpora import (
    assert_rows,
    documents,
    sort_corpus,
    make_corpus_with_duplicates,
)


def reference_suffix_dedup(rows, length):
    seen = set()
    for doc_id, text in sort_corpus(rows):
        data = text.encode()
        drop_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                drop_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(np.diff([0, *drop_mask, 0])).tolist()
        spans = [
            {"start": start, "stop": stop}
            for start, stop in itertools.batched(boundaries, 2)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, is_dropped in zip(data, drop_mask) if not is_dropped
        )


@given(st.text("ab\0", min_size=1, max_size=200).map(str.encode), st.integers(1, 60))
def test_bucket_pointers_order_suffixes_lexicographically(data, depth):
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    ranked = sorted(
        (pointers[i], data[i : i + depth]) for i in range(len(data) - depth + 1)
    )
    for (pointer, window), (next_pointer, next_window) in itertools.pairwise(ranked):
        assert window <= next_window and (pointer == next_pointer) == (
            window == next_window
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"length": 100},
        {"length": 100, "block_bytes": 20_000},
        {"length": 100, "block_bytes": 20_000, "crowded_pieces": 2},
        {"length": 23, "block_bytes": 50_000},
        {"length": 5, "block_bytes": 50_000},
    ],
)
def test_suffix_dedup_matches_reference(spark, settings):
    rows = make_corpus_with_duplicates(1)
    result = remove_repeated_bytes(documents(spark, rows), **settings)
    assert_rows(result, reference_suffix_dedup(rows, settings["length"]))


def test_match_requires_full_window_within_one_document(spark):
    text = random.Random(1).randbytes(60).hex()
    rows = [(1, text), (2, f"[{text[:99]}]"), (3, f"<{text[:100]}>")]
    rows += [(4, text[:60]), (5, text[60:])]
    result = remove_repeated_bytes(documents(spark, rows)).filter("size(spans) > 0")
    assert_rows(result, [(3, 102, [{"start": 1, "stop": 101}], b"<>")])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "x" * 200)]])
def test_suffix_dedup_handles_empty_input_and_nulls(spark, rows):
    assert_rows(
        remove_repeated_bytes(documents(spark, rows)), reference_suffix_dedup(rows, 100)
    )

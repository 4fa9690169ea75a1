"""Tests for line deduplication against a dictionary-based reference."""

import random
from collections import defaultdict

import pytest

from ridemill.llm.line_dedup import dedup_lines, drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows,
    documents,
    assign_random_ids,
    generate_text,
)


def reference_line_dedup(rows, min_documents, min_key_length):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= min_key_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            len(doc_ids_by_line[normalize(line)]) >= min_documents for line in lines
        ]
        deduped = "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        yield doc_id, len(lines), [
            i for i, is_dropped in enumerate(drop_mask) if is_dropped
        ], deduped


def make_boilerplate_corpus(seed):
    rng = random.Random(seed)
    boilerplate = [
        "Home",
        " HOME\r",
        "\x0bhome\t",
        "home\xa0",
        "É",
        "é",
        "",
        "  ",
        "x",
        "Sign in",
    ]
    boilerplate += [f"rare {i}" for i in range(25)]

    def make_page(n_lines):
        return "\n".join(
            rng.choice([rng.choice(boilerplate), generate_text(rng, 4)])
            for _ in range(n_lines)
        )

    rows = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            make_page(30_000),
            *(make_page(rng.randint(1, 15)) for _ in range(80)),
        ],
    )
    return [
        *rows,
        *rows[-3:],
        (rows[-1][0], make_page(9)),
        (None, make_page(9)),
        (None, "Home\nown"),
    ]


@pytest.mark.parametrize("min_documents, min_key_length", [(10, 1), (2, 0), (12, 5)])
def test_line_dedup_matches_reference(spark, min_documents, min_key_length):
    rows = make_boilerplate_corpus(1)
    result = dedup_lines(documents(spark, rows), min_documents, min_key_length)
    assert_rows(result, reference_line_dedup(rows, min_documents, min_key_length))


def test_drops_lines_by_document_frequency_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a\na\na\nb"), (1, "a"), (2, "B\nc\n"), (3, " b"), (4, None)]
    )
    cleaned = drop_common_lines(docs, min_documents=3)
    assert cleaned.columns == docs.columns
    expected = [(1, "a\na\na"), (1, "a"), (2, "c\n"), (3, ""), (4, None)]
    assert_rows(
        cleaned.filter("dropped = 'dropped'").select("doc_id", "text"), expected
    )


def test_line_dedup_handles_empty_input(spark):
    assert_rows(dedup_lines(documents(spark, [])), [])

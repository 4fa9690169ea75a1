"""Tests for the jobs and pipeline on sample tables: results, query plans and executor loss."""

import hashlib
import re
import zlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ridemill.llm import queries, queries_sql
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    collect_records,
    run_sql,
    read_table_records,
)
from tests.llm import test_jaccard_join, test_line_dedup, test_suffix_dedup
from tests.llm.corpora import assert_rows, documents, make_corpus_with_duplicates
from tests.llm.test_tokens import pack_token_ids

SAMPLE_SECRET_PATTERN = re.compile(r'(?<=token = ")[0-9a-f]{40}(?=")', re.IGNORECASE)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def rows(small_dir):
    return [
        (row["doc_id"], row["text"])
        for row in read_table_records(small_dir, "documents")
    ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.document_quality, queries_sql.DOCUMENT_QUALITY),
        (queries.common_lines, queries_sql.COMMON_LINES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_despite_shuffle_loss(
    spark, sample_dir, losing_shuffles, job, statement
):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


def test_repeated_bytes(spark, small_dir, rows, losing_shuffles):
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduped), len(spans), sha256(deduped))
        for doc_id, n_bytes, spans, deduped in test_suffix_dedup.reference_suffix_dedup(
            rows, 100
        )
    ]
    assert_rows(queries.repeated_bytes(spark, small_dir), expected)


def test_stored_tokens(spark, small_dir, rows, losing_shuffles):
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = pack_token_ids(queries.WORD_TOKENIZER, text, 1)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows(queries.stored_tokens(spark, small_dir), expected)


def test_bpe_round_trip(spark, small_dir, rows):
    encoded = [
        (doc_id, pack_token_ids(queries.BYTE_TOKENIZER, text), text)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids), sha256(text.encode()))
        for doc_id, ids, text in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, small_dir), expected)


def test_packed_pieces(spark, small_dir, rows):
    ids = {
        doc_id: pack_token_ids(queries.WORD_TOKENIZER, text, 2) for doc_id, text in rows
    }
    chunks = collect_records(queries.packed_pieces(spark, small_dir))
    assert 4 * sum(chunk["length"] for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        expected_ids = ids[chunk["doc_id"]][4 * chunk["start"] :][: 4 * chunk["length"]]
        assert chunk["ids_crc32"] == zlib.crc32(expected_ids)


def test_leaked_secrets_match_known_sample_secrets(spark, sample_dir):
    findings = collect_records(queries.leaked_secrets(spark, sample_dir))
    spans = {
        (row["doc_id"], span["start"], span["stop"])
        for row in findings
        for span in row["secrets"]
    }
    assert spans == {
        (row["doc_id"], *match.span())
        for row in read_table_records(sample_dir, "documents")
        for match in SAMPLE_SECRET_PATTERN.finditer(row["text"])
    }
    assert sum(row["n_candidates"] for row in findings) > len(spans) > 0


@pytest.mark.parametrize("job", [queries.document_quality, queries.common_lines])
def test_quality_and_line_dedup_use_no_python_udfs(spark, small_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize("job", [queries.repeated_bytes, queries.repeated_passages])
def test_all_passes_reuse_one_corpus_shuffle(spark, small_dir, job):
    result = job(spark, small_dir)
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_pipeline_matches_chained_reference_stages(spark, small_dir, rows):
    quality_rows = run_sql(small_dir, queries_sql.DOCUMENT_QUALITY).to_pylist()
    valid_ids = {row["doc_id"] for row in quality_rows if row["kept"]}
    deduped_rows = test_line_dedup.reference_line_dedup(
        [row for row in rows if row[0] in valid_ids], 10, 1
    )
    texts = {doc_id: text for doc_id, *_, text in deduped_rows}
    canonical_ids = {
        component_id
        for *_, component_id in test_jaccard_join.reference_jaccard_clusters(
            list(texts.items())
        )
    }
    assert len(canonical_ids) < len(valid_ids) < len(rows)

    packed = dict.fromkeys(canonical_ids, b"")
    chunks = collect_records(corpus_pipeline.run(spark, small_dir))
    for chunk in sorted(chunks, key=lambda row: row["start"]):
        packed[chunk["doc_id"]] += chunk["ids"]
    redacted = {
        doc_id: SAMPLE_SECRET_PATTERN.sub("[REDACTED]", texts[doc_id])
        for doc_id in canonical_ids
    }
    assert packed == {
        doc_id: pack_token_ids(queries.WORD_TOKENIZER, redacted[doc_id], 2)
        for doc_id in canonical_ids
    }


@pytest.mark.parametrize(
    "rows", [make_corpus_with_duplicates(9), []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_for_edge_case_documents(spark, tmp_path, name, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    result.write.parquet(str(tmp_path / "stage"))
    assert result.dtypes == docs.dtypes
    written = pq.read_table(tmp_path / "stage").to_pylist()
    assert bool(written) == bool(rows)
    assert all(
        row["n_chars"] == len(row["text"]) for row in written if row["text"] is not None
    )

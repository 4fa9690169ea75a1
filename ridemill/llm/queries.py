"""Jobs that run each operator on a data directory with its production settings.

A data directory contains ``documents.parquet`` and ``embeddings.parquet``. The jobs return counts
and checksums instead of text and token IDs, so runs are cheap to compare. Call the operators
directly to get the text, spans and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    octet_length,
    sha2,
    size,
)

from ridemill.llm import quality, secret_scan, trie_bpe
from ridemill.llm.columns import split_words
from ridemill.llm.jaccard_join import jaccard_join
from ridemill.llm.line_dedup import dedup_lines
from ridemill.llm.packing import pack_documents
from ridemill.llm.secret_examples import generate_synthetic_findings
from ridemill.llm.substring_dedup import remove_repeated_windows
from ridemill.llm.suffix_dedup import remove_repeated_bytes
from ridemill.llm.threshold_search import top_k
from ridemill.llm.token_files import write_token_files
from ridemill.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from ridemill.scratch import new_scratch_folder
from ridemill.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 1
PACKING_END_ID = 2
QUERY_EVERY = 50
NEIGHBOURS = 5
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return removal statistics for each document."""
    deduped_df = remove_repeated_bytes(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return their spans and a checksum of the redacted text."""
    docs = read_documents(spark, data_dir)
    scanned_df = secret_scan.scan(
        docs, secret_scan.fit_scanner(generate_synthetic_findings(docs))
    )
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("bigint").alias("n_secrets"),
        "secrets",
        sha2("text", 256).alias("redacted_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write compressed token files, then read them back and summarize each document."""
    token_files = write_token_files(
        read_documents(spark, data_dir),
        output or new_scratch_folder(spark, "token-files"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        FILE_END_ID,
    )
    return token_files.read().select(
        "doc_id",
        "start",
        expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return token counts and checksums."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded_df = trie_bpe.encode(read_documents(spark, data_dir), tokenizer_path)
    return trie_bpe.decode(encoded_df, tokenizer_path).select(
        "doc_id",
        expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results. ``base_failed`` flags short or repetitive text."""
    assessed_df = quality.assess_quality(
        read_documents(spark, data_dir), report=REPORTED_MEASURES
    )
    base_failed = quality.RULES["too_short"](assessed_df) | quality.RULES[
        "repeated_words"
    ](assessed_df)
    return assessed_df.select(
        "doc_id",
        *REPORTED_MEASURES,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return per-document removal statistics."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("bigint").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join(read_documents(spark, data_dir)).groups


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding."""
    embeddings_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_k(
        embeddings_df.filter(col("vec_id") % QUERY_EVERY == 0),
        embeddings_df,
        NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return removal statistics for each document."""
    deduped_df = remove_repeated_windows(read_documents(spark, data_dir))
    normalized_text = concat_ws(" ", split_words(col("text")))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each chunk."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )

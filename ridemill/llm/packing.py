"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass tokenizes and records each document's offset within its partition. A cumulative sum
of the partition totals converts this to a global offset, which the second pass uses to split each
document into pieces. Neither text nor token ids are shuffled, and only the last sequence can be
partially filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from ridemill.llm.columns import select_texts
from ridemill.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    encode_documents,
    library_encoder,
    make_worker_loader,
)
from ridemill.operators.numbering import partition_offset
from ridemill.scratch import materialize

SEQUENCE_TOKENS = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece, with its packed ``ids``.

    ``doc_id``, ``start`` and ``length`` locate the piece within the document's ``doc_tokens``
    tokens; ``sequence_id`` and ``offset`` locate it in the output. Documents are concatenated in
    input order and each ends with ``eos_id``, the only token for a null or empty text. Rows with a
    null or duplicate id are packed normally. Other input columns are dropped.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for at least one token")
    load_encoder = make_worker_loader(
        docs.sparkSession, tokenizer_path, library_encoder
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_documents(batches, load_encoder(), eos_id)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    tokens = (
        select_texts(docs)
        .mapInArrow(tokenize, schema)
        .withColumn("part", spark_partition_id())
    )
    tokens = materialize(tokens, "tokens")
    partition_start = partition_offset(tokens, col("part"), col("n_tokens"))
    with_offsets = tokens.withColumn("first", partition_start + col("start"))

    sequence_ids_sql = f"sequence(first div {sequence_length}, (first + n_tokens - 1) div {sequence_length})"
    doc_start = col("first")
    sequence_start = col("sequence_id") * sequence_length
    start = greatest(sequence_start - doc_start, lit(0))
    length = (
        least(sequence_start + sequence_length - doc_start, col("n_tokens")) - start
    )
    ids = substring(
        "ids",
        start.cast("int") * TOKEN_ID_DTYPE.itemsize + 1,
        length.cast("int") * TOKEN_ID_DTYPE.itemsize,
    )
    return with_offsets.withColumn(
        "sequence_id", explode(expr(sequence_ids_sql))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (doc_start + start - sequence_start).alias("offset"),
        ids.alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assemble pieces into one row per ``sequence_id``, right-padding ``ids`` with ``pad_id``.

    ``boundaries`` lists each piece's ``offset``, ``length`` and ``doc_id``, for attention masks.
    """
    piece = struct("offset", "length", "doc_id", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    ids = aggregate("all", lit(b""), lambda acc, x: concat(acc, x["ids"]))
    padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    return grouped.select(
        "sequence_id",
        rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        transform("all", lambda x: x.dropFields("ids")).alias("boundaries"),
    )

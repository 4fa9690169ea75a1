"""Remove boilerplate lines that occur in many documents, using only built-in Spark functions.

Counting shuffles only line hashes and positions. The texts are shuffled once, to join them with
the positions of the lines to drop.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from ridemill.llm.columns import WHITE_SPACE, let, select_texts
from ridemill.operators.joins import salted_join
from ridemill.scratch import materialize

MIN_DOCUMENTS = 10
MIN_KEY_LENGTH = 1


def _split_lines(text: Column) -> Column:
    return split(text, "\n", -1)


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return the ``doc_id``, ``position`` and ``hash`` of each line eligible for removal.

    ``version`` is a hash of the full text that distinguishes rows with the same id.
    """
    texts = select_texts(docs).withColumn("version", xxhash64("text"))
    lines = texts.select(
        "*", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    digest = substring(unhex(sha2(key, 256)), 1, 16)
    eligible_lines = lines.filter(length(stripped) >= min_key_length)
    return eligible_lines.select("doc_id", "version", "position", digest.alias("hash"))


def _with_deduplicated_text(
    docs: DataFrame, min_documents: int, min_key_length: int
) -> DataFrame:
    """Return each row as a ``doc`` struct with ``n_lines``, ``dropped`` and the new ``text``."""
    lines = materialize(_hash_lines(docs, min_key_length), "lines")
    doc_frequencies = lines.select("hash", "doc_id").distinct().groupBy("hash").count()
    common_hashes = doc_frequencies.filter(col("count") >= min_documents)
    dropped_positions = (
        salted_join(lines, common_hashes, ["hash"])
        .filter(col("count").isNotNull())
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    nested_docs = docs.select(struct("*").alias("doc"))
    text = coalesce(col("doc.text").cast("string"), lit(""))
    join_condition = expr("doc.doc_id <=> doc_id") & (xxhash64(text) == col("version"))

    def rebuild_text(all_lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(all_lines) - 1), "dropped")
        return concat_ws(
            "\n", transform(kept_positions, lambda position: all_lines[position])
        )

    cleaned_text = when(isnull("dropped"), text).otherwise(
        let(_split_lines(text), rebuild_text)
    )
    return nested_docs.join(dropped_positions, join_condition, "left").select(
        "doc",
        size(_split_lines(text)).cast("bigint").alias("n_lines"),
        coalesce("dropped", array()).alias("dropped"),
        cleaned_text.alias("text"),
    )


def dedup_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_key_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Drop every occurrence of lines whose key appears in at least ``min_documents`` documents.

    Texts are split on line feeds, so a null or empty text is one empty line. A line's key is the
    line with ASCII whitespace trimmed and ASCII letters lowercased. Lines with keys shorter than
    ``min_key_length`` characters are never dropped. Keys are compared by 128 bits of SHA-256.

    Returns ``doc_id``, ``n_lines``, the zero-based positions of the ``dropped`` lines and the
    remaining ``text`` for each row. Rows with the same id count as one document, as do all rows
    with a null id, but each is cleaned and returned. Other input columns are dropped.
    """
    deduped = _with_deduplicated_text(docs, min_documents, min_key_length)
    return deduped.select("doc.doc_id", "n_lines", "dropped", "text")


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_key_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Clean ``text`` as in ``dedup_lines``, keeping all rows and columns. Null texts stay null."""
    text = when(col("doc.text").isNotNull(), col("text"))
    deduped = _with_deduplicated_text(docs, min_documents, min_key_length)
    return deduped.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )

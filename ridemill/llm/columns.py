"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` with nulls replaced by an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, which cannot be ordered."""
    return select_texts(docs).filter(col("doc_id").isNotNull())


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside an array function's lambda, Spark would otherwise re-evaluate it for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def sample_by_id_hash(docs: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` documents from across the table, using a hash of ``doc_id``."""
    stride = max(math.ceil(docs.count() / size), 1)
    id_hash = xxhash64("doc_id")
    return docs.filter(pmod(id_hash, lit(stride)) == 0).orderBy(id_hash).limit(size)

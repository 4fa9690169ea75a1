"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's documents and the data directory. All
stages except the last preserve the input columns. Null or empty texts are filtered out by the
first stage; the next three pass them through unchanged. Near-duplicate removal keeps or drops rows
with the same id together, and always keeps rows with a null id. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from ridemill.llm.jaccard_join import drop_near_duplicates
from ridemill.llm.line_dedup import drop_common_lines
from ridemill.llm.packing import pack_documents
from ridemill.llm.quality import drop_low_quality
from ridemill.llm.queries import PACKING_END_ID, WORD_TOKENIZER, read_documents
from ridemill.llm.secret_examples import generate_synthetic_findings
from ridemill.llm.secret_scan import fit_scanner, redact_secrets
from ridemill.llm.tokenizing import resolve_tokenizer_path
from ridemill.scratch import materialize
from ridemill.session import build_session


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the rewritten text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or heavy in symbols or uppercase letters."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all lines that appear in ten or more documents."""
    return _refresh_char_counts(drop_common_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker, without dropping any documents."""
    return _refresh_char_counts(
        redact_secrets(docs, fit_scanner(generate_synthetic_findings(docs)))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 4,096-token sequences."""
    segments_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each as Parquet on shared storage."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df


def main(command_line: Sequence[str] | None = None) -> None:
    """Clean and pack a data folder's documents, and write the pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces")
    arguments = parser.parse_args(command_line)
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()

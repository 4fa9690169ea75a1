"""Secret detection and redaction, using a random forest to filter out false positives.

High-recall regexes find candidates. The forest classifies each by its length, character class
transitions, dictionary coverage, document path and context words. MLlib fits the forest on labelled
findings, and its few thousand nodes are then serialized with the tasks, so a scan runs in a single
pass without a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    length,
    lit,
    struct,
    xxhash64,
)

from ridemill.errors import NotEnoughDataError
from ridemill.llm.columns import text_or_empty
from ridemill.llm.secret_features import (
    CANDIDATE_PATTERN,
    Finding,
    Vocabulary,
    candidates,
)
from ridemill.models.ensemble import Ensemble, export_node_table

LABELLED_FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
MAX_TRAINING_FINDINGS = 20_000
MAX_TRAINING_FINDING_CHARACTERS = 4096
REDACTED = "[REDACTED]"

_CANDIDATE_BATCH_SIZE = 5000
_SCAN_RESULT_SCHEMA = """
    n_candidates bigint,
    secrets array<struct<start: bigint, stop: bigint, probability: double>>,
    redacted string"""
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "probability": pa.float64()}
)


def _path(docs: DataFrame, path_column: str) -> Column:
    path = (
        docs[path_column].cast("string") if path_column in docs.columns else lit(None)
    )
    return coalesce(path, lit(""))


def select_texts_with_path(docs: DataFrame, path_column: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``path``. A null or missing path becomes an empty string."""
    return docs.select(
        "doc_id", text_or_empty().alias("text"), _path(docs, path_column).alias("path")
    )


def _redact_spans(text: str, spans: list[tuple[int, int, float]]) -> str:
    boundaries = [
        0,
        *(offset for start, stop, _ in spans for offset in (start, stop)),
        len(text),
    ]
    return REDACTED.join(
        text[start:stop] for start, stop in itertools.batched(boundaries, 2)
    )


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest and its vocabulary. Flags candidates scoring at least ``threshold``."""

    vocabulary: Vocabulary
    forest: Ensemble
    threshold: float = 0.5

    def scan_texts(
        self, texts: pa.Array, paths: pa.Array, extract_features: Callable
    ) -> pa.Array:
        """Return each row's candidate count, secret spans and redacted text (null if no secrets)."""
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, CANDIDATE_PATTERN)
        ).to_pylist()
        matches = (
            (row, *candidate)
            for row in matching_rows
            for candidate in candidates(texts[row].as_py(), paths[row].as_py())
        )
        candidate_counts = np.zeros(len(texts), np.int64)
        secrets = [[] for _ in range(len(texts))]
        for batch in itertools.batched(matches, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [extract_features(finding) for *_, finding in batch], float
            )
            for (row, start, stop, _), probability in zip(
                batch, self.forest.mean(features)
            ):
                candidate_counts[row] += 1
                if probability >= self.threshold:
                    secrets[row].append((start, stop, probability))
        redacted = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, secrets)
        ]
        columns = [
            candidate_counts,
            pa.array(secrets, pa.list_(_SPAN_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_candidates", "secrets", "redacted"]
        )


def fit_scanner(
    labelled_df: DataFrame,
    max_findings: int = MAX_TRAINING_FINDINGS,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 42,
) -> SecretScanner:
    """Fit a scanner on findings that match ``LABELLED_FINDINGS_SCHEMA``.

    Samples up to ``max_findings`` rows by hash from those with a non-empty value, a label and a
    total length of at most ``MAX_TRAINING_FINDING_CHARACTERS``. Both classes must be present.
    """
    spark = labelled_df.sparkSession
    fields = [coalesce(name, lit("")).alias(name) for name in Finding._fields]
    valid_df = labelled_df.select(*fields, "is_secret").filter(
        "value != '' AND is_secret IS NOT NULL"
    )
    valid_df = valid_df.filter(
        length(concat(*Finding._fields)) <= MAX_TRAINING_FINDING_CHARACTERS
    )
    rows = valid_df.orderBy(xxhash64(*valid_df.columns)).limit(max_findings).collect()
    findings = [Finding(*row[:-1]) for row in rows]
    labels = [row.is_secret for row in rows]
    if len(set(labels)) < 2:
        raise NotEnoughDataError(
            "A scanner needs both secrets and false positives to learn from"
        )

    vocabulary = Vocabulary.learn(findings, labels)
    features = np.array(list(map(vocabulary.describer(), findings)), float)
    table = pa.table({"features": list(features), "label": np.array(labels, float)})
    # Use a single partition so that training is reproducible on any cluster.
    training_df = spark.createDataFrame(table).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="onethird",
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return SecretScanner(
        vocabulary, Ensemble.of(export_node_table(spark, model).toArrow())
    )


def _build_scan_column(
    docs: DataFrame, scanner: SecretScanner, path_column: str
) -> Column:
    @arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan_column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extract_features = scanner.vocabulary.describer()
        for batch in batches:
            yield scanner.scan_texts(*batch.flatten(), extract_features)

    return scan_column(struct(text_or_empty(), _path(docs, path_column)))


def scan(
    docs: DataFrame, scanner: SecretScanner, path_column: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``n_candidates``, ``secrets`` and the redacted ``text`` for each row.

    Each secret has ``start`` and ``stop`` character offsets and a ``probability``; its value is
    never included. Null or empty text has no secrets. Rows with a null or duplicate ID are scanned
    normally. A null or missing path is treated as empty, and all other columns are dropped.
    """
    scan_result = _build_scan_column(docs, scanner, path_column).alias("found")
    scanned_df = docs.select("doc_id", text_or_empty().alias("text"), scan_result)
    text = coalesce("found.redacted", "text").alias("text")
    return scanned_df.select("doc_id", "found.n_candidates", "found.secrets", text)


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, path_column: str = "source"
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and other columns. Null text stays null."""
    redacted = _build_scan_column(docs, scanner, path_column)["redacted"]
    return docs.withColumn("text", coalesce(redacted, "text"))

"""Small test corpora that cover edge cases. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Names of columns the operators create, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "bucket",
    "part",
    "start",
    "ids",
    "hash",
    "position",
    "count",
    "doc",
    "version",
    "dropped",
    "n_lines",
    "n_words",
    "outcome",
    "found",
    "path",
    "component_id",
    "later_id",
    "tile",
    "first",
    "shard",
    "id",
    "score",
    "rank",
    "query_id",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "two words",
    "Two  WORDS\n",
    "É é ΣΑΣ İ ß ﬁ é ́x 日本語 😀😀",
    "no break line\u0085next   　\n  wide\x1c\x1f \x00nul\x00",
    "it's   they'll \t'd 'S  12345 1.5e-3 !!! ...\x0b\x0cend  ",
    "a <|endoftext|> b  <|endoftext|>\n\n <|startoftext|><|endoftext|>x <|endoftext",
    "a" * 700,
    "ab" * 400,
    "spam eggs " * 120,
    " " * 300 + "z",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, n_syllables: int = 12) -> str:
    syllables = "ka ro mi té su ön ba lu the ing er st".split()[:n_syllables]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice("          \n\t") for word in random_words)


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    mutated = words(text)
    for _ in range(n_changes):
        mutated[rng.randrange(len(mutated))] = rng.choice(
            ["the", "a", f"new{rng.random()}"]
        )
    return " ".join(mutated)


def assign_random_ids(rng: random.Random, texts: list[str | None]) -> Rows:
    """Assign each text a random ID, including negative values and the int64 limits."""
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts) - 2) + [
        2**63 - 1,
        -(2**63),
    ]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def make_corpus_with_duplicates(seed: int) -> Rows:
    """Build a corpus with exact and near duplicates and shared passages of varying lengths.

    Also includes one long document and edge-case IDs and texts.
    """
    rng = random.Random(seed)
    originals = [generate_text(rng, rng.randint(5, 150)) for _ in range(25)]
    passages = [
        generate_text(rng, length) for length in (8, 12, 18, 19, 20, 21, 22, 60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *originals,
        *rng.choices(originals, k=10),
    ]
    texts += [
        mutate_text(rng, rng.choice(originals), rng.randint(1, 4)) for _ in range(25)
    ]
    texts += [
        generate_text(rng, rng.randint(0, 30))
        + rng.choice(passages)
        + generate_text(rng, rng.randint(0, 30))
        for _ in range(60)
    ]
    texts += [
        generate_text(rng, 300, n_syllables=1),
        generate_text(rng, 30_000) + originals[0] + originals[0],
    ]
    rows = assign_random_ids(rng, texts)
    duplicate_id_rows = [rows[35], (rows[36][0], originals[1] + "more")]
    return [*rows, *duplicate_id_rows, (None, originals[2]), (None, None)]


def sort_corpus(rows: Rows) -> list[tuple[int, str]]:
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    return sorted(rows_with_id, key=lambda row: (row[0], row[1].encode()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a documents DataFrame with a null ``source`` and the conflicting columns."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def assert_rows(actual_df: DataFrame, expected) -> None:
    actual = [tuple(row.values()) for row in actual_df.toArrow().to_pylist()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

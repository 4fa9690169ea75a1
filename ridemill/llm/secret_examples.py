"""Synthetic training data to bootstrap the secret scanner on a corpus with no reviewed findings.

Fake credentials and hard negatives are inserted into text sampled from the corpus, so the random
forest also learns the corpus's normal vocabulary. All values are randomly generated; none is a real
credential. Manually reviewed findings can supplement or replace these examples.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ridemill.llm.columns import sample_by_id_hash
from ridemill.llm.secret_features import ISSUER_PREFIXES, candidates
from ridemill.llm.secret_scan import LABELLED_FINDINGS_SCHEMA, select_texts_with_path

MAX_BASE_DOCUMENTS = 500
NUM_EXAMPLES = 6000

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Common variable names for credentials and for non-secret high-entropy values.
_SECRET_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "password",
    "passwd",
    "secret",
    "client_secret",
    "access_token",
    "auth_token",
    "private_key",
    "db_password",
    "credentials",
)
_HARMLESS_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "id",
    "request_id",
    "uuid",
    "revision",
    "build",
    "hash",
)
_PLACEHOLDERS = (
    "your_api_key_here",
    "<your-token>",
    "changeme",
    "${SECRET_TOKEN}",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "example-password",
    "REPLACE_WITH_YOUR_KEY",
    "0000000000000000",
    "************",
    "[REDACTED]",
    "get_password()",
    "settings.api_key",
    "required",
)
_ASSIGNMENT_TEMPLATES = (
    '{0} = "{1}"',
    "{0}={1}",
    "{0}: {1}",
    '"{0}": "{1}",',
    "{0} = '{1}'",
    "{0} = {1}",
)
_SECRET_PATHS = ("deploy/.env", "config/production.yaml", "src/settings.py")
_HARMLESS_PATHS = ("docs/guide.md", "tests/example.json", "package.lock")
_FALLBACK_TEXT = (
    "this is some ordinary text that stands in when the documents have too little of it"
)


def _draw(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _weighted_choice(rng: random.Random, **weights: int) -> str:
    return rng.choices(list(weights), list(weights.values()))[0]


def _random_token(rng: random.Random) -> str:
    """Generate a random token that can only be classified as secret or not from its context."""
    alphabet = rng.choice([_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64, None])
    if alphabet is None:
        return str(uuid.UUID(int=rng.getrandbits(128), version=4))
    return _draw(rng, alphabet, 20, 24, 32, 40, 48, 64)


def _make_assignment(
    rng: random.Random, names: tuple[str, ...], value: str
) -> tuple[str, str]:
    name = rng.choice([str, str, str.upper])(rng.choice(names))
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(name, value), value


def _make_positive_example(rng: random.Random) -> tuple[str, str]:
    """Return ``(snippet, value)`` for a fake credential."""
    password = _draw(rng, _ALPHANUMERIC + string.digits + "!#%*_", *range(8, 20))
    match _weighted_choice(
        rng, named=8, password=3, issued=3, bearer=1, address=1, key=1
    ):
        case "named":
            return _make_assignment(rng, _SECRET_NAMES, _random_token(rng))
        case "password":
            return _make_assignment(rng, _SECRET_NAMES, password)
        case "issued":
            prefix = rng.choice(ISSUER_PREFIXES)
            suffix = _draw(rng, _ALPHANUMERIC, 24, 36, 60)
            value = prefix + (suffix[:16].upper() if prefix.isupper() else suffix)
            return rng.choice(
                [(value, value)] * 2 + [_make_assignment(rng, _SECRET_NAMES, value)]
            )
        case "bearer":
            value = _random_token(rng)
            return f"Authorization: Bearer {value}", value
        case "address":
            return f"postgres://admin:{password}@db.example.com/main", password
        case _:
            value = "".join(
                _draw(rng, _BASE64, 64) + "\n" for _ in range(rng.randint(1, 8))
            )
            return (
                f"-----BEGIN PRIVATE KEY-----\n{value}-----END PRIVATE KEY-----",
                value,
            )


def _make_hard_negative(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return ``(snippet, value)`` for a non-secret designed to match the candidate patterns."""
    alpha_words = [
        word for word in words if word.isascii() and word.isalpha()
    ] or _FALLBACK_TEXT.split()
    compound = (
        rng.choice(["", "", "", "_", "-", "/"])
        .join(rng.choices(alpha_words, k=30))
        .lower()
    )
    compound = rng.choice([str, str, str.upper, str.capitalize])(
        compound[: rng.randint(20, 36)]
    )
    match _weighted_choice(
        rng, named=4, bare=3, placeholder=3, word=6, setting=2, number=1
    ):
        case "named":
            return _make_assignment(rng, _HARMLESS_NAMES, _random_token(rng))
        case "bare":
            value = _random_token(rng)
            return f"{rng.choice([rng.choice(_HARMLESS_NAMES), ''])} {value}", value
        case "placeholder":
            return _make_assignment(rng, _SECRET_NAMES, rng.choice(_PLACEHOLDERS))
        case "word":
            return compound, compound
        case "setting":
            return _make_assignment(
                rng, tuple(alpha_words), compound[: rng.randint(8, 24)]
            )
        case _:
            value = _draw(
                rng, rng.choice([string.digits, string.digits, "-", "_"]), 20, 24, 40
            )
            return value, value


def make_examples(
    base_docs: list[tuple[str, str]], n_examples: int, seed: int
) -> Iterator[dict]:
    """Yield about ``n_examples`` labelled findings, using ``(text, path)`` pairs as context."""
    rng = random.Random(seed)
    contexts = [
        (words, path) for text, path in base_docs if len(words := text.split()) >= 10
    ]
    for _ in range(n_examples):
        words, path = rng.choice(contexts or [(_FALLBACK_TEXT.split(), "")])
        position = rng.randint(0, len(words))
        before = words[max(position - 8, 0) : position]
        after = words[position : position + 8]
        is_secret = rng.random() < 0.5
        snippet, value = (
            _make_positive_example(rng)
            if is_secret
            else _make_hard_negative(rng, before + after)
        )
        if rng.random() < 0.3:
            path_matches_label = rng.random() < 0.7
            path = rng.choice(
                _SECRET_PATHS if is_secret == path_matches_label else _HARMLESS_PATHS
            )
        for _, _, finding in candidates(" ".join([*before, snippet, *after]), path):
            if finding.value == value:
                yield {**finding._asdict(), "is_secret": is_secret}


def generate_synthetic_findings(
    docs: DataFrame,
    path_column: str = "source",
    max_base_documents: int = MAX_BASE_DOCUMENTS,
    n_examples: int = NUM_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Generate about ``n_examples`` labelled findings from at most ``max_base_documents`` texts."""

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        base_docs = sorted(
            (row["text"], row["path"]) for batch in batches for row in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist(
            list(make_examples(base_docs, n_examples, seed))
        )

    base_docs = sample_by_id_hash(
        select_texts_with_path(docs, path_column), max_base_documents
    ).select("text", "path")
    # The function is not called on an empty partition, so add a dummy row in case the input is empty.
    base_docs = base_docs.union(docs.sparkSession.sql("SELECT '', ''"))
    return base_docs.repartition(1).mapInArrow(
        generate_examples, LABELLED_FINDINGS_SCHEMA
    )

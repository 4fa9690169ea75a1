"""Column expressions for parsing and normalizing raw text."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    substring,
    to_json,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import StringType

# Missing-value markers written by spreadsheets and data tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Recognized values of a boolean column, after cleaning.
TRUE_WORDS = ("true", "yes", "y", "si", "s")
FALSE_WORDS = ("false", "no", "n")
NULL_WORDS = ("nan", "none", "null")

QUOTE_MARKS = "\"'“”‘’"

# Unicode whitespace, in a syntax supported by both the Java and Arrow regex engines.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def present(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return when(text.isin(*MISSING_MARKERS), None).otherwise(text)


def _starts_with_non_whitespace(text: Column) -> Column:
    """Cheaply check for a non-whitespace first character. Only false negatives are possible."""
    return text.between("!", "~")


def filled(text: Column) -> Column:
    """Replace missing-value markers and blank strings with null, leaving other text unchanged."""
    return when(
        _starts_with_non_whitespace(text) | text.rlike(f"[^{_WHITESPACE_CHARS}]"),
        present(text),
    )


def strip(text: Column) -> Column:
    """Strip all surrounding whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    space = f"[{_WHITESPACE_CHARS}]"
    stripped = regexp_replace(text, rf"\A{space}++|(?<!{space}){space}++\z", "")
    is_trimmed = _starts_with_non_whitespace(text) & _starts_with_non_whitespace(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(stripped)


def name_key(text: Column) -> Column:
    """Build the join key for a location or product name: trimmed, lowercased, null if empty."""
    return nullif(lower(trim(text)), lit(""))


def is_completed(status: Column) -> Column:
    """Check whether the status is ``completed``, ignoring case. Whitespace is not trimmed."""
    return lower(status) == "completed"


def clean_batch(text: pa.Array) -> pa.Array:
    encoded = text.dictionary_encode()
    values = pc.replace_substring_regex(encoded.dictionary, f"[{QUOTE_MARKS}]", "")
    values = pc.ascii_trim(
        pc.replace_substring_regex(values, f"[{_WHITESPACE_CHARS}]+", " "), " "
    )
    values = pc.utf8_normalize(pc.utf8_lower(values), "NFKD")
    values = pc.replace_substring_regex(values, "[[:^ascii:]]+", "")
    has_value = pc.and_not(
        pc.match_substring_regex(encoded.dictionary, f"[^{_WHITESPACE_CHARS}]"),
        pc.is_in(encoded.dictionary, pa.array(MISSING_MARKERS)),
    )
    return pc.if_else(has_value, values, None).take(encoded.indices)


def clean_text(text: Column) -> Column:
    """Normalize to unquoted, single-spaced, lowercase ASCII. Missing or blank text becomes null.

    The last step applies NFKD and drops non-ASCII characters, so ``ñ`` becomes ``n``, ``ß``
    is removed, and the result may be empty. Spark has no Unicode normalization, so this uses Arrow
    compute kernels, evaluated once per distinct value in a batch.
    """
    return arrow_udf(clean_batch, StringType())(text)


def read_boolean(cleaned: Column) -> Column:
    """Parse a cleaned yes/no string as a boolean. Anything else, including digits, becomes null."""
    return when(cleaned.isin(*TRUE_WORDS), True).when(cleaned.isin(*FALSE_WORDS), False)


def fingerprint(values: Column) -> Column:
    """Hash an array or struct with SHA-256, to shuffle 32 bytes instead of the whole record."""
    return unhex(sha2(to_json(values), 256))

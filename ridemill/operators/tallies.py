"""Count the values in each string column that look numeric, monetary or boolean."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ridemill.functions.names import column
from ridemill.functions.text import FALSE_WORDS, NULL_WORDS, TRUE_WORDS, clean_batch
from ridemill.operators.profiling import add_placeholder_rows
from ridemill.operators.repair import INTEGER_TOLERANCE

MONEY_PATTERN = r"[\s$/]*-?\d{1,3}([.,]\d{3})*([.,]\d+)?\s*"

TYPE_COUNT_COLUMNS = (
    "n_values",
    "n_numbers",
    "n_money",
    "n_yes_no",
    "excess_commas",
    "plain_fractions",
    "point_fractions",
    "comma_fractions",
)

# Matches what ``read_number`` accepts, without possessive quantifiers (unsupported in Arrow).
_NUMBER_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def _numbers(text: pa.Array) -> np.ndarray:
    """Parse strings as floats, returning NaN for invalid or non-finite values."""
    numeric_text = pc.if_else(
        pc.match_substring_regex(text, _NUMBER_PATTERN),
        text,
        pa.scalar(None, text.type),
    )
    numbers = np.asarray(pc.ascii_trim(numeric_text, " +").cast(pa.float64()))
    return np.where(np.isfinite(numbers), numbers, np.nan)


def _has_fraction(numbers: np.ndarray) -> np.ndarray:
    # Apply the modulo twice because the remainder of a tiny negative number rounds to 1.
    return numbers % 1 % 1 > INTEGER_TOLERANCE


def _parse_amounts(cleaned: pa.Array, decimal_sep: str) -> np.ndarray:
    """Parse amounts like ``read_money``, but only for strings containing the decimal separator."""
    candidates = pc.if_else(
        pc.match_substring(cleaned, decimal_sep), cleaned, pa.scalar(None, cleaned.type)
    )
    stripped = pc.replace_substring_regex(candidates, rf"[^\d{decimal_sep}-]+", "")
    return _numbers(pc.replace_substring(stripped, decimal_sep, "."))


def _classify_values(values: pa.Array) -> np.ndarray:
    """Return each raw value's contribution to ``TYPE_COUNT_COLUMNS``; nulls and blanks add 0."""
    cleaned = clean_batch(values)
    is_present = np.asarray(cleaned.is_valid())
    cleaned = cleaned.fill_null("")
    numbers = _numbers(values)
    increments = (
        is_present,
        ~np.isnan(numbers),
        pc.match_substring_regex(cleaned, rf"\A{MONEY_PATTERN}\z"),
        pc.is_in(cleaned, pa.array([*TRUE_WORDS, *FALSE_WORDS, *NULL_WORDS])),
        pc.subtract(pc.count_substring(cleaned, ","), pc.count_substring(cleaned, ".")),
        *map(
            _has_fraction,
            (numbers, _parse_amounts(cleaned, "."), _parse_amounts(cleaned, ",")),
        ),
    )
    return (
        np.array([np.asarray(increment) for increment in increments], np.int64)
        * is_present
    )


def count_value_types(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``TYPE_COUNT_COLUMNS`` per group and ``column_name``.

    A group has no row for a column without values. Each distinct value is classified once per
    batch and only partial sums are shuffled, so the table is never unpivoted to a row per value.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, columns = (
                batch.columns[: len(group_cols)],
                batch.columns[len(group_cols) :],
            )
            is_run_start = np.arange(len(batch)) == 0
            for key in keys:
                is_run_start[1:] |= (
                    np.diff(key.dictionary_encode("encode").indices) != 0
                )
            run_starts, sums = np.flatnonzero(is_run_start), []
            for text in columns:
                encoded = text.dictionary_encode("encode")
                increments = _classify_values(encoded.dictionary).take(
                    encoded.indices.to_numpy(), axis=1
                )
                sums.append(np.add.reduceat(increments, run_starts, axis=1))
            sums = np.stack(sums, axis=1)
            column_idx, run_idx = np.nonzero(sums[0])
            labels = [key.take(run_starts[run_idx]) for key in keys] + [
                pa.array(value_cols).take(column_idx)
            ]
            yield pa.record_batch(
                [*labels, *sums[:, column_idx, run_idx]], names=schema.names
            )

    group_schema = df.select(*group_cols).schema
    count_fields = [StructField(name, LongType()) for name in TYPE_COUNT_COLUMNS]
    schema = StructType(
        [*group_schema, StructField("column_name", StringType()), *count_fields]
    )
    string_cols = (
        column(name).cast("string").alias(f"_text_{i}")
        for i, name in enumerate(value_cols)
    )
    partial_counts = df.select(*group_cols, *string_cols).mapInArrow(
        aggregate_batches, schema
    )
    if not group_cols:
        partial_counts = add_placeholder_rows(partial_counts, value_cols)
    totals = (zeroifnull(F.sum(name)).alias(name) for name in TYPE_COUNT_COLUMNS)
    return partial_counts.groupBy(*group_cols, "column_name").agg(*totals)

"""Type inference and conversion for string columns."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnull,
    least,
    lit,
    map_from_entries,
    octet_length,
    replace,
    struct,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from ridemill.functions.names import column, make_unique_names
from ridemill.functions.numbers import read_money, read_number
from ridemill.functions.text import NULL_WORDS, clean_text, read_boolean
from ridemill.functions.times import read_loose_timestamp, read_time
from ridemill.operators.joins import lookup_join
from ridemill.operators.profiling import get_first_values
from ridemill.operators.tallies import (
    MONEY_PATTERN,
    TYPE_COUNT_COLUMNS,
    count_value_types,
)
from ridemill.scratch import checkpoint, materialize

# A column is monetary if over 60% of its first 100 values match ``MONEY_PATTERN`` after cleaning.
MONEY_SAMPLE_SIZE = 100
MAJORITY_THRESHOLD = 0.6

# A column whose name contains one of these words is inferred as a timestamp.
TIMESTAMP_WORDS = ("date", "timestamp")

Reader = Callable[[Column], Column]

read_exact_time: Reader = functools.partial(read_time, require_seconds=True)


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``clean_text`` to the given columns."""
    return df.withColumns({name: clean_text(column(name)) for name in columns})


def convert_columns(df: DataFrame, readers: Mapping[str, Reader]) -> DataFrame:
    """Replace each column in ``readers`` with its parsed values."""
    return df.withColumns(
        {name: reader(column(name)) for name, reader in readers.items()}
    )


def _infer_decimal_separator(cleaned: Column) -> Column:
    """Return an aggregate that yields a comma if commas outnumber dots, and a dot otherwise."""

    def length_without(separator: str) -> Column:
        return octet_length(replace(cleaned, lit(separator)))

    return when(F.sum(length_without(".") - length_without(",")) > 0, ",").otherwise(
        "."
    )


def build_money_readers(
    cleaned: DataFrame, columns: Sequence[str]
) -> dict[str, Reader]:
    """Build a reader for each monetary column, using its most common decimal separator."""
    separators = cleaned.agg(
        *(_infer_decimal_separator(column(name)) for name in columns)
    ).first()
    return {
        name: functools.partial(read_money, decimal_mark=sep)
        for name, sep in zip(columns, separators)
    }


def _infer_types_from_names(columns: Sequence[str]) -> dict[str, str]:
    """Return the types that can be inferred from column names alone."""
    types = {
        name: "timestamp"
        for name in columns
        if any(word in name for word in TIMESTAMP_WORDS)
    }
    return types | ({"time": "time"} if "time" in columns else {})


def _sample_money_share(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    sample = get_first_values(df, columns, order_by, MONEY_SAMPLE_SIZE, by)
    is_money = clean_text(col("value")).rlike(rf"\A{MONEY_PATTERN}\z")
    return sample.groupBy(*by, "column_name").agg(
        avg(is_money.cast("int")).alias("money_share")
    )


def _profile_columns(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the statistics needed for type inference, with one row per group and column.

    The type counts bound the share of monetary values in the sample, and ``money_share`` defaults
    to the lower bound. Values are sorted to compute the exact share only when
    ``MAJORITY_THRESHOLD`` falls between the bounds.
    """
    n_values = col("n_values")
    n_money = col("n_money")
    sample_size = least(n_values, lit(MONEY_SAMPLE_SIZE))
    min_share = try_divide(sample_size - (n_values - n_money), sample_size)
    type_counts = checkpoint(count_value_types(df, columns, by)).withColumn(
        "money_share", min_share
    )
    ambiguous = type_counts.filter(
        (col("n_numbers") < n_values)
        & (min_share <= MAJORITY_THRESHOLD)
        & (try_divide(n_money, sample_size) > MAJORITY_THRESHOLD)
    )
    ambiguous_cols = [
        row.column_name for row in ambiguous.select("column_name").distinct().collect()
    ]
    if not ambiguous_cols:
        return type_counts
    if by:
        group_key = struct(*by).alias("_group")
        ambiguous_groups = ambiguous.select(
            group_key, lit(True).alias("_doubtful")
        ).distinct()
        df = lookup_join(df.select("*", group_key), ambiguous_groups, "_group").filter(
            "_doubtful"
        )
    return (
        type_counts.unionByName(
            _sample_money_share(df, ambiguous_cols, order_by, by),
            allowMissingColumns=True,
        )
        .groupBy(*by, "column_name")
        .agg(
            *(F.max(name).alias(name) for name in (*TYPE_COUNT_COLUMNS, "money_share"))
        )
    )


def infer_types(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Infer the types of the given string columns, separately for each ``by`` group.

    In order of precedence: ``time`` or ``timestamp`` based on the column name; numeric if every
    value is a number; numeric money based on the first values in ``order_by`` order; ``boolean``
    if every value is a yes/no word; otherwise ``string``. Numeric columns are ``bigint`` if all
    numbers are integers. No row is returned for a column that has no values in a ``by`` group.
    """
    column_name = col("column_name")
    types_by_name = from_json(
        lit(json.dumps(_infer_types_from_names(columns))), "map<string, string>"
    )
    type_from_name = try_element_at(types_by_name, column_name)
    is_plain_number = col("n_numbers") == col("n_values")
    is_money = (
        isnull(type_from_name)
        & ~is_plain_number
        & (col("money_share") > MAJORITY_THRESHOLD)
    )
    separator = when(col("excess_commas") > 0, ",").otherwise(".")
    n_fractional = (
        when(is_plain_number, col("plain_fractions"))
        .when(separator == ".", col("point_fractions"))
        .otherwise(col("comma_fractions"))
    )
    type_from_values = (
        when(
            is_plain_number | is_money,
            when(n_fractional > 0, "double").otherwise("bigint"),
        )
        .when(col("n_yes_no") == col("n_values"), "boolean")
        .otherwise("string")
    )
    return _profile_columns(df, columns, order_by, by).select(
        *by,
        column_name,
        coalesce(type_from_name, type_from_values).alias("inferred_type"),
        is_money.alias("is_money"),
        when(is_money, separator).alias("decimal_mark"),
        "n_values",
    )


class ConversionResult(NamedTuple):
    """Typed ``rows``, inferred ``types`` per source, and each column's fallback for unparsed text."""

    rows: DataFrame
    types: DataFrame
    text_columns: dict[str, str]


def _merge_source_types(types: DataFrame) -> dict[str, str]:
    """Resolve one type per column across sources, preferring numeric, then boolean, then string."""
    inferred_type = col("inferred_type")
    merged_type = (
        when(bool_or(inferred_type.isin("bigint", "double")), "double")
        .when(bool_or(inferred_type == "boolean"), "boolean")
        .otherwise("string")
    )
    return dict(types.groupBy("column_name").agg(merged_type).collect())


def _parse_numbers_by_source(
    cleaned: DataFrame, columns: Sequence[str], source_col: str, types: DataFrame
) -> DataFrame:
    """Parse monetary values with their source's decimal separator, and others as plain numbers."""
    entries = collect_list(struct("column_name", "decimal_mark"))
    separators = (
        types.filter("is_money")
        .groupBy(source_col)
        .agg(map_from_entries(entries).alias("_marks"))
    )

    def parse_value(name: Column, text: Column) -> Column:
        separator = try_element_at("_marks", name)
        return (
            when(isnull(separator), read_number(text))
            .when(separator == ".", read_money(text, "."))
            .otherwise(read_money(text, ","))
        )

    # A single array expression parses every column, regardless of how wide the input files are.
    numbers = zip_with(lit(list(columns)), array(*map(column, columns)), parse_value)
    return (
        lookup_join(cleaned, separators, source_col)
        .withColumn("_numbers", numbers)
        .withColumns(
            {name: get("_numbers", index) for index, name in enumerate(columns)}
        )
        .drop("_marks", "_numbers")
    )


def convert_by_source(
    df: DataFrame,
    columns: Sequence[str],
    source_col: str,
    order_by: Sequence[str],
    timestamp_formats: Sequence[str] = (),
) -> ConversionResult:
    """Clean string columns and convert them to their inferred types without losing values.

    Types are inferred separately for each source, so one file may use ``1,234.50`` and another
    ``1.234,50``. Values that cannot be parsed as the column's type, such as words where another
    source has numbers, move to a fallback column ``<name>_text``. Sources are not weighted by
    size. An empty column is treated as numeric.
    """
    types = checkpoint(infer_types(df, columns, order_by, by=[source_col]))
    target_types = (
        dict.fromkeys(columns, "double")
        | _merge_source_types(types)
        | _infer_types_from_names(columns)
    )
    converted_cols = [name for name in columns if target_types[name] != "string"]
    fallback_cols = dict(
        zip(
            converted_cols,
            make_unique_names([f"{name}_text" for name in converted_cols], df.columns),
        )
    )
    readers = {
        "time": read_exact_time,
        "timestamp": functools.partial(read_loose_timestamp, formats=timestamp_formats),
        "boolean": read_boolean,
    }
    typed = convert_columns(
        clean_columns(df, columns).withColumns(
            {fallback_cols[name]: column(name) for name in fallback_cols}
        ),
        {
            name: readers[dtype]
            for name, dtype in target_types.items()
            if dtype in readers
        },
    )
    if numeric_cols := [
        name for name, dtype in target_types.items() if dtype == "double"
    ]:
        typed = _parse_numbers_by_source(typed, numeric_cols, source_col, types)

    def get_unparsed_text(name: str) -> Column:
        text = column(fallback_cols[name])
        return when(column(name).isNull() & ~text.isin("", *NULL_WORDS), text)

    typed = materialize(
        typed.withColumns(
            {fallback_cols[name]: get_unparsed_text(name) for name in fallback_cols}
        )
    )
    _, *counts = typed.agg(
        F.count("*"), *(F.count(column(fallback_cols[name])) for name in fallback_cols)
    ).first()
    used_fallbacks = {
        name: fallback_cols[name] for name, count in zip(fallback_cols, counts) if count
    }
    return ConversionResult(
        typed.drop(*set(fallback_cols.values()) - set(used_fallbacks.values())),
        types,
        used_fallbacks,
    )

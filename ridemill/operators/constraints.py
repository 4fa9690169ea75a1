"""Validation of database-style constraints, which Parquet does not enforce."""

from __future__ import annotations

import functools
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    named_struct,
    posexplode,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegralType

_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class Rule(NamedTuple):
    """A constraint, expressed as the maximum number of occurrences of each value.

    Rows matching ``applies`` are grouped by ``columns``, and rows in excess of a group's
    ``allowance`` are violations. Values present in the ``parent`` (table, column) have no limit.
    """

    table: str
    name: str
    columns: Sequence[str]
    applies: Column
    allowance: Column
    parent: tuple[str, str] | None = None


def primary_key(table: str, col_name: str) -> Rule:
    """Require the column to be unique and non-null."""
    return Rule(
        table, "primary_key", [col_name], lit(True), isnotnull(col_name).cast("int")
    )


def unique(table: str, *columns: str) -> Rule:
    """Require unique combinations of the columns, ignoring rows where any of them is null."""
    return Rule(
        table, "unique", columns, least(lit(True), *map(isnotnull, columns)), lit(1)
    )


def not_null(table: str, col_name: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(table, "not_null", [col_name], isnull(col_name), lit(0))


def one_of(table: str, col_name: str, allowed_values: Sequence[str]) -> Rule:
    """Require every non-null value to be in ``allowed_values``."""
    return Rule(
        table, "check", [col_name], ~col(col_name).isin(*allowed_values), lit(0)
    )


def foreign_key(table: str, col_name: str, parent_table: str, parent_col: str) -> Rule:
    """Require every non-null value to exist in the parent column."""
    parent = (parent_table, parent_col)
    return Rule(table, "foreign_key", [col_name], isnotnull(col_name), lit(0), parent)


def _build_count_entry(
    rule_no: int,
    df: DataFrame,
    columns: Sequence[str],
    occurrences: int,
    allowance: Column,
) -> Column:
    """Build a rule's count struct. Integer IDs, one per fact row, are shuffled as numbers, not text."""
    is_id = len(columns) == 1 and isinstance(
        df.schema[columns[0]].dataType, IntegralType
    )
    numeric_key, json_key = (
        (col(columns[0]), None)
        if is_id
        else (None, to_json(struct(*columns), _FULL_PRECISION_OPTIONS))
    )
    return named_struct(
        *(lit("rule_no"), lit(rule_no)),
        *(lit("number"), lit(numeric_key).cast("bigint")),
        *(lit("text"), lit(json_key).cast("string")),
        *(lit("uses"), lit(occurrences)),
        *(lit("allowance"), allowance),
    )


def count_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule: ``table_name``, ``rule_name``, ``column_name`` and ``violations``.

    All rules share one scan of each table and one aggregation. There are no joins, so a skewed
    foreign key is partially aggregated within each partition like any other value.
    """
    entries_by_table = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        entry = _build_count_entry(
            rule_no, tables[rule.table], rule.columns, 1, rule.allowance
        )
        entries_by_table[rule.table].append(when(rule.applies, entry))
        if rule.parent is not None:
            parent_table, parent_col = rule.parent
            entries_by_table[parent_table].append(
                _build_count_entry(
                    rule_no, tables[parent_table], [parent_col], 0, lit(sys.maxsize)
                )
            )
    scans = [
        tables[name].select(inline(array(*entries)))
        for name, entries in entries_by_table.items()
    ]

    violations = (
        functools.reduce(DataFrame.unionByName, scans)
        .groupBy("rule_no", "number", "text")
        .agg((F.sum("uses") - F.max("allowance")).alias("violations"))
        .filter(col("violations") > 0)
    )
    labels = [f"{rule.table}\n{rule.name}\n{','.join(rule.columns)}" for rule in rules]
    all_rules = violations.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(labels)).alias("rule_no", "label"), lit(0).alias("violations")
    )
    label_parts = split(F.max("label"), "\n")
    return (
        violations.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            label_parts[0].alias("table_name"),
            label_parts[1].alias("rule_name"),
            label_parts[2].alias("column_name"),
            F.sum("violations").alias("violations"),
        )
        .drop("rule_no")
    )

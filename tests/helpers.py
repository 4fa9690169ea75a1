"""Shared test helpers, including order-insensitive result comparisons."""

from __future__ import annotations

import io
import itertools
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ridemill.plans.terms_sql import WAREHOUSE_SERIES, ZONE_SERIES
from ridemill.sources.store import Transaction


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, registering the tables it references from ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{table_path.stem}\b", statement):
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(statement))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_same_records(actual_df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the DataFrame matches the expected records on all of its own columns."""
    columns = actual_df.columns
    assert_same_rows(
        ([row[name] for name in columns] for row in collect_records(actual_df)),
        ([row[name] for name in columns] for row in expected),
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *([list(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def load_series_by_zone(data_dir: str) -> dict[str, dict[datetime, int]]:
    series_by_zone = defaultdict(dict)
    for row in run_sql(data_dir, f"FROM {ZONE_SERIES}").to_pylist():
        series_by_zone[row["zone_name"]][row["ts_hour"]] = row["trips"]
    return series_by_zone


def load_warehouse_series(data_dir: str) -> dict[datetime, int]:
    rows = run_sql(data_dir, f"FROM {WAREHOUSE_SERIES}").to_pylist()
    return {row["ts_hour"]: row["trips"] for row in rows}


@contextmanager
def stopped_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Inject a failure at the nth commit, after files are written, and expect the block to raise."""
    original_commit = Transaction.commit
    commit_counter = itertools.count(1)

    def commit_or_fail(transaction: Transaction) -> None:
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_commit(transaction)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(Transaction, "commit", commit_or_fail)
        yield

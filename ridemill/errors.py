"""Exceptions raised when a job's input is invalid or its output cannot be published."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """The input is missing a required column."""


class NotEnoughDataError(ValueError):
    """There are too few rows to fit a model."""


class ConstraintViolationError(RuntimeError):
    """A newly built warehouse failed its constraint checks and was not published."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same store first. Nothing was published; retry the job."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with ``MissingColumnsError`` if ``df`` lacks any of the given columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"Required columns are absent: {', '.join(missing)}")

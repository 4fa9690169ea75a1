"""Registry of jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job by name. It must accept a SparkSession and an input path."""
    JOBS[function.__name__] = function
    return function

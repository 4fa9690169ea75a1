"""Check the number of input scans and materializations in the most expensive jobs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ridemill.plans import repairs, workflows
from tests.helpers import write_files
from tests.test_workflows import HEADER, build_booking_lines, build_csv_bytes

# This operator appears only in plans that parse a CSV file into records.
CSV_PARSE_PATTERN = r"Generate posexplode\(regexp_extract_all"


@pytest.fixture
def actions(spark, monkeypatch) -> list[tuple[str, list[str], str]]:
    """Record the name, columns and optimized plan of each Spark action the test runs."""
    recorded_actions = []
    dataframe_cls = type(spark.range(0))

    def patch_action(target_cls: type, name: str) -> None:
        original_action = getattr(target_cls, name)

        def wrapper(self, *args, **kwargs):
            df = self if target_cls is dataframe_cls else self._df
            recorded_actions.append(
                (name, df.columns, df._jdf.queryExecution().optimizedPlan().toString())
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(target_cls, name, wrapper)

    for name in ("collect", "count", "isEmpty", "checkpoint"):
        patch_action(dataframe_cls, name)
    patch_action(DataFrameWriter, "parquet")
    return recorded_actions


@pytest.mark.parametrize(
    "job, source, n_reads, n_saves",
    [
        (workflows.run_booking_etl, CSV_PARSE_PATTERN, 1, 4),
        (workflows.run_warehouse_workflow, CSV_PARSE_PATTERN, 1, 7),
        (repairs.clean_bookings_generic, r"Relation \[row_id", 1, 2),
    ],
)
def test_scan_and_materialization_counts(
    spark, small_dir, tmp_path, actions, job, source, n_reads, n_saves
):
    input_dir = write_files(
        tmp_path, {"a.csv": build_csv_bytes(HEADER, build_booking_lines())}
    )
    job(spark, input_dir if source == CSV_PARSE_PATTERN else small_dir)
    assert sum(len(re.findall(source, plan)) for *_, plan in actions) == n_reads
    materialized_columns = [
        columns for name, columns, _ in actions if name in ("checkpoint", "parquet")
    ]
    assert sum("booking_id" in columns for columns in materialized_columns) == n_saves

"""The two end-to-end workflows, from a folder of source files to published predictions.

Each workflow commits twice: first the cleaned data, then all model outputs. Both workflows
produce the same keys when rerun, so an interrupted run can safely be restarted.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from ridemill.errors import require_columns
from ridemill.fields import GENERIC_FIELDS
from ridemill.functions.names import generic_name, strict_name
from ridemill.models.metrics import Accuracy
from ridemill.operators.profiling import build_quality_report
from ridemill.operators.repair import CLIP_QUANTILES
from ridemill.operators.series import WEEK, build_clean_trip_series, build_fact_series
from ridemill.operators.star import hourly_demand
from ridemill.operators.strict import REQUIRED_COLUMNS, is_clean_trip
from ridemill.plans import forecasts, predictions
from ridemill.plans.ingest import FILE_SUMMARY, MALFORMED, all_columns, open_csv_files
from ridemill.plans.registry import job
from ridemill.plans.repairs import repair_raw_bookings
from ridemill.plans.validation import STAGING_TABLE, stage_clean_trips
from ridemill.plans.warehouse import (
    DEMAND_VIEW,
    DIMENSIONS,
    FACTS,
    TIMES,
    rebuild_star,
    register_views,
)
from ridemill.session import run_concurrently
from ridemill.sources.csv import POSITION
from ridemill.sources.store import Store, Transaction

QUALITY_REPORT_TABLE = "staging_quality"
ACCURACY_KEY = "model_accuracy"


def _record_accuracy(
    transaction: Transaction, accuracy: Mapping[str, Accuracy]
) -> None:
    transaction.properties[ACCURACY_KEY] = {
        name: metrics._asdict() for name, metrics in accuracy.items()
    }


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


@job
def run_booking_etl(
    spark: SparkSession, folder: str, output: str | None = None, horizon: int = WEEK
) -> DataFrame:
    """Build clean trips, a demand forecast and trip predictions from a folder of booking CSVs.

    Returns one summary row each for staging, demand, fare and duration, with the stored row
    count, the timestamp range and the model's holdout accuracy.
    """
    store = Store(spark, output)
    csv = open_csv_files(spark, folder, recursive=False)
    parsed = all_columns(csv, strict_name)
    require_columns(parsed.rows, REQUIRED_COLUMNS)
    # Filter early only with booking IDs: without them, row positions must count rejected records.
    if "booking_id" in parsed.rows.columns:
        should_keep = is_clean_trip(parsed.rows) | isnotnull("record")
        parsed = parsed._replace(rows=parsed.rows.filter(should_keep))
    parsed = parsed.saved()
    staged_df = stage_clean_trips(parsed.table, [*csv.origin, *POSITION], store)
    series_df = build_clean_trip_series(staged_df)
    with store.transaction() as transaction:
        (_, demand_accuracy), trip_accuracy, _ = run_concurrently(
            spark,
            lambda: forecasts.publish_forest_forecast(series_df, transaction, horizon),
            lambda: predictions.publish_clean_trip_predictions(staged_df, transaction),
            lambda: transaction.replace(MALFORMED, parsed.malformed),
        )
        accuracy = {"demand": demand_accuracy, **trip_accuracy}
        _record_accuracy(transaction, accuracy)

    def summarize_output(name: str, table: str, timestamp_column: str) -> DataFrame:
        _, mae, r2 = accuracy.get(name, Accuracy())
        return store.read(table).agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            F.min(timestamp_column).alias("first_ts"),
            F.max(timestamp_column).alias("last_ts"),
            lit(mae).cast("double").alias("mae"),
            lit(r2).cast("double").alias("r2"),
        )

    return _union_by_name(
        [
            summarize_output("staging", STAGING_TABLE, "ts_exact"),
            summarize_output("demand", forecasts.FOREST_FORECAST.name, "ts_hour"),
            summarize_output("fare", predictions.TRIP_PREDICTIONS.name, "ts_exact"),
            summarize_output("duration", predictions.TRIP_PREDICTIONS.name, "ts_exact"),
        ]
    )


@job
def run_warehouse_workflow(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    horizon: int = WEEK,
    clip_quantiles: Sequence[float] = CLIP_QUANTILES,
) -> DataFrame:
    """Build a warehouse, a forecast and predictions from a directory tree of CSV files.

    Falls back to archives if there are no CSV files. Bookings are repaired rather than dropped,
    then profiled and loaded into a star schema with an hourly time dimension. Per-file column,
    record and malformed record counts are written to the ``file_summary`` table. Returns the
    row count of each output.
    """
    store = Store(spark, output)
    csv = open_csv_files(spark, folder, recursive=True, or_archives=True)
    parsed = all_columns(csv, generic_name, GENERIC_FIELDS).saved()
    raw_df = parsed.table.drop(*csv.origin, *POSITION)
    with store.transaction() as transaction:
        staged_df = transaction.replace(
            STAGING_TABLE, repair_raw_bookings(raw_df, clip_quantiles)
        )
        run_concurrently(
            spark,
            lambda: rebuild_star(
                staged_df.select(*GENERIC_FIELDS), transaction, stable_ids=True
            ),
            lambda: transaction.replace(
                QUALITY_REPORT_TABLE, build_quality_report(staged_df)
            ),
            lambda: transaction.replace(FILE_SUMMARY, csv.summary(parsed)),
            lambda: transaction.replace(MALFORMED, parsed.malformed),
        )
    register_views(store.snapshot())

    with store.transaction() as transaction:
        facts_df = transaction.read(FACTS)
        time_dim_df = transaction.read(TIMES)
        (_, demand_accuracy), (_, trip_accuracy) = run_concurrently(
            spark,
            lambda: forecasts.publish_ridge_forecast(
                build_fact_series(facts_df), transaction, horizon
            ),
            lambda: predictions.publish_warehouse_predictions(
                facts_df, time_dim_df, transaction
            ),
        )
        _record_accuracy(transaction, {"demand": demand_accuracy, **trip_accuracy})

    snapshot = store.snapshot()
    keyed_tables = (forecasts.RIDGE_FORECAST.name, predictions.TRIP_PREDICTIONS.name)
    outputs = {
        name: snapshot.read(name)
        for name in (STAGING_TABLE, *DIMENSIONS, FACTS, *keyed_tables)
    }
    outputs[DEMAND_VIEW] = hourly_demand(facts_df, time_dim_df)
    return _union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in outputs.items()
    )

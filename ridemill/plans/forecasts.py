"""Jobs that fit demand models, forecast the next week, and measure forecast errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    zeroifnull,
)

from ridemill.errors import NotEnoughDataError
from ridemill.functions.numbers import finite_or_null
from ridemill.functions.times import add_hours, minutes_between
from ridemill.models import ridge
from ridemill.models.demand import fit_demand_forest, forecast_recursively
from ridemill.models.forest import FULL_FOREST
from ridemill.models.large_forest import fit_large_forest
from ridemill.models.metrics import Accuracy, report_accuracy
from ridemill.operators.ranking import get_latest_per_key
from ridemill.operators.series import (
    DAY,
    FEATURES,
    WEEK,
    generate_future_hours,
    build_imputed_features,
    compute_tail_stats,
    build_training_rows,
)
from ridemill.plans.demand import (
    rename_series_to_zone,
    load_clean_trip_demand,
    load_warehouse_demand,
    load_zone_demand,
)
from ridemill.plans.registry import job
from ridemill.scratch import checkpoint
from ridemill.session import run_concurrently
from ridemill.sources.keyed import KeyedTable, bucket_by_month
from ridemill.sources.store import Store, Transaction
from ridemill.sources.tables import read_table

FOREST_FORECAST = KeyedTable("hourly_demand_pred", ["ts_hour"])
RIDGE_FORECAST = KeyedTable("hourly_demand_forecast", ["ts_hour"])
ZONE_FORECAST = KeyedTable(
    "zone_demand_forecast", ["zone_name", "ts_hour"], bucket_by_month("ts_hour")
)


def publish_forest_forecast(
    series: DataFrame, transaction: Transaction, horizon: int = WEEK
) -> tuple[DataFrame, Accuracy]:
    """Fit a random forest on one series and upsert its recursive forecast of ``horizon`` hours."""
    series = checkpoint(series)
    forest = fit_demand_forest(series)
    forecast = checkpoint(
        forecast_recursively(series, forest.predict, horizon).drop("series")
    )
    FOREST_FORECAST.upsert(transaction, forecast.drop("step"))
    return forecast, forest.accuracy


def _fit_ridge(series: DataFrame) -> DataFrame:
    """Fit a tuned ridge model on one series, raising if the series is too short."""
    model = checkpoint(ridge.fit_per_series(series))
    if model.isEmpty():
        raise NotEnoughDataError(
            f"The ridge model needs {ridge.MIN_SERIES_ROWS} hours with trips"
        )
    return model


def _compute_training_accuracy(series: DataFrame, model: DataFrame) -> Accuracy:
    predictions = ridge.predict(build_training_rows(series), model)
    return report_accuracy(
        predictions, {"demand": ("trips", "trips_pred")}, "training"
    )["demand"]


def publish_ridge_forecast(
    series: DataFrame, transaction: Transaction, horizon: int = WEEK
) -> tuple[DataFrame, Accuracy]:
    """Fit a ridge model on one series and upsert its forecast as integer trip counts."""
    series = checkpoint(series)
    model = _fit_ridge(series)
    forecast = checkpoint(
        ridge.forecast_directly(series, model, horizon).drop("series", "alpha")
    )
    floored_trips = floor("trips_pred").cast("int").alias("trips_pred")
    RIDGE_FORECAST.upsert(transaction, forecast.select("ts_hour", floored_trips))
    return forecast, _compute_training_accuracy(series, model)


def _publish_zone_forecast(forecast: DataFrame, store: Store) -> DataFrame:
    forecast = checkpoint(rename_series_to_zone(forecast))
    with store.transaction() as transaction:
        ZONE_FORECAST.upsert(
            transaction, forecast.select(*ZONE_FORECAST.key, "trips_pred")
        )
    return forecast


@job
def forecast_demand_forest(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = WEEK
) -> DataFrame:
    """Forecast next week's hourly citywide demand with a random forest and upsert the result."""
    series = load_clean_trip_demand(spark, data_dir)
    with Store(spark, output).transaction() as transaction:
        forecast, _ = publish_forest_forecast(series, transaction, horizon)
    return forecast


@job
def demand_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's hourly demand predictions with its holdout metrics."""
    forest = fit_demand_forest(load_clean_trip_demand(spark, data_dir))
    _, mae, r2 = forest.accuracy
    # R squared is undefined for a single test hour, so score it like a constant target.
    metrics = {"mae": lit(mae), "r2": lit(float(mae == 0) if r2 is None else r2)}
    return forest.scored.select(
        "ts_hour", "trips", "is_test", "trips_pred"
    ).withColumns(metrics)


@job
def forecast_demand_ridge(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = WEEK
) -> DataFrame:
    """Build next week's direct ridge forecast from the warehouse and upsert integer trip counts."""
    series = load_warehouse_demand(spark, data_dir)
    store = Store(spark, output)
    with store.transaction() as transaction:
        forecast, _ = publish_ridge_forecast(series, transaction, horizon)
    stored = store.read(RIDGE_FORECAST.name).withColumnRenamed(
        "trips_pred", "trips_stored"
    )
    return forecast.join(stored, "ts_hour")


@job
def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate alpha with five-fold time-series cross-validation and flag the best."""
    model = _fit_ridge(load_warehouse_demand(spark, data_dir))
    scores = model.select("alpha", posexplode("mean_r2").alias("alpha_no", "mean_r2"))
    candidate = get(lit(list(ridge.ALPHAS)), "alpha_no")
    is_best = candidate == col("alpha")
    return scores.select(
        "alpha_no", candidate.alias("alpha"), "mean_r2", is_best.alias("is_best")
    )


@job
def ridge_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned ridge model's coefficients, scaling statistics and training metrics."""
    series = checkpoint(load_warehouse_demand(spark, data_dir))
    model = _fit_ridge(series)
    accuracy = _compute_training_accuracy(series, model)
    terms = posexplode(lit([*FEATURES, "intercept"])).alias("index", "term")
    return model.select("*", terms).select(
        "term",
        coalesce(get("weights", "index"), "intercept").alias("weight"),
        get("means", "index").alias("feature_mean"),
        get("deviations", "index").alias("feature_std"),
        "alpha",
        lit(accuracy.mae).alias("mae"),
        lit(accuracy.r2).alias("r2"),
    )


@job
def zone_forecast_forest(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = WEEK
) -> DataFrame:
    """Recursively forecast next week's demand per zone with one shared random forest."""
    series = checkpoint(load_zone_demand(spark, data_dir))
    predict = fit_large_forest(
        checkpoint(build_imputed_features(series)), FEATURES, "trips", FULL_FOREST
    )
    forecast = forecast_recursively(series, predict, horizon)
    return _publish_zone_forecast(forecast, Store(spark, output))


@job
def zone_forecast_ridge(
    spark: SparkSession, data_dir: str, output: str | None = None, horizon: int = WEEK
) -> DataFrame:
    """Forecast with one ridge model per zone, falling back to the recent mean for sparse zones."""
    series = checkpoint(load_zone_demand(spark, data_dir))
    models = checkpoint(ridge.fit_per_series(series))
    fallback_hours = generate_future_hours(
        compute_tail_stats(series).join(models, "series", "left_anti"), horizon
    )
    fallback = fallback_hours.select(
        "series", "ts_hour", "step", col("recent_mean").alias("trips_pred")
    )
    ridge_forecast = ridge.forecast_directly(
        series.join(models, "series", "left_semi"), models, horizon
    )
    forecast = ridge_forecast.unionByName(fallback, allowMissingColumns=True)
    return _publish_zone_forecast(forecast, Store(spark, output))


@job
def zone_forecast_recursive(
    spark: SparkSession, data_dir: str, horizon: int = WEEK
) -> DataFrame:
    """Recursively forecast next week's demand per zone with one shared ridge model."""
    series = checkpoint(load_zone_demand(spark, data_dir))
    model = ridge.fit_shared(build_imputed_features(series))
    return rename_series_to_zone(forecast_recursively(series, model.predict, horizon))


@job
def backtest_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest, ridge and seasonal naive models on a held-out final week."""
    series = checkpoint(load_warehouse_demand(spark, data_dir))
    cutoff = series.agg(add_hours(F.max("ts_hour"), -WEEK)).scalar()
    history = checkpoint(series.filter(col("ts_hour") <= cutoff))
    ridge_model, forest = run_concurrently(
        spark, lambda: _fit_ridge(history), lambda: fit_demand_forest(history)
    )
    ridge_forecast = ridge.forecast_directly(history, ridge_model)
    forest_forecast = forecast_recursively(history, forest.predict)
    naive_forecast = history.withColumn("ts_hour", add_hours(col("ts_hour"), WEEK))

    comparison = checkpoint(
        ridge_forecast.selectExpr("ts_hour", "step", "trips_pred AS ridge_pred")
        .join(
            forest_forecast.selectExpr("ts_hour", "trips_pred AS forest_pred"),
            "ts_hour",
        )
        .join(
            naive_forecast.selectExpr("ts_hour", "trips AS naive_pred"),
            "ts_hour",
            "left",
        )
        .join(series, "ts_hour", "left")
        .fillna(0, ["trips", "naive_pred"])
        .select("ts_hour", "step", "trips", "naive_pred", "ridge_pred", "forest_pred")
    )
    column_pairs = {
        model: ("trips", f"{model}_pred") for model in ("naive", "ridge", "forest")
    }
    report_accuracy(comparison, column_pairs, "backtest")
    return comparison


@job
def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare past zone forecasts with actual demand, by run and lead time in days."""
    key_columns = list(ZONE_FORECAST.key)
    batches = read_table(spark, data_dir, "forecast_batches").dropna(subset=key_columns)
    predicted = col("trips_pred")
    actual = zeroifnull("trips")
    lead_minutes = minutes_between(col("origin_hour"), col("ts_hour"))
    return (
        get_latest_per_key(batches, ["run_no", *key_columns], ["write_id"])
        .filter(isnotnull(finite_or_null(predicted)) & (lead_minutes > 0))
        .join(
            rename_series_to_zone(load_zone_demand(spark, data_dir)),
            key_columns,
            "left",
        )
        .groupBy(
            "run_no", ceil(lead_minutes / (60 * DAY)).cast("int").alias("lead_day")
        )
        .agg(
            count("*").alias("n_forecasts"),
            F.sum(actual).alias("actual_trips"),
            F.sum(predicted).alias("predicted_trips"),
            avg(F.abs(actual - predicted)).alias("mae"),
        )
    )

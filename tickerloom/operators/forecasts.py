"""Generate, serve and evaluate ARIMA and SARIMA forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    try_divide,
    when,
)

from tickerloom.functions.json import json_record
from tickerloom.operators import arima, sarima
from tickerloom.operators.rows import distinct_tickers, drop_nulls, last_per_key

MODEL_COLUMNS = ["arima_forecast", "sarima_forecast"]
RUN_ORDER = ["created_at", *MODEL_COLUMNS]
# Ordered from simplest to most complex; ties go to the simpler model.
CANDIDATE_MODELS = ("naive", "arima", "sarima", "trees")


def forecast_both(series: DataFrame) -> DataFrame:
    """Return each model's next-close forecast and status per ticker from `build_close_series`."""
    equations = arima.normal_equations(
        series, arima.ORDER, sarima.collect_sorted_closes()
    )
    arima_forecasts = arima.with_forecast(equations).withColumnRenamed(
        "status", "arima_status"
    )
    return sarima.fit_closes(arima_forecasts).select(
        *(
            "ticker",
            "forecast_date",
            "arima_forecast",
            "arima_status",
            "sarima_forecast",
        ),
        col("status").alias("sarima_status"),
    )


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return each ticker's stored forecast for the latest date, from the latest run."""
    keyed = drop_nulls(forecasts, "ticker")
    return last_per_key(keyed, ["ticker"], ["forecast_date", *RUN_ORDER])


def with_json_record(forecasts: DataFrame) -> DataFrame:
    """Add `record_json`, the serialized forecast served to applications."""
    record = json_record("ticker", col("forecast_date").alias("date"), *MODEL_COLUMNS)
    return forecasts.withColumn("record_json", record)


def lookup_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return one row per requested ticker, with a `found` flag and its latest forecast, if any."""
    latest = latest_forecasts(forecasts).withColumn("found", lit(True))
    results = (
        distinct_tickers(requests).join(latest, "ticker", "left").fillna(False, "found")
    )
    return results.select("ticker", "found", "forecast_date", *MODEL_COLUMNS)


def forecast_accuracy(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each model's MAE per ticker against the first close on or after the forecast date.

    The as-of join unions forecasts and closes (at most one of each per date) and backfills the
    closes, avoiding a range join. For example, a Saturday forecast is matched to Monday's close.
    """
    key = ["ticker", "forecast_date"]
    latest = last_per_key(drop_nulls(forecasts, *key), key, RUN_ORDER)
    combined = latest.select(
        "ticker", col("forecast_date").alias("trade_date"), *MODEL_COLUMNS
    )
    combined = combined.unionByName(series, allowMissingColumns=True)
    backfill_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("trade_date"), asc_nulls_last("close_price"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    actual = col("actual")
    return (
        combined.withColumn(
            "actual", last("close_price", ignorenulls=True).over(backfill_window)
        )
        .filter(col("close_price").isNull() & actual.isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("n_forecasts"),
            avg(F.abs(col("arima_forecast") - actual)).alias("arima_mae"),
            avg(F.abs(col("sarima_forecast") - actual)).alias("sarima_mae"),
        )
    )


def compare_models(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Pick each group's `best_model` by mean absolute error relative to the day's close.

    `improvement` is the tree model's relative error reduction over ARIMA, or null if ARIMA's error
    is zero.
    """
    abs_errors = {
        name: F.abs(col(f"{name}_close") - col("next_close"))
        for name in CANDIDATE_MODELS
    }
    metrics = predictions.groupBy(*group_cols).agg(
        count("*").alias("n_tested"),
        *(
            avg(abs_errors[name] / col("close_price")).alias(f"{name}_error")
            for name in CANDIDATE_MODELS
        ),
    )
    min_error = least(*(f"{name}_error" for name in CANDIDATE_MODELS))
    best = coalesce(
        *(when(col(f"{name}_error") == min_error, name) for name in CANDIDATE_MODELS)
    )
    improvement = 1 - try_divide("trees_error", "arima_error")
    return metrics.withColumns({"best_model": best, "improvement": improvement})

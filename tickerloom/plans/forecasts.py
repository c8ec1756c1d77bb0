"""Queries that generate, store, serve and evaluate next-close forecasts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickerloom.jobs import forecasting
from tickerloom.jobs.benchmark import benchmark_models
from tickerloom.operators import arima, forecasts, predictors, sarima
from tickerloom.operators.insights import yearly_sentiment
from tickerloom.operators.prices import build_close_series, build_positive_close_series
from tickerloom.operators.rows import ALL_TICKERS, filter_ticker
from tickerloom.plans.context import (
    EVENING_RUN,
    HOLDOUT_START,
    read_text_table,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from tickerloom.plans.prices import CLOSE_SERIES_SQL
from tickerloom.runtime import make_unique_path, materialize, run_concurrently
from tickerloom.sources.files import read_table
from tickerloom.streaming.aggregates import stream_predictions
from tickerloom.streaming.arrivals import replay


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices_daily")


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next close with ARIMA(5,1,0) fitted on its full history."""
    return arima.arima_forecast(build_close_series(_read_prices(spark, data_dir)))


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next close with SARIMA, using a seasonal period of 12 rows."""
    return sarima.sarima_forecast(build_close_series(_read_prices(spark, data_dir)))


def arima_backtest(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Compare each ticker's one-step ARIMA holdout errors with a naive baseline."""
    return arima.arima_backtest(
        build_close_series(_read_prices(spark, data_dir)), holdout_start
    )


def sarima_backtest(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Backtest SARIMA on the holdout set for comparison with `arima_backtest`."""
    return sarima.sarima_backtest(
        build_close_series(_read_prices(spark, data_dir)), holdout_start
    )


def forecast_all_append(
    spark: SparkSession, data_dir: str, run_time: datetime = EVENING_RUN
) -> DataFrame:
    """Append evening forecasts for tracked tickers and return them with stored row counts."""
    warehouse = create_seeded_warehouse(spark, data_dir, "forecasts")
    universe = read_table(spark, data_dir, "universe")
    appended = forecasting.append_forecasts(
        warehouse, _read_prices(spark, data_dir), universe, run_time
    )
    stored = warehouse.forecasts.read()
    row_counts = stored.groupBy("ticker").agg(count("*").alias("table_rows"))
    return appended.select(*stored.columns, "arima_status", "sarima_status").join(
        row_counts, "ticker"
    )


def forecast_all_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on every ticker, overwrite the stored forecasts, and return the new ones."""
    warehouse = create_seeded_warehouse(spark, data_dir, "forecasts")
    n_written = forecasting.overwrite_forecasts(
        warehouse, _read_prices(spark, data_dir)
    )
    stored = warehouse.forecasts.read().drop("created_at")
    return stored if n_written else stored.limit(0)


def forecast_train_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored forecasts, then serve a request for every tracked ticker."""
    warehouse = create_seeded_warehouse(spark, data_dir, "forecasts")
    universe = read_table(spark, data_dir, "universe")
    return forecasting.train_and_serve(
        warehouse, _read_prices(spark, data_dir), universe
    )


def latest_forecast(
    spark: SparkSession, data_dir: str, ticker: str = ALL_TICKERS
) -> DataFrame:
    """Return the latest stored forecast for one ticker or 'All', as columns and a JSON record."""
    stored = filter_ticker(read_table(spark, data_dir, "forecasts"), ticker)
    return forecasts.with_json_record(forecasts.latest_forecasts(stored))


LATEST_RUN_ORDER_SQL = """
    created_at DESC NULLS LAST, arima_forecast DESC NULLS LAST, sarima_forecast DESC NULLS LAST"""
LATEST_FORECASTS_SQL = f"""
    SELECT *, CAST(json_object('ticker', ticker, 'date', forecast_date,
                               'arima_forecast', arima_forecast,
                               'sarima_forecast', sarima_forecast) AS VARCHAR) AS record_json
    FROM forecasts WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY forecast_date DESC NULLS LAST, {LATEST_RUN_ORDER_SQL}) = 1"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ticker errors of stored ARIMA and SARIMA forecasts against actual closes."""
    stored = read_table(spark, data_dir, "forecasts")
    return forecasts.forecast_accuracy(
        stored, build_close_series(_read_prices(spark, data_dir))
    )


FORECAST_ERRORS_SQL = f"""
    WITH final AS (
        SELECT * FROM forecasts WHERE forecast_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY ticker, forecast_date ORDER BY {LATEST_RUN_ORDER_SQL}) = 1)
    SELECT final.ticker, count(*) AS n_forecasts,
           avg(abs(arima_forecast - close_price)) AS arima_mae,
           avg(abs(sarima_forecast - close_price)) AS sarima_mae
    FROM final ASOF JOIN ({CLOSE_SERIES_SQL}) closes
      ON final.ticker = closes.ticker AND forecast_date <= trade_date
    GROUP BY final.ticker"""


def price_direction_logit(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a logistic model, then predict the probability of a rise per holdout day."""
    train_df, holdout_df = _build_train_holdout_split(
        spark, data_dir, _compute_report_sentiment(spark, data_dir), holdout_start
    )
    model_path = make_unique_path(spark, "direction-model")
    predictors.train_direction_model(train_df, model_path)
    return predictors.predict_direction(holdout_df, model_path)


def price_boosted_trees(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save gradient-boosted trees, then predict the next close per holdout day."""
    train_df, holdout_df = _build_train_holdout_split(
        spark, data_dir, _compute_report_sentiment(spark, data_dir), holdout_start
    )
    model_path = make_unique_path(spark, "close-model")
    predictors.train_close_model(train_df, model_path)
    return predictors.predict_close(holdout_df, model_path)


def price_model_benchmark(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Compare per-ticker holdout errors of GBT, ARIMA, SARIMA and a last-close baseline."""
    inputs = _read_prices(spark, data_dir), _compute_report_sentiment(spark, data_dir)
    return benchmark_models(
        *inputs, holdout_start, make_unique_path(spark, "models")
    ).per_ticker.select(
        "ticker",
        col("n_tested").cast("int"),
        *(f"{name}_error" for name in forecasts.CANDIDATE_MODELS),
        *("sarima_coefficients", "best_model", "improvement"),
    )


def serve_price_predictions(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the direction and close models, stream all prices, and return predictions."""
    sentiment = materialize(
        _compute_report_sentiment(spark, data_dir), "report-sentiment"
    )
    train_df, _ = _build_train_holdout_split(spark, data_dir, sentiment, holdout_start)
    model_paths = [
        make_unique_path(spark, name) for name in ("direction-model", "close-model")
    ]
    trainers = (predictors.train_direction_model, predictors.train_close_model)
    run_concurrently(
        spark,
        [partial(train, train_df, path) for train, path in zip(trainers, model_paths)],
    )

    warehouse = create_scratch_warehouse(spark)
    replay(
        _read_prices(spark, data_dir),
        "trade_date",
        lambda source: stream_predictions(
            warehouse, source, *model_paths, sentiment, holdout_start
        ),
    )
    return warehouse.price_predictions.read()


def _compute_report_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    sections = read_text_table(spark, data_dir, "filings")
    return yearly_sentiment(sections, read_table(spark, data_dir, "lexicon"))


def _build_train_holdout_split(
    spark: SparkSession, data_dir: str, sentiment: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    examples = predictors.build_examples(
        build_positive_close_series(_read_prices(spark, data_dir)), sentiment
    )
    return predictors.split_examples(materialize(examples, "examples"), holdout_start)

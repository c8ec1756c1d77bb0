"""Benchmark all next-close models on the same holdout period."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.jobs.steps import step
from tickerloom.operators import predictors
from tickerloom.operators.arima import arima_predictions
from tickerloom.operators.forecasts import compare_models
from tickerloom.operators.prices import build_positive_close_series
from tickerloom.operators.rows import drop_nulls
from tickerloom.operators.sarima import sarima_predictions
from tickerloom.runtime import materialize
from tickerloom.sources.files import read_files, write_files

TICKER_DATE_KEY = ["ticker", "trade_date"]


class Benchmark(NamedTuple):
    """Model `predictions` with the actual closes, plus `per_ticker` and `overall` error metrics."""

    predictions: DataFrame
    per_ticker: DataFrame
    overall: DataFrame


def benchmark_models(
    prices: DataFrame, yearly_sentiment: DataFrame, holdout_start: date, folder: str
) -> Benchmark:
    """Fit boosted trees, ARIMA and SARIMA on data before `holdout_start` and evaluate on the rest.

    Each model predicts one step ahead from the actual closes, without refitting. The naive
    baseline predicts the last close, as does any time-series model that could not be fitted. The
    three result tables and the tree model are written to new subdirectories of `folder`.
    """

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        write_files(df, f"{folder}/{name}")
        return read_files(prices.sparkSession, f"{folder}/{name}", df.schema)

    with step("train"):
        features = predictors.build_daily_features(
            build_positive_close_series(prices), yearly_sentiment
        )
        daily_features = materialize(features, "days")
        model_path = f"{folder}/trees"
        examples = drop_nulls(daily_features, "next_close")
        train_df, holdout_df = predictors.split_examples(examples, holdout_start)
        predictors.train_close_model(train_df, model_path)
    with step("predict"):
        close_series = daily_features.select(*TICKER_DATE_KEY, "close_price")
        joined_predictions = (
            predictors.predict_close(holdout_df, model_path)
            .withColumnRenamed("predicted_close", "trees_close")
            .withColumn("naive_close", col("close_price"))
            .join(arima_predictions(close_series, holdout_start), TICKER_DATE_KEY)
            .join(sarima_predictions(close_series, holdout_start), TICKER_DATE_KEY)
        )
        predictions = write_and_reload("predictions", joined_predictions)
    with step("compare"):
        per_ticker = compare_models(predictions, "ticker", "sarima_coefficients")
        overall = compare_models(predictions)
        return Benchmark(
            predictions,
            write_and_reload("per_ticker", per_ticker),
            write_and_reload("overall", overall),
        )

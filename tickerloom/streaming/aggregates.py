"""Streaming queries that incrementally update daily sentiment, forecasts and predictions.

Each micro-batch appends its records to a history table and upserts only the affected results.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import clock_literal, time_to_date
from tickerloom.operators.arima import extend_equations, with_forecast
from tickerloom.operators.insights import aggregate_daily_scores, score_headlines
from tickerloom.operators.predictors import (
    CloseModel,
    DirectionModel,
    compute_running_returns,
    build_series_states,
    with_features,
)
from tickerloom.operators.prices import build_close_series, build_positive_close_series
from tickerloom.operators.rows import first_per_key
from tickerloom.runtime import materialize, run_concurrently, repartition_if_small
from tickerloom.sources import schemas
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.arrivals import Arrivals


def stream_daily_sentiment(
    warehouse: Warehouse, arrivals: Arrivals, lexicon: DataFrame
) -> StreamingQuery:
    """Incrementally update `daily_sentiment` from headlines that may arrive out of order.

    Averages for affected dates are recomputed from the stored scores, which are unique by
    `news_id`, so duplicates are not double-counted.
    """

    def process_batch(news: DataFrame) -> None:
        scores = score_headlines(repartition_if_small(news, "news_id"), lexicon)
        deduplicated = first_per_key(
            scores, ["news_id"], ["news_date", "ticker", "sentiment"]
        )
        warehouse.headline_scores.append_increment(deduplicated)
        affected_keys = news.select(
            "ticker", time_to_date("news_time").alias("news_date")
        )
        affected_scores = warehouse.headline_scores.matching(
            affected_keys, affected_keys.columns
        )
        warehouse.daily_sentiment.upsert(aggregate_daily_scores(affected_scores))

    return arrivals.follow(warehouse, "daily_sentiment", schemas.NEWS, process_batch)


def stream_forecasts(warehouse: Warehouse, arrivals: Arrivals) -> StreamingQuery:
    """Maintain one ARIMA forecast per ticker in `live_forecasts` as prices arrive in any order.

    Newer closes incrementally update the ticker's stored sums, at a cost independent of its history
    length. The sums are recomputed from full history only for tickers with late or replayed data.
    """
    history_table = warehouse.close_history
    forecast_table = warehouse.live_forecasts

    def process_batch(prices: DataFrame) -> None:
        # No duplicate check is needed here, since a series keeps only the maximum close per date.
        closes = history_table.append(build_close_series(prices))
        first_dates = closes.groupBy("ticker").agg(
            F.min("trade_date").alias("first_date")
        )
        ticker_states = materialize(
            forecast_table.matching(closes, forecast_table.key).join(
                first_dates, "ticker"
            ),
            "known-series",
        )
        to_recompute = ticker_states.filter("first_date <= last_date")
        if not to_recompute.isEmpty():
            closes = build_close_series(
                closes.unionByName(history_table.matching(to_recompute, ["ticker"]))
            )
        forecast_table.upsert(
            with_forecast(
                extend_equations(ticker_states.filter("first_date > last_date"), closes)
            )
        )

    return arrivals.follow(warehouse, "forecasts", schemas.PRICES_DAILY, process_batch)


def stream_predictions(
    warehouse: Warehouse,
    arrivals: Arrivals,
    direction_model_path: str,
    close_model_path: str,
    yearly_sentiment: DataFrame,
    start_date: date,
) -> StreamingQuery:
    """Incrementally update `price_predictions` from `start_date` onward using two saved models.

    Prices may arrive out of order. A close affects the features for its date and all later dates,
    so each micro-batch rescores only those dates for its own tickers. The models are never refitted.

    Newer closes resume from the ticker's row in `served_states`, at a cost independent of its
    history length. History is read only for tickers with late or replayed data, or no stored state.
    """
    direction_model = DirectionModel(warehouse.spark, direction_model_path)
    close_model = CloseModel(warehouse.spark, close_model_path)
    history_table = warehouse.served_closes
    state_table = warehouse.served_states
    is_incremental = coalesce(col("first_date") > col("last_date"), lit(False))
    needs_scoring = col("trade_date") >= greatest(
        "first_date", clock_literal(start_date)
    )

    def process_batch(prices: DataFrame) -> None:
        closes = history_table.append(build_positive_close_series(prices))
        first_dates = closes.groupBy("ticker").agg(
            F.min("trade_date").alias("first_date")
        )
        stored_states = state_table.matching(closes, state_table.key)
        ticker_states = materialize(
            first_dates.join(stored_states, "ticker", "left"), "known-series"
        )
        if not (to_recompute := ticker_states.filter(~is_incremental)).isEmpty():
            closes = build_positive_close_series(
                closes.unionByName(history_table.matching(to_recompute, ["ticker"]))
            )
        returns = materialize(
            compute_running_returns(closes, ticker_states.filter(is_incremental)),
            "returns",
        )
        features = with_features(
            returns.join(first_dates, "ticker").filter(needs_scoring), yearly_sentiment
        )
        # If only the state write succeeds, the batch is replayed and handled as late data.
        run_concurrently(
            warehouse.spark,
            [
                lambda: warehouse.price_predictions.upsert(
                    close_model.score(direction_model.score(features))
                ),
                lambda: state_table.upsert(build_series_states(returns)),
            ],
        )

    return arrivals.follow(
        warehouse, "predictions", schemas.PRICES_DAILY, process_batch
    )

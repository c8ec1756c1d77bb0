from datetime import date

import numpy as np
import pytest

from tests import odd_tables
from tests.support import (
    assert_rows_equal,
    fail,
    frame,
    rows,
    run_sql,
    sql_rows,
    write_tables,
)
from tickerloom.operators import predictors
from tickerloom.operators.predictors import FEATURES, build_examples
from tickerloom.operators.prices import build_positive_close_series
from tickerloom.plans import forecasts
from tickerloom.plans.prices import CLOSE_SERIES_SQL
from tickerloom.sources import schemas
from tickerloom.streaming.aggregates import stream_predictions

EXAMPLES_SQL = f"""
    SELECT *, lead(close_price) OVER w AS next_close, lead(trade_date) OVER w AS next_date
    FROM ({CLOSE_SERIES_SQL}) WHERE close_price > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""
HOLDOUT_SQL = (
    f"FROM ({EXAMPLES_SQL}) WHERE trade_date >= '2024-01-01' AND next_close IS NOT NULL"
)
YEARLY_SENTIMENT_SCHEMA = "ticker string, filing_year int, sentiment double"


def assert_every_example_is_predicted(spark, folder: str) -> None:
    direction_predictions = rows(forecasts.price_direction_logit(spark, folder))
    expected = run_sql(
        folder, f"SELECT ticker, trade_date, next_close > close_price {HOLDOUT_SQL}"
    )
    assert_rows_equal([row[:3] for row in direction_predictions], expected)
    assert all(0 < row[3] < 1 for row in direction_predictions)

    close_predictions = rows(forecasts.price_boosted_trees(spark, folder))
    expected = run_sql(folder, f"SELECT * EXCLUDE (next_date) {HOLDOUT_SQL}")
    assert_rows_equal([row[:4] for row in close_predictions], expected)
    assert all(0 < row[4] < np.inf for row in close_predictions)


def test_predicts_every_holdout_example(spark, data_dir):
    assert_every_example_is_predicted(spark, data_dir)


@pytest.mark.parametrize("first", [date(2024, 1, 1), date(2023, 12, 30)])
def test_predicts_all_rows_with_zero_or_one_training_example(spark, tmp_path, first):
    prices = odd_tables.walk("NEW", first, days=6, seed=0)
    assert_every_example_is_predicted(
        spark, write_tables(tmp_path, prices_daily=prices)
    )


def test_features_do_not_leak_future_closes_or_same_year_sentiment(spark):
    prices = [row[:3] for row in odd_tables.walk("A", date(2022, 12, 1), 200, seed=0)]
    perturbed_prices = prices[:150] + [
        (ticker, day, close * 3) for ticker, day, close in prices[150:]
    ]

    def compute_features(closes, current_year_sentiment: float) -> list[tuple]:
        sentiment_df = frame(
            spark,
            YEARLY_SENTIMENT_SCHEMA,
            [("A", 2019, 0.1), ("A", 2022, 0.2), ("A", 2023, current_year_sentiment)],
        )
        examples_df = build_examples(
            frame(spark, schemas.CLOSE_HISTORY, closes), sentiment_df
        )
        return rows(examples_df.select("trade_date", *FEATURES))[:150]

    baseline = compute_features(prices, 0.3)
    assert compute_features(perturbed_prices, -0.9) == baseline
    assert {(row[0].year, row[-1]) for row in baseline} == {(2022, 0.1), (2023, 0.2)}


@pytest.mark.parametrize("size", ["medium", "large"])
def test_models_beat_naive_baselines_on_holdout(spark, request, size):
    folder = request.getfixturevalue(f"{size}_dir")
    base_rate_sql = f"""SELECT avg(CAST(next_close > close_price AS INT))
                FROM ({EXAMPLES_SQL}) WHERE next_date < '2024-01-01'"""
    base_rate = sql_rows(folder, base_rate_sql)[0][0]
    directions_pdf = forecasts.price_direction_logit(spark, folder).toPandas()

    def log_loss(p_up) -> float:
        return -np.log(np.where(directions_pdf.went_up, p_up, 1 - p_up)).mean()

    assert log_loss(directions_pdf.p_up) < log_loss(base_rate)

    closes_pdf = forecasts.price_boosted_trees(spark, folder).toPandas()

    def relative_error(predicted) -> float:
        return (
            (predicted - closes_pdf.next_close).abs() / closes_pdf.close_price
        ).mean()

    assert relative_error(closes_pdf.predicted_close) < relative_error(
        closes_pdf.close_price
    )


def test_serving_predicts_no_change_without_training_data(spark, tmp_path, caplog):
    folder = write_tables(
        tmp_path, prices_daily=odd_tables.walk("NEW", date(2024, 1, 1), 4, 0)
    )
    predictions = rows(forecasts.serve_price_predictions(spark, folder))
    assert len(predictions) == 4 and all(
        row[3:] == (0.5, row[2]) for row in predictions
    )
    assert "no training examples" in caplog.text


def test_served_predictions_cover_all_dates_and_match_batch(spark, small_dir):
    served_df = forecasts.serve_price_predictions(spark, small_dir)
    expected_sql = (
        f"FROM ({CLOSE_SERIES_SQL}) WHERE close_price > 0 AND year(trade_date) > 2023"
    )
    assert_rows_equal(
        served_df.select(served_df.columns[:3]), run_sql(small_dir, expected_sql)
    )
    batch_df = forecasts.price_direction_logit(spark, small_dir).drop("went_up")
    matched_df = served_df.join(batch_df, ["ticker", "trade_date"], "left_semi").select(
        batch_df.columns
    )
    assert_rows_equal(matched_df, batch_df, 1e-6)


def test_incremental_features_match_full_recompute(spark):
    prices = odd_tables.walk("A", date(2022, 6, 1), 260, 1)
    sentiment_df = frame(spark, YEARLY_SENTIMENT_SCHEMA, [("A", 2022, 0.4)])
    states_df = None
    actual = []
    for batch in (
        prices[:1],
        prices[1:40],
        prices[40:200],
        prices[200:201],
        prices[201:],
    ):
        closes_df = build_positive_close_series(
            frame(spark, schemas.PRICES_DAILY, batch)
        )
        returns_df = predictors.compute_running_returns(closes_df, states_df)
        features_df = predictors.with_features(returns_df, sentiment_df).select(
            "trade_date", *FEATURES
        )
        actual += rows(features_df)[-len(batch) :]
        (state,) = predictors.build_series_states(returns_df).collect()
        assert len(state.last_closes) == min(len(actual), predictors.LOOKBACK)
        states_df = spark.createDataFrame([state], schemas.SERIES_STATES)
    full_series_df = build_positive_close_series(
        frame(spark, schemas.PRICES_DAILY, prices)
    )
    expected_df = predictors.build_daily_features(full_series_df, sentiment_df).select(
        "trade_date", *FEATURES
    )
    assert_rows_equal(actual, expected_df)

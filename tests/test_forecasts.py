import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from tests import brute_force, odd_tables
from tests.support import assert_rows_equal, fail, frame, rows, sql_rows, write_tables
from tickerloom.jobs import forecasting
from tickerloom.jobs.steps import StepFailed
from tickerloom.operators.arima import arima_forecast
from tickerloom.operators.sarima import sarima_forecast
from tickerloom.plans import forecasts
from tickerloom.plans.context import EVENING_RUN, HOLDOUT_START, TRACKED_SQL
from tickerloom.plans.prices import LAST_TWO_YEARS_SQL
from tickerloom.sources import schemas
from tickerloom.sources.files import read_table

DAY = timedelta(days=1)


def make_close_history_df(spark, **closes_by_ticker):
    records = [
        (ticker, date(2000, 1, 1) + n * DAY, float(close))
        for ticker, closes in closes_by_ticker.items()
        for n, close in enumerate(closes)
    ]
    return frame(spark, schemas.CLOSE_HISTORY, records)


def run_both_models(spark, records) -> dict[str, tuple]:
    """Run ARIMA and SARIMA separately and return the date, forecasts and statuses by ticker."""
    history_df = frame(spark, schemas.CLOSE_HISTORY, records)
    pairs = zip(
        rows(arima_forecast(history_df)), rows(sarima_forecast(history_df)), strict=True
    )
    return {a[0]: (a[1], a[3], s[3], a[-1], s[-1]) for a, s in pairs}


def holdout_metrics(closes, predictions) -> tuple:
    n_train = len(closes) - len(predictions)
    errors = np.subtract(closes[n_train:], predictions)
    naive_errors = np.diff(closes[n_train - 1 :])
    metrics = (
        np.abs(errors).mean(),
        np.sqrt((errors**2).mean()),
        np.abs(naive_errors).mean(),
    )
    return (n_train, len(predictions), *metrics)


def test_arima_matches_direct_least_squares_fit(spark, data_dir):
    expected = []
    for ticker, history in brute_force.close_series(data_dir).items():
        closes = [close for _, close in history]
        fit = brute_force.arima_coefficients(closes)
        outcome = (
            brute_force.arima_next(closes, fit),
            "fallback" if fit is None else "ok",
        )
        expected.append((ticker, history[-1][0] + DAY, len(history), *outcome))
    assert_rows_equal(forecasts.arima_forecast(spark, data_dir), expected, 1e-8)


def test_unfittable_series_fall_back_without_affecting_others(spark):
    noise = np.random.default_rng(0).normal(50, 1, 40)
    short_series = {f"n{length}": noise[:length] for length in (1, 10, 11, 26, 27)}
    history_df = make_close_history_df(
        spark, line=range(40), flat=[3] * 40, huge=noise * 1e300, **short_series
    )
    expected = {arima_forecast: {"n11", "n26", "n27"}, sarima_forecast: {"n27", "huge"}}
    for model, fitted_tickers in expected.items():
        result = rows(model(history_df))
        assert {row[0] for row in result if row[-1] == "ok"} == fitted_tickers
        assert len(result) == 8 and all(math.isfinite(row[3]) for row in result)
        assert [row[3] for row in result if row[0] in ("flat", "line")] == [3.0, 39.0]


def test_arima_backtest_matches_one_step_ahead_predictions(spark, data_dir):
    expected = []
    for ticker, history in brute_force.close_series(data_dir).items():
        closes = np.array([close for _, close in history])
        n_train = sum(day < HOLDOUT_START for day, _ in history)
        fit, holdout_indices = brute_force.arima_coefficients(closes[:n_train]), range(
            n_train, len(history)
        )
        if fit is not None and holdout_indices:
            predictions = [
                brute_force.arima_next(closes[:t], fit) for t in holdout_indices
            ]
            expected.append((ticker, *holdout_metrics(closes, predictions)))
    assert_rows_equal(forecasts.arima_backtest(spark, data_dir), expected, 1e-7)


def test_sarima_converges_to_local_minimum_and_forecast_matches_coefficients(
    spark, data_dir
):
    series = brute_force.close_series(data_dir)
    result = rows(forecasts.sarima_forecast(spark, data_dir))
    assert [row[:3] for row in result] == [
        (t, d[-1][0] + DAY, len(d)) for t, d in series.items()
    ]
    for ticker, _, _, forecast, *coefficients, css, status in result:
        closes = [close for _, close in series[ticker]]
        baseline_css = (
            brute_force.sarima_css_and_forecast(closes, 0, 0, 0, 0)[0]
            if len(closes) > 26
            else 0
        )
        if baseline_css < 1e-18:
            assert (forecast, *coefficients, css, status) == (
                closes[-1],
                *[None] * 5,
                "fallback",
            )
            continue
        assert (
            status == "ok"
            and max(map(abs, coefficients)) <= 0.99
            and css <= baseline_css
        )
        recomputed = brute_force.sarima_css_and_forecast(closes, *coefficients)
        assert (css, forecast) == pytest.approx(recomputed)
        for axis, step in product(np.eye(4), (0.01, -0.01)):
            perturbed = np.clip(coefficients + axis * step, -0.99, 0.99)
            assert (
                brute_force.sarima_css_and_forecast(closes, *perturbed)[0]
                >= css * 0.9999
            )


def test_sarima_backtest_matches_one_step_ahead_predictions(spark, odd_dir):
    series = brute_force.close_series(odd_dir)
    train_closes = {
        t: [close for day, close in history if day < HOLDOUT_START]
        for t, history in series.items()
    }
    expected = []
    for fit in (
        sarima_forecast(make_close_history_df(spark, **train_closes))
        .filter("status = 'ok'")
        .collect()
    ):
        closes, n_train = [close for _, close in series[fit.ticker]], fit.n_closes
        holdout_indices = range(n_train, len(closes))
        predictions = [
            brute_force.sarima_css_and_forecast(closes[:t], *fit[4:8])[1]
            for t in holdout_indices
        ]
        if predictions:
            expected.append((fit.ticker, *holdout_metrics(closes, predictions)))
    assert expected
    assert_rows_equal(forecasts.sarima_backtest(spark, odd_dir), expected)


def test_sarima_recovers_known_coefficients(spark):
    ar, ma, sar, sma = true_coefficients = (0.6, 0.3, -0.4, -0.5)
    e = np.random.default_rng(1).normal(size=6000)
    w = np.zeros(6000)
    y = np.zeros(6000)
    for t in range(13, 6000):
        w[t] = ar * w[t - 1] + sar * w[t - 12] - ar * sar * w[t - 13]
        w[t] += e[t] + ma * e[t - 1] + sma * e[t - 12] + ma * sma * e[t - 13]
        y[t] = w[t] + y[t - 1] + y[t - 12] - y[t - 13]
    fit = sarima_forecast(make_close_history_df(spark, A=y)).first()
    assert (fit.ar, fit.ma, fit.sar, fit.sma) == pytest.approx(
        true_coefficients, abs=0.05
    )


def test_evening_run_forecasts_tracked_tickers_with_730_day_lookback(spark, data_dir):
    recent = brute_force.close_series(
        data_dir, f"trade_date >= '2022-12-11' AND {TRACKED_SQL}"
    )
    predictions = run_both_models(
        spark, [(ticker, *row) for ticker, history in recent.items() for row in history]
    )
    existing_counts = dict(
        sql_rows(data_dir, "SELECT ticker, count(*) FROM forecasts GROUP BY ticker")
    )
    expected = [
        (t, *f[:3], EVENING_RUN, *f[3:], existing_counts.get(t, 0) + 1)
        for t, f in predictions.items()
    ]
    assert_rows_equal(forecasts.forecast_all_append(spark, data_dir), expected)


def test_evening_rerun_appends_duplicate_forecasts(spark, warehouse, odd_dir):
    inputs = [read_table(spark, odd_dir, name) for name in ("prices_daily", "universe")]
    for _ in range(2):
        inserted_df = forecasting.append_forecasts(warehouse, *inputs, EVENING_RUN)
    assert_rows_equal(
        warehouse.forecasts.read(),
        2 * rows(inserted_df.select(schemas.FORECASTS.names)),
    )


def test_retraining_overwrites_table_and_serves_new_forecasts(spark, data_dir):
    predictions = run_both_models(
        spark, [row[:3] for row in sql_rows(data_dir, LAST_TWO_YEARS_SQL)]
    )
    expected_stored = [
        (ticker, *forecast[:3]) for ticker, forecast in predictions.items()
    ]
    assert_rows_equal(forecasts.forecast_all_replace(spark, data_dir), expected_stored)

    tracked_tickers = sql_rows(
        data_dir, "SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL"
    )
    expected_served = [
        (t, t in predictions, *predictions.get(t, [None] * 3)[:3])
        for (t,) in tracked_tickers
    ]
    assert_rows_equal(forecasts.forecast_train_serve(spark, data_dir), expected_served)


def test_existing_forecasts_are_retained_when_none_are_generated(spark, tmp_path):
    existing_forecast = ("AAA", date(2024, 1, 1), 1.0, 2.0)
    input_dir = write_tables(
        tmp_path,
        universe=[("AAA", None)],
        forecasts=[(*existing_forecast, None)],
        prices_daily=odd_tables.walk("AAA", date(2024, 1, 1), days=1, seed=0),
    )
    assert forecasts.forecast_all_replace(spark, input_dir).isEmpty()
    assert rows(forecasts.forecast_train_serve(spark, input_dir)) == [
        ("AAA", True, *existing_forecast[1:])
    ]


def test_failed_training_stops_before_any_lookup(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(forecasting, "forecast_both", fail)
    with pytest.raises(StepFailed, match="train"):
        forecasts.forecast_train_serve(spark, odd_dir)

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.support import frame, sql_rows
from tickerloom.jobs.benchmark import benchmark_models
from tickerloom.operators.forecasts import CANDIDATE_MODELS
from tickerloom.plans.forecasts import price_model_benchmark
from tickerloom.sources.files import read_table

HOLDOUT_START = date(2024, 1, 1)


def series_by_ticker(data_dir: str) -> dict[str, list[tuple]]:
    series = defaultdict(list)
    statement = """SELECT ticker, trade_date, max(close_price) FROM prices_daily
                   WHERE close_price > 0 AND ticker NOT NULL AND trade_date NOT NULL GROUP BY ALL"""
    for ticker, *observation in sql_rows(data_dir, statement):
        series[ticker].append(observation)
    return series


def arima_holdout_errors(closes: np.ndarray, n_train: int) -> np.ndarray:
    diffs = np.diff(closes)
    if n_train < 11:
        return diffs[n_train:]
    lagged = np.lib.stride_tricks.sliding_window_view(diffs, 6)
    train = lagged[: n_train - 6]
    eigenvalues = np.linalg.eigvalsh(train[:, :5].T @ train[:, :5])
    if eigenvalues[0] <= 1e-9 * eigenvalues[-1]:
        return diffs[n_train:]
    weights = np.linalg.lstsq(train[:, :5], train[:, 5])[0]
    return (lagged[:, 5] - lagged[:, :5] @ weights)[n_train - 5 :]


def sarima_residuals(
    y: np.ndarray, ar: float, ma: float, sar: float, sma: float
) -> np.ndarray:
    w, e = np.zeros((2, len(y)))
    for t in range(13, len(y)):
        w[t] = y[t] - y[t - 1] - y[t - 12] + y[t - 13]
        e[t] = w[t] - ar * w[t - 1] - sar * w[t - 12] + ar * sar * w[t - 13]
        e[t] -= ma * e[t - 1] + sma * e[t - 12] + ma * sma * e[t - 13]
    return e


def test_errors_match_reference_one_step_forecasts(spark, data_dir):
    results_by_ticker = {
        row.ticker: row for row in price_model_benchmark(spark, data_dir).collect()
    }
    for ticker, series in series_by_ticker(data_dir).items():
        closes, n_train = np.array([c for _, c in series]), sum(
            day < HOLDOUT_START for day, _ in series
        )
        if len(closes) - n_train < 2:
            continue
        row = results_by_ticker.pop(ticker)
        residuals = [np.diff(closes)[n_train:], arima_holdout_errors(closes, n_train)]
        if coefficients := row.sarima_coefficients:
            fitted, baseline = (
                sarima_residuals(closes, *params) for params in (coefficients, [0] * 4)
            )
            assert (fitted[:n_train] ** 2).sum() <= (baseline[:n_train] ** 2).sum()
        else:
            assert (
                n_train < 27
                or abs(sarima_residuals(closes, 0, 0, 0, 0)[:n_train]).max() < 1e-9
            )
        residuals.append(fitted[n_train + 1 :] if coefficients else residuals[0])
        errors = [row[f"{name}_error"] for name in CANDIDATE_MODELS]
        assert errors[:3] == pytest.approx(
            [(abs(r) / closes[n_train:-1]).mean() for r in residuals]
        )
        assert (row.n_tested, row.best_model) == (
            len(residuals[0]),
            CANDIDATE_MODELS[np.argmin(errors)],
        )
        assert row.improvement == (1 - errors[3] / errors[1] if errors[1] else None)
    assert not results_by_ticker


def test_writes_all_predictions_and_overall_errors(spark, odd_dir, tmp_path):
    empty_reports = frame(spark, "ticker string, filing_year int, sentiment double", [])
    prices = read_table(spark, odd_dir, "prices_daily")
    benchmark_models(prices, empty_reports, date(2024, 1, 10), str(tmp_path))
    predictions = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    overall = spark.read.parquet(str(tmp_path / "overall")).first()
    assert predictions.trade_date.min() == date(
        2024, 1, 10
    ) and overall.n_tested == len(predictions)
    for name in CANDIDATE_MODELS:
        error = (
            (predictions[f"{name}_close"] - predictions.next_close).abs()
            / predictions.close_price
        ).mean()
        assert overall[f"{name}_error"] == pytest.approx(error)
    assert overall.improvement == 1 - overall.trees_error / overall.arima_error

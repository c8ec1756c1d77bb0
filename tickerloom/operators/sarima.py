"""Seasonal ARIMA(1,1,1)(1,1,1) per ticker, by conditional sum of squares (Box and Jenkins, 1970).

With backshift operator B, period s in rows and w = (1-B)(1-B^s) close, the residuals e satisfy

    (1 - ar B)(1 - sar B^s) w = (1 + ma B)(1 + sma B^s) e.

The moving-average terms make e recursive, which no Spark aggregate can express. Instead, Spark
collects each series (bounded at one close per date) into one row, and NumPy fits the rows in
vectorized batches.
"""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    inline,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import clock_literal, forecast_date

PERIOD = 12
COEFFICIENT_BOUND = 0.99
# A differenced series is treated as flat if all its absolute values are below this threshold.
FLAT = 1e-9
MIN_IMPROVEMENT = 1e-6
PROBE_STEPS = 0.01 * np.vstack([np.eye(4), -np.eye(4)])
# Series are padded to a multiple of LENGTH_STEP and fitted in batches of about BLOCK_VALUES values.
LENGTH_STEP, BLOCK_VALUES = 64, 1 << 17
FIT_COLUMNS = ["sarima_forecast", "ar", "ma", "sar", "sma", "css"]
ERROR_COLUMNS = ["mae", "rmse", "naive_mae"]


def sarima_forecast(series: DataFrame, period: int = PERIOD) -> DataFrame:
    """Forecast each ticker's next close, and report the fitted coefficients and their `css`.

    `series` comes from `build_close_series`. A series that is too short, or flat after
    differencing, falls back to its last close.
    """
    packed = _pack_series(
        series,
        forecast_date(F.max("trade_date")).alias("forecast_date"),
        count("*").cast("int").alias("n_closes"),
    )
    return fit_closes(packed, period)


def collect_sorted_closes() -> Column:
    """Return an aggregate that collects a series into the date-ordered array `closes`."""
    sorted_rows = sort_array(collect_list(struct("trade_date", "close_price")))
    return sorted_rows["close_price"].alias("closes")


def fit_closes(packed: DataFrame, period: int = PERIOD) -> DataFrame:
    """Fit each row's `closes` array and replace it with the `FIT_COLUMNS` and a `status`."""

    @pandas_udf(", ".join(f"{column} double" for column in FIT_COLUMNS))
    def fit(closes: pd.Series) -> pd.DataFrame:
        forecasts = [
            _forecast(*args, period) for args in zip(closes, _fit_all(closes, period))
        ]
        return pd.DataFrame(forecasts, columns=FIT_COLUMNS, dtype=float)

    fitted = (
        packed.withColumn("fit", fit("closes"))
        .select("*", "fit.*")
        .drop("closes", "fit")
    )
    return fitted.withColumn(
        "status", when(col("css").isNull(), "fallback").otherwise("ok")
    )


def sarima_backtest(
    series: DataFrame, holdout_start: date, period: int = PERIOD
) -> DataFrame:
    """Compute the same holdout metrics as `arima_backtest`, so the two models can be compared."""

    @pandas_udf(", ".join(f"{column} double" for column in ERROR_COLUMNS))
    def compute_errors(closes: pd.Series, n_train: pd.Series) -> pd.DataFrame:
        metrics = [
            _holdout_errors(*args, period)
            for args in _fit_training_prefixes(closes, n_train, period)
        ]
        return pd.DataFrame(metrics, columns=ERROR_COLUMNS, dtype=float)

    is_holdout = col("trade_date") >= clock_literal(holdout_start)
    packed = _pack_series(
        series,
        count_if(~is_holdout).cast("int").alias("n_train"),
        count_if(is_holdout).cast("int").alias("n_tested"),
    )
    tested = packed.where("n_tested > 0").withColumn(
        "errors", evaluate_once(compute_errors("closes", "n_train"))
    )
    return tested.select("ticker", "n_train", "n_tested", "errors.*").where(
        "mae IS NOT NULL"
    )


def sarima_predictions(
    series: DataFrame, holdout_start: date, period: int = PERIOD
) -> DataFrame:
    """Like `arima_predictions`, but return `sarima_close` and, if fitted, `sarima_coefficients`."""

    @pandas_udf("coefficients array<double>, expected array<double>")
    def predict(closes: pd.Series, n_train: pd.Series) -> pd.DataFrame:
        results = [
            _holdout_predictions(*args, period)
            for args in _fit_training_prefixes(closes, n_train, period)
        ]
        return pd.DataFrame(results, columns=["coefficients", "expected"], dtype=object)

    is_holdout = col("trade_date") >= clock_literal(holdout_start)
    packed = _pack_series(
        series,
        count_if(~is_holdout).alias("n_train"),
        sort_array(collect_list(when(is_holdout, col("trade_date")))).alias("dates"),
    )
    fitted = packed.where("size(dates) > 0").withColumn(
        "fit", evaluate_once(predict("closes", "n_train"))
    )
    return fitted.select(
        "ticker",
        inline(arrays_zip("dates", "fit.expected")).alias("trade_date", "sarima_close"),
        col("fit.coefficients").alias("sarima_coefficients"),
    )


def _pack_series(series: DataFrame, *aggregates: Column) -> DataFrame:
    return series.groupBy("ticker").agg(*aggregates, collect_sorted_closes())


def _fit_all(series: Iterable[np.ndarray], period: int) -> list[np.ndarray | None]:
    """Fit each series independently and return its coefficients, or None if it can't be fitted."""
    differenced = [_difference_series(closes, period) for closes in series]
    indices_by_length = defaultdict(list)
    for index, w in enumerate(differenced):
        if _can_fit(w, period):
            indices_by_length[len(w) + -len(w) % LENGTH_STEP].append(index)
    fitted = {}
    for length, indices in indices_by_length.items():
        for batch_indices in batched(indices, max(BLOCK_VALUES // length, 1)):
            batch = [differenced[index] for index in batch_indices]
            valid_mask = np.arange(length) < np.array([*map(len, batch)])[:, None]
            padded = np.zeros(valid_mask.shape)
            padded[valid_mask] = np.concatenate(batch)
            fitted.update(zip(batch_indices, _minimize_css(padded, valid_mask, period)))
    return [fitted.get(index) for index in range(len(differenced))]


def _fit_training_prefixes(
    closes: pd.Series, n_train: pd.Series, period: int
) -> Iterable[tuple]:
    """Fit each series on its first `n_train` closes and return (closes, n_train, coefficients)."""
    return zip(
        closes, n_train, _fit_all((row[:n] for row, n in zip(closes, n_train)), period)
    )


def _forecast(
    closes: np.ndarray, coefficients: np.ndarray | None, period: int
) -> list[float | None]:
    if coefficients is None:
        return [closes[-1], None, None, None, None, None]
    w = _difference_series(closes, period)
    # Append a zero as the next w: its residual is the negated one-step forecast of w.
    _, residuals = _residuals(np.append(w, 0.0), coefficients, period)
    forecast = closes[-1] + closes[-period] - closes[-period - 1] - residuals[-1]
    return [forecast, *coefficients, residuals[:-1] @ residuals[:-1]]


def _holdout_errors(
    closes: np.ndarray, n_train: int, coefficients: np.ndarray | None, period: int
) -> list[float | None]:
    if coefficients is None:
        return [None, None, None]
    w_train = _difference_series(closes[:n_train], period)
    _, residuals = _residuals(_difference_series(closes, period), coefficients, period)
    errors = residuals[len(w_train) :]
    naive_errors = np.diff(closes[n_train - 1 :])
    return [
        np.abs(errors).mean(),
        np.sqrt((errors**2).mean()),
        np.abs(naive_errors).mean(),
    ]


def _holdout_predictions(
    closes: np.ndarray, n_train: int, coefficients: np.ndarray | None, period: int
) -> tuple[np.ndarray | None, np.ndarray]:
    if coefficients is None:
        return None, closes[n_train:]
    w_train = _difference_series(closes[:n_train], period)
    # A prediction is the close minus its residual, so any placeholder works after the last close.
    extended = np.append(closes, closes[-1])
    _, residuals = _residuals(
        _difference_series(extended, period), coefficients, period
    )
    return coefficients, extended[n_train + 1 :] - residuals[len(w_train) + 1 :]


def _difference_series(closes: np.ndarray, period: int) -> np.ndarray:
    changes = np.diff(closes)
    return changes[period:] - changes[:-period]


def _can_fit(w: np.ndarray, period: int) -> bool:
    return len(w) >= period + 2 and FLAT <= np.abs(w).max() < np.inf


def _minimize_css(w: np.ndarray, valid_mask: np.ndarray, period: int) -> np.ndarray:
    """Minimize the CSS from zero coefficients until no Gauss-Newton or coordinate step improves it.

    Each row of `w` is a series optimized independently; `valid_mask` excludes its padding. A step
    must reduce the CSS by the fraction `MIN_IMPROVEMENT`, which guarantees termination. Rows are
    rescaled so that their squares don't overflow.
    """
    w = np.ldexp(w, -np.frexp(np.abs(w).max(axis=1, keepdims=True))[1])
    coefficients = np.zeros((len(w), 4))
    active = np.arange(len(w))
    filtered, residuals = w, w
    while len(active):
        start = coefficients[active]
        target_css = np.vecdot(residuals, residuals) * (1 - MIN_IMPROVEMENT)
        step = _gauss_newton_step(
            start, filtered, residuals, valid_mask[active], period
        )
        pending, accepted = np.arange(len(active)), []
        for delta in (step, step / 3, step / 10, *PROBE_STEPS):
            rows = active[pending]
            trial = np.clip(start + delta, -COEFFICIENT_BOUND, COEFFICIENT_BOUND)[
                pending
            ]
            filtered, residuals = _residuals(w[rows], trial.T[:, :, None], period)
            residuals *= valid_mask[rows]
            improved = np.vecdot(residuals, residuals) < target_css[pending]
            coefficients[rows[improved]], pending = trial[improved], pending[~improved]
            accepted.append((rows[improved], filtered[improved], residuals[improved]))
            if not len(pending):
                break
        active, filtered, residuals = map(np.concatenate, zip(*accepted))
    return coefficients


def _gauss_newton_step(
    coefficients, filtered, residuals, valid_mask, period: int
) -> np.ndarray:
    ar, ma, sar, sma = coefficients.T[:, :, None]
    jacobian = np.zeros((len(residuals), 4, residuals.shape[1]))
    jacobian[:, 0, 1:] = _apply_lag_filter(filtered, -sar, period)[:, :-1]
    jacobian[:, 1, 1:] = _apply_inverse_lag_filter(residuals, ma, 1)[:, :-1]
    jacobian[:, 2, period:] = _apply_lag_filter(filtered, -ar, 1)[:, :-period]
    jacobian[:, 3, period:] = _apply_inverse_lag_filter(residuals, sma, period)[
        :, :-period
    ]
    np.copyto(jacobian, 0.0, where=~valid_mask[:, None])
    neg_gradient = np.vecdot(jacobian, residuals[:, None])
    # Freeze any coefficient at its bound whose descent direction points outward; update the rest.
    at_bound = (np.abs(coefficients) >= COEFFICIENT_BOUND) & (
        neg_gradient * coefficients > 0
    )
    jacobian[at_bound] = neg_gradient[at_bound] = 0
    ridge = 1e-4 * np.vecdot(residuals, residuals)[:, None, None] * np.eye(4)
    gram = np.vecdot(jacobian[:, None], jacobian[:, :, None])
    return np.linalg.solve(gram + ridge, neg_gradient[:, :, None])[:, :, 0]


def _residuals(
    w: np.ndarray, coefficients, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `w` after the inverse MA filters, and the residuals after also applying the AR ones."""
    ar, ma, sar, sma = coefficients
    filtered = _apply_inverse_lag_filter(
        _apply_inverse_lag_filter(w, ma, 1), sma, period
    )
    return filtered, _apply_lag_filter(
        _apply_lag_filter(filtered, -ar, 1), -sar, period
    )


def _apply_lag_filter(
    values: np.ndarray, factor: float | np.ndarray, lag: int
) -> np.ndarray:
    """Compute (1 + factor B^lag) values, treating pre-sample values as zero."""
    product = values.copy()
    product[..., lag:] += factor * values[..., :-lag]
    return product


def _apply_inverse_lag_filter(
    values: np.ndarray, factor: float | np.ndarray, lag: int
) -> np.ndarray:
    """Compute values / (1 + factor B^lag) in O(log n) passes: 1/(1-x) = (1+x)(1+x^2)(1+x^4)..."""
    quotient, factor, max_factor = values.copy(), -factor, float(np.abs(factor).max())
    while lag < values.shape[-1] and max_factor > 1e-18:
        quotient[..., lag:] += factor * (abs(factor) > 1e-18) * quotient[..., :-lag]
        factor = factor * factor
        max_factor = max_factor * max_factor
        lag = lag * 2
    return quotient

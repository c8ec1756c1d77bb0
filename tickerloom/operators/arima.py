"""ARIMA(p,1,0) per ticker, fitted by conditional least squares (Box and Jenkins, 1970).

Each first difference of the close is regressed on its p lags, without an intercept. Spark computes
the lags and aggregates the normal equations; a pandas UDF receives one row per ticker and solves a
p-by-p system. Every `series` argument is the output of `build_close_series`.
"""

from collections.abc import Iterable
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pandas_udf,
    posexplode,
    sqrt,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from tickerloom.functions.dates import clock_literal, forecast_date
from tickerloom.operators.prices import series_window
from tickerloom.operators.rows import drop_nulls

ORDER = 5
MIN_EIGENVALUE_RATIO = 1e-9
FORECAST_COLUMNS = ["ticker", "forecast_date", "n_closes", "arima_forecast", "status"]


def arima_forecast(series: DataFrame, order: int = ORDER) -> DataFrame:
    """Forecast each ticker's next close. Short or degenerate series fall back to the last close."""
    return with_forecast(normal_equations(series, order), order).select(
        FORECAST_COLUMNS
    )


def normal_equations(
    series: DataFrame, order: int = ORDER, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each series into one fixed-size row of sufficient statistics.

    The row holds `n_closes`, `last_date`, the `recent` closes (newest first), and the sums `gram`
    (upper triangle only) and `moments`. Any `extra_aggs` are computed in the same pass.
    """
    return _sum_equations(_with_differences(series, order), order, *extra_aggs)


def extend_equations(
    equations: DataFrame, new_closes: DataFrame, order: int = ORDER
) -> DataFrame:
    """Incrementally update the output of `normal_equations` without rereading earlier closes.

    `new_closes` holds closes after each existing ticker's last date, and full series for new ones.
    """
    lookback = equations.select("ticker", "last_date", posexplode("recent")).selectExpr(
        "ticker", "date_sub(last_date, pos) AS trade_date", "col AS close_price"
    )
    # The lookback is one close too short to form an equation, so nothing is double-counted.
    delta = normal_equations(
        drop_nulls(lookback, "close_price").unionByName(new_closes), order
    )
    previous = equations.select(
        "ticker", struct("n_closes", "gram", "moments").alias("before")
    )
    n_before_lookback = greatest(col("before.n_closes") - (order + 1), lit(0))
    totals = {
        name: coalesce(zip_with(name, f"before.{name}", lambda a, b: a + b), name)
        for name in ("gram", "moments")
    }
    merged = delta.join(previous, "ticker", "left").withColumns(totals)
    return merged.withColumn("n_closes", col("n_closes") + n_before_lookback).drop(
        "before"
    )


def with_forecast(equations: DataFrame, order: int = ORDER) -> DataFrame:
    """Add `forecast_date`, `arima_forecast` and `status` to the output of `normal_equations`."""
    change = _predict_difference(
        f"recent[{lag}] - recent[{lag + 1}]" for lag in range(order)
    )
    forecast = {
        "forecast_date": forecast_date("last_date"),
        "arima_forecast": col("recent")[0] + coalesce(change, lit(0.0)),
        "status": when(col("coefficients").isNull(), "fallback").otherwise("ok"),
    }
    return (
        _with_coefficients(equations, order).withColumns(forecast).drop("coefficients")
    )


def arima_backtest(
    series: DataFrame, holdout_start: date, order: int = ORDER
) -> DataFrame:
    """Fit on closes before `holdout_start` and compute one-step-ahead errors on the rest.

    `naive_mae` is the baseline error of repeating the previous close, which a useful model beats.
    """
    differences = _with_differences(series, order)
    is_holdout = col("trade_date") >= clock_literal(holdout_start)
    fitted = _with_coefficients(
        _sum_equations(differences.where(~is_holdout), order), order
    )
    models = fitted.select("ticker", col("n_closes").alias("n_train"), "coefficients")
    error = col("d0") - _predict_difference(f"d{lag}" for lag in range(1, order + 1))
    return (
        differences.where(is_holdout)
        .join(models, "ticker")
        .groupBy("ticker", "n_train")
        .agg(
            count(error).cast("int").alias("n_tested"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs("d0")).alias("naive_mae"),
        )
        .where(col("n_tested") > 0)
    )


def arima_predictions(
    series: DataFrame, holdout_start: date, order: int = ORDER
) -> DataFrame:
    """Fit on closes before `holdout_start` and predict the next close for each remaining day.

    The prediction, `arima_close`, falls back to the day's close for tickers with no fitted model.
    """
    differences = _with_differences(series, order)
    is_holdout = col("trade_date") >= clock_literal(holdout_start)
    fitted = _with_coefficients(
        _sum_equations(differences.where(~is_holdout), order), order
    )
    holdout = differences.where(is_holdout).join(fitted, "ticker", "left")
    change = coalesce(_predict_difference(f"d{lag}" for lag in range(order)), lit(0.0))
    return holdout.select(
        "ticker", "trade_date", (col("c0") + change).alias("arima_close")
    )


def _with_differences(series: DataFrame, order: int) -> DataFrame:
    """Add `c<k>`, the close at lag k, and `d<k>`, the first difference at lag k."""
    window = series_window()
    closes = {f"c{lag}": F.lag("c0", lag).over(window) for lag in range(1, order + 2)}
    diff_exprs = [f"c{lag} - c{lag + 1} AS d{lag}" for lag in range(order + 1)]
    lagged = series.withColumn("c0", col("close_price")).withColumns(closes)
    return lagged.selectExpr("*", *diff_exprs)


def _sum_equations(
    differences: DataFrame, order: int, *extra_aggs: Column
) -> DataFrame:
    def build_array(expressions: Iterable[str]) -> Column:
        return expr(f"array({', '.join(expressions)})")

    def sum_products(pairs: Iterable[tuple[int, int]]) -> Column:
        return build_array(
            f"sum(IF(d{order} IS NULL, 0d, d{a} * d{b}))" for a, b in pairs
        )

    lags = range(1, order + 1)
    return differences.groupBy("ticker").agg(
        count("*").cast("int").alias("n_closes"),
        F.max("trade_date").alias("last_date"),
        build_array(f"max_by(c{k}, trade_date)" for k in range(order + 1)).alias(
            "recent"
        ),
        sum_products(combinations_with_replacement(lags, 2)).alias("gram"),
        sum_products((0, lag) for lag in lags).alias("moments"),
        *extra_aggs,
    )


def _with_coefficients(equations: DataFrame, order: int) -> DataFrame:
    has_min_rows = col("n_closes") > 2 * order
    return equations.withColumn(
        "coefficients", when(has_min_rows, _solve_normal_equations("gram", "moments"))
    )


def _predict_difference(diff_exprs: Iterable[str]) -> Column:
    """Predict the next difference from SQL expressions for the previous ones, newest first."""
    return expr(
        " + ".join(f"coefficients[{k}] * ({term})" for k, term in enumerate(diff_exprs))
    )


@pandas_udf(ArrayType(DoubleType()))
def _solve_normal_equations(
    upper_triangles: pd.Series, moments: pd.Series
) -> pd.Series:
    """Solve a batch of normal equations, returning null for singular or ill-conditioned systems."""
    rhs = np.stack(moments)
    order = rhs.shape[1]
    rows, columns = np.triu_indices(order)
    gram = np.empty((len(rhs), order, order))
    gram[:, rows, columns] = gram[:, columns, rows] = np.stack(upper_triangles)
    gram[~(np.isfinite(gram).all(axis=(1, 2)) & np.isfinite(rhs).all(axis=1))] = 0
    eigenvalues = np.linalg.eigvalsh(gram)
    solvable = eigenvalues[:, 0] > MIN_EIGENVALUE_RATIO * eigenvalues[:, -1]
    gram[~solvable] = np.eye(order)
    solutions = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
    return pd.Series([row if ok else None for row, ok in zip(solutions, solvable)])

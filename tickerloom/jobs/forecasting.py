"""Forecasting jobs. If a model can't fit a series, it uses a fallback and the others continue."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerloom.functions.dates import TimeRange, clock_literal
from tickerloom.jobs.steps import step
from tickerloom.operators.forecasts import lookup_forecasts, forecast_both
from tickerloom.operators.prices import (
    build_close_series,
    filter_last_calendar_years,
    filter_min_history,
    filter_tracked_series,
)
from tickerloom.operators.rows import find_new_rows
from tickerloom.runtime import materialize
from tickerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HISTORY_DAYS = 730


def append_forecasts(
    warehouse: Warehouse,
    prices: DataFrame,
    universe: DataFrame,
    run_time: datetime,
    days: int = HISTORY_DAYS,
    resumed_from: int | None = None,
) -> DataFrame:
    """Append timestamped forecasts for the tracked tickers, based on the last `days` of prices.

    The table retains every run, so a rerun appends duplicates unless `resumed_from` is a
    `load_stamp` taken before the first attempt. Returns the run's rows with each model's status.
    """
    recent_prices = prices.filter(
        TimeRange.trailing(run_time, days).contains("trade_date")
    )
    forecasts = forecast_both(
        filter_tracked_series(build_close_series(recent_prices), universe)
    )
    run_forecasts = materialize(
        forecasts.withColumn("created_at", clock_literal(run_time)), "forecasts"
    )
    new_forecasts = run_forecasts
    if resumed_from is not None:
        already_written = warehouse.forecasts.written_after(resumed_from)
        new_forecasts = find_new_rows(
            run_forecasts, already_written, ["ticker", "created_at"]
        )
    warehouse.forecasts.append(new_forecasts)
    return run_forecasts


def overwrite_forecasts(warehouse: Warehouse, prices: DataFrame) -> int:
    """Forecast each ticker from its own last two calendar years and overwrite the forecasts table.

    Returns the number of forecasts. If there are none, the table is left unchanged.
    """
    series = filter_min_history(filter_last_calendar_years(build_close_series(prices)))
    forecasts = materialize(forecast_both(series), "forecasts")
    count = forecasts.count()
    if count:
        warehouse.forecasts.replace(forecasts.withColumn("created_at", lit(None)))
        log.info("replaced the stored forecasts by %d new ones", count)
    else:
        log.warning("no ticker could be forecast; the stored forecasts stay")
    return count


def train_and_serve(
    warehouse: Warehouse, prices: DataFrame, requests: DataFrame
) -> DataFrame:
    """Overwrite the stored forecasts, then look up each requested ticker in the table."""
    with step("train"):
        overwrite_forecasts(warehouse, prices)
    return lookup_forecasts(requests, warehouse.forecasts.read())

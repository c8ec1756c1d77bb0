"""Backfill missed runs of the nightly load and the evening forecast.

Start and finish events are logged for each day. All rows written between them are attributed to
that day, including across retries, so a restart never duplicates forecasts or miscounts rows.
"""

import logging
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerloom.functions.dates import TimeRange, clock_literal
from tickerloom.jobs.forecasting import HISTORY_DAYS, append_forecasts
from tickerloom.jobs.loads import Landing, load_feeds
from tickerloom.jobs.steps import step
from tickerloom.operators.rows import drop_nulls, count_rows_per_key
from tickerloom.sources.tables import load_stamp
from tickerloom.sources.warehouse import Warehouse

LOAD_TIME = time(2, 15)
FORECAST_TIME = time(21, 0)
STARTED, FINISHED = "started", "finished"

log = logging.getLogger(__name__)


def backfill_days(
    warehouse: Warehouse, landing: Landing, first_day: date, last_day: date
) -> DataFrame:
    """Load and forecast each unfinished day in order, using data fetched by the end of that day.

    Returns the number of prices, headlines and sections added per day and tracked ticker, along
    with the forecast, if any. A failed step aborts all later steps and days; rerun to resume.
    """
    if first_day > last_day:
        raise ValueError(f"the first day, {first_day}, is after the last, {last_day}")
    date_range = TimeRange(first_day, last_day)
    with step("set-up"):
        warehouse.setup()
        log_entries = (
            warehouse.day_log.read().filter(date_range.contains("run_date")).collect()
        )
        event_stamps = {
            (entry.run_date, entry.event): entry.stamp for entry in log_entries
        }
    for day in (
        first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
    ):
        if (day, FINISHED) in event_stamps:
            log.info("%s is finished already", day)
            continue
        start_stamp = event_stamps.get((day, STARTED)) or _log_event(
            warehouse, day, STARTED
        )
        _run_day(warehouse, replace(landing, fetched_by=day), day, start_stamp)
        _log_event(warehouse, day, FINISHED)
    return warehouse.day_reports.read(date_range)


def _run_day(
    warehouse: Warehouse, landing: Landing, day: date, start_stamp: int
) -> None:
    with step(f"load of {day}"):
        load_feeds(warehouse, landing, datetime.combine(day, LOAD_TIME))
    with step(f"forecasts of {day}"):
        universe = landing.read("universe")
        forecast_time = datetime.combine(day, FORECAST_TIME)
        prices = warehouse.prices_daily.read(
            TimeRange.trailing(forecast_time, HISTORY_DAYS)
        )
        forecasts = append_forecasts(
            warehouse, prices, universe, forecast_time, resumed_from=start_stamp
        )
    with step(f"report of {day}"):
        count_inputs = {
            "n_listings": drop_nulls(universe, "ticker"),
            "prices_added": warehouse.prices_daily.written_after(start_stamp),
            "headlines_added": warehouse.news.written_after(start_stamp),
            "sections_added": warehouse.filings.written_after(start_stamp),
        }
        ticker_counts = count_rows_per_key(count_inputs, ["ticker"]).filter(
            "n_listings > 0"
        )
        report = ticker_counts.join(forecasts, "ticker", "left")
        new_report_rows = report.join(
            warehouse.day_reports.read(TimeRange(day, day)), "ticker", "left_anti"
        )
        warehouse.day_reports.append(
            new_report_rows.withColumn("run_date", clock_literal(day))
        )


def _log_event(warehouse: Warehouse, day: date, event: str) -> int:
    stamp = load_stamp()
    entry = {"run_date": clock_literal(day), "event": lit(event), "stamp": lit(stamp)}
    with step(f"log of {day}"):
        warehouse.day_log.append(
            warehouse.spark.range(1, numPartitions=1).withColumns(entry)
        )
    return stamp

"""Data quality checks for gaps and stale closes left by insert-only loading of daily prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from tickerloom.functions.dates import time_to_date
from tickerloom.operators.bars import valid_bars
from tickerloom.operators.prices import series_window
from tickerloom.operators.rows import last_per_key, lookup_join

REVISION_TOLERANCE = 0.001


def find_price_gaps(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of missing trading days between consecutive closes from `build_close_series`.

    `calendar` has one row per date, so a trading day missing for every ticker is still a gap,
    while weekends and holidays are not. Closes on dates outside the calendar are ignored.
    """
    is_open = col("is_open").cast("long")
    cumulative_open_days = F.sum(is_open).over(Window.orderBy("calendar_date"))
    calendar_counts = calendar.select(
        col("calendar_date").alias("trade_date"),
        (cumulative_open_days - is_open).alias("open_before"),
        cumulative_open_days.alias("open_through"),
    )
    joined = lookup_join(series, calendar_counts, ["trade_date"])
    n_missing = col("open_before") - lag("open_through").over(series_window())
    return joined.select(
        "ticker",
        lag("trade_date").over(series_window()).alias("last_before"),
        col("trade_date").alias("first_after"),
        n_missing.alias("n_missing"),
    ).filter(col("n_missing") > 0)


def count_price_revisions(
    series: DataFrame, bars: DataFrame, tolerance: float = REVISION_TOLERANCE
) -> DataFrame:
    """Count, per ticker, the stored closes that differ from the latest one received for that date.

    Vendors adjust historical closes after splits and dividends, but stored closes are never
    updated. A date counts as revised if the difference, relative to the stored close, exceeds
    `tolerance`. `series` comes from `build_positive_close_series`.
    """
    join_keys = ["ticker", "trade_date"]
    vendor_closes = valid_bars(bars).select(
        "ticker",
        time_to_date("bar_time").alias("trade_date"),
        "seq",
        col("close_price").alias("newest_close"),
    )
    relative_change = F.abs(col("newest_close") / col("close_price") - 1)
    revised_date = when(relative_change > tolerance, col("trade_date"))
    return (
        series.join(last_per_key(vendor_closes, join_keys, ["seq"]), join_keys)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_compared"),
            count(revised_date).alias("n_revised"),
            F.min(revised_date).alias("first_revised"),
            F.max(revised_date).alias("last_revised"),
            F.max(relative_change).alias("largest_change"),
        )
    )

"""Reports on the stored daily prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import row_number

from tickerloom.functions.dates import TimeRange
from tickerloom.operators import price_audit, prices
from tickerloom.plans.bars import VALID_BARS_SQL
from tickerloom.plans.context import TRACKED_SQL
from tickerloom.sources.files import read_table

CLOSE_SERIES_SQL = """
    SELECT ticker, trade_date, max(close_price) AS close_price FROM prices_daily
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND isfinite(close_price) GROUP BY ALL"""


def yearly_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close and total traded volume per ticker and year."""
    return prices.aggregate_yearly_price_volume(
        read_table(spark, data_dir, "prices_daily")
    )


YEARLY_PRICE_VOLUME_SQL = """
    SELECT ticker, CAST(year(trade_date) AS INT) AS price_year, avg(close_price) AS avg_price,
           CAST(sum(volume) AS BIGINT) AS total_volume
    FROM prices_daily WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL"""


def period_average(
    spark: SparkSession,
    data_dir: str,
    grains: Sequence[str] = prices.GRAINS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Average each ticker's close by year, quarter, month and ISO week, from `start` to `end`."""
    daily_prices = read_table(spark, data_dir, "prices_daily")
    return prices.period_average(daily_prices, grains, TimeRange(start, end))


PERIOD_AVERAGES_SQL = """
    SELECT grain, ticker, CAST(date_trunc(grain, trade_date) AS DATE) AS period_start,
           CAST(date_part(grain, trade_date) AS INT) AS period_no,
           count(*) AS n_rows, avg(close_price) AS avg_price
    FROM (SELECT *, unnest(['year', 'quarter', 'month', 'week']) AS grain FROM prices_daily)
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL"""


def last_calendar_years(
    spark: SparkSession, data_dir: str, years: int = 2
) -> DataFrame:
    """Return each series' last `years` calendar years with day numbers, if long enough to train on."""
    series = prices.build_close_series(read_table(spark, data_dir, "prices_daily"))
    recent_series = prices.filter_min_history(
        prices.filter_last_calendar_years(series, years)
    )
    return recent_series.withColumn("day_no", row_number().over(prices.series_window()))


LAST_TWO_YEARS_SQL = f"""
    WITH recent AS (
        SELECT * FROM ({CLOSE_SERIES_SQL})
        QUALIFY year(trade_date) >= max(year(trade_date)) OVER (PARTITION BY ticker) - 1)
    SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS INT) AS day_no
    FROM recent QUALIFY count(*) OVER (PARTITION BY ticker) > 1"""


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily advancer and decliner counts and the top mover among tracked tickers."""
    series = prices.build_positive_close_series(
        read_table(spark, data_dir, "prices_daily")
    )
    tracked_series = prices.filter_tracked_series(
        series, read_table(spark, data_dir, "universe")
    )
    return prices.summarize_daily_market(tracked_series)


MARKET_SUMMARY_SQL = f"""
    WITH moves AS (
        SELECT ticker, trade_date, close_price / lag(close_price) OVER w - 1 AS m
        FROM ({CLOSE_SERIES_SQL}) WHERE close_price > 0 AND {TRACKED_SQL}
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
    SELECT trade_date, count(*) AS n_tickers,
           count(*) FILTER (m > 0) AS n_up, count(*) FILTER (m < 0) AS n_down,
           first(ticker ORDER BY m DESC, ticker) FILTER (m IS NOT NULL) AS top_ticker,
           max(m) AS top_move
    FROM moves GROUP BY trade_date"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days to backfill within each ticker's series."""
    series = prices.build_close_series(read_table(spark, data_dir, "prices_daily"))
    return price_audit.find_price_gaps(
        series, read_table(spark, data_dir, "market_calendar")
    )


PRICE_GAPS_SQL = f"""
    WITH steps AS (
        SELECT ticker, lag(trade_date) OVER w AS last_before, trade_date AS first_after
        FROM ({CLOSE_SERIES_SQL}) SEMI JOIN market_calendar ON trade_date = calendar_date
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date))
    SELECT steps.*, count(*) AS n_missing FROM steps
    JOIN market_calendar ON calendar_date > last_before AND calendar_date < first_after
    WHERE is_open GROUP BY ALL"""


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's stored closes that the feed later revised and that may need restating."""
    series = prices.build_positive_close_series(
        read_table(spark, data_dir, "prices_daily")
    )
    return price_audit.count_price_revisions(
        series, read_table(spark, data_dir, "price_feed")
    )


PRICE_REVISIONS_SQL = f"""
    WITH newest AS (SELECT * FROM ({VALID_BARS_SQL})
                    QUALIFY seq = max(seq) OVER (PARTITION BY ticker, trade_date)),
    compared AS (SELECT ticker, trade_date, abs(newest.close_price / kept.close_price - 1) AS change
                 FROM ({CLOSE_SERIES_SQL}) kept JOIN newest USING (ticker, trade_date)
                 WHERE kept.close_price > 0)
    SELECT ticker, count(*) AS n_compared, count(*) FILTER (change > 0.001) AS n_revised,
           min(trade_date) FILTER (change > 0.001) AS first_revised,
           max(trade_date) FILTER (change > 0.001) AS last_revised, max(change) AS largest_change
    FROM compared GROUP BY ticker"""

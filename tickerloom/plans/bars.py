"""Queries that stage price bars and promote them to daily prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.dates import exchange_time_to_utc
from tickerloom.jobs import prices as jobs
from tickerloom.operators.bars import daily_bars, slice_number
from tickerloom.plans.context import (
    NIGHTLY_RUN,
    RUN_DAY,
    TRACKED_SQL,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from tickerloom.sources.files import read_table
from tickerloom.sources.tables import LOAD_STAMP, load_stamp

VALID_BARS_SQL = """
    SELECT *, CAST(bar_time AS DATE) AS trade_date FROM price_feed
    WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND volume IS NOT NULL
      AND isfinite(close_price)"""
FIRST_OF_DAY_SQL = "QUALIFY seq = min(seq) OVER (PARTITION BY ticker, trade_date)"
TRACKED_BARS_SQL = f"""
    SELECT * FROM ({VALID_BARS_SQL}) WHERE {TRACKED_SQL}
    QUALIFY seq = min(seq) OVER (PARTITION BY ticker, bar_time)"""
MISSING_DAYS_SQL = f"""
    SELECT * FROM ({VALID_BARS_SQL}) ANTI JOIN prices_daily USING (ticker, trade_date)"""
SEVEN_YEARS_OF_BARS_SQL = f"""
    SELECT * FROM ({TRACKED_BARS_SQL})
    WHERE bar_time BETWEEN TIMESTAMP '2024-12-10' - INTERVAL 2520 DAY AND TIMESTAMP '2024-12-10'"""


def _read_feed_and_universe(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_feed"), read_table(
        spark, data_dir, "universe"
    )


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price feed by ticker and day, keeping the first bar to arrive."""
    return daily_bars(read_table(spark, data_dir, "price_feed"))


FIRST_BAR_PER_DAY_SQL = f"""
    SELECT ticker, CAST(bar_time AS DATE) AS trade_date,
           CASE WHEN isfinite(close_price) THEN close_price END AS close_price, volume, seq,
           count(*) OVER (PARTITION BY ticker, trade_date) AS n_bars
    FROM price_feed WHERE ticker IS NOT NULL AND bar_time IS NOT NULL {FIRST_OF_DAY_SQL}"""


def price_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Stage the tracked tickers' last seven days of bars and return the staging table."""
    warehouse = create_scratch_warehouse(spark)
    jobs.ingest_prices(warehouse, *_read_feed_and_universe(spark, data_dir), run_time)
    return warehouse.staged_prices.read().drop("seq")


RECENT_STAGED_BARS_SQL = f"""
    SELECT ticker, bar_time, close_price, volume FROM ({TRACKED_BARS_SQL})
    WHERE bar_time >= TIMESTAMP '2024-12-03'"""


def price_backfill(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_DAY,
    slices: Sequence[int] = jobs.SEVEN_YEARS,
) -> DataFrame:
    """Backfill bars in half-year slices and return the staging table with slice numbers."""
    warehouse = create_scratch_warehouse(spark)
    jobs.backfill_slices(
        warehouse, *_read_feed_and_universe(spark, data_dir), run_time, slices
    )
    staged = warehouse.staged_prices.read().drop("seq")
    return staged.withColumn("slice_no", slice_number(run_time, slices))


SLICED_BARS_SQL = f"""
    SELECT ticker, bar_time, close_price, volume, CAST(min(k) AS INT) AS slice_no
    FROM ({SEVEN_YEARS_OF_BARS_SQL}) JOIN range(14) slices(k)
      ON bar_time >= TIMESTAMP '2024-12-10' - (k + 1) * INTERVAL 180 DAY
    GROUP BY ALL"""


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_DAY,
    min_age_days: int = 3 * 365,
    max_age_days: int = 6 * 365,
) -> DataFrame:
    """Stage the bars within an age range and return them with exchange and UTC timestamps."""
    warehouse = create_scratch_warehouse(spark)
    feed, universe = _read_feed_and_universe(spark, data_dir)
    jobs.backfill_range(warehouse, feed, universe, run_time, min_age_days, max_age_days)
    utc_time = exchange_time_to_utc("bar_time").alias("utc_time")
    staged = warehouse.staged_prices.read()
    return staged.select("ticker", "bar_time", utc_time, "close_price", "volume")


OLD_BARS_IN_UTC_SQL = f"""
    SELECT ticker, bar_time,
           bar_time + CASE WHEN bar_time >= summer_start AND bar_time < summer_end
                           THEN INTERVAL 4 HOUR ELSE INTERVAL 5 HOUR END AS utc_time,
           close_price, volume
    FROM (
        SELECT *, make_date(year(bar_time), 3, 14) AS march,
               make_date(year(bar_time), 11, 7) AS nov,
               march - CAST(dayofweek(march) AS INT) + INTERVAL 3 HOUR AS summer_start,
               nov - CAST(dayofweek(nov) AS INT) + INTERVAL 2 HOUR AS summer_end
        FROM ({TRACKED_BARS_SQL})
        WHERE bar_time BETWEEN TIMESTAMP '2018-12-12' AND TIMESTAMP '2021-12-11')"""


def price_promote_recent(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Insert missing daily prices for the last seven days and return the new rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, "prices_daily")
    return jobs.promote_recent(
        warehouse, read_table(spark, data_dir, "price_feed"), run_time
    )


RECENT_MISSING_DAYS_SQL = f"""
    SELECT ticker, trade_date, close_price, volume FROM ({MISSING_DAYS_SQL})
    WHERE trade_date >= DATE '2024-12-03' {FIRST_OF_DAY_SQL}"""


def price_promote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all missing daily prices and return the table with the new rows flagged."""
    warehouse = create_seeded_warehouse(spark, data_dir, "prices_daily")
    table = warehouse.prices_daily
    start_stamp = load_stamp()
    jobs.promote_history(warehouse, read_table(spark, data_dir, "price_feed"))
    return table.stored().select(
        *table.schema.names, (col(LOAD_STAMP) > start_stamp).alias("added")
    )


FILLED_DAILY_PRICES_SQL = f"""
    SELECT *, false AS added FROM prices_daily
    UNION ALL
    (SELECT ticker, trade_date, close_price, volume, true FROM ({MISSING_DAYS_SQL})
     {FIRST_OF_DAY_SQL})"""


def price_promote_paged(
    spark: SparkSession, data_dir: str, page_size: int = jobs.PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Promote bars starting at `offset` and return the progress for each page."""
    warehouse = create_seeded_warehouse(spark, data_dir, "prices_daily")
    feed = read_table(spark, data_dir, "price_feed")
    return jobs.promote_pages(warehouse, feed, page_size, offset)


PROMOTION_PAGES_SQL = f"""
    WITH added AS (SELECT seq FROM ({MISSING_DAYS_SQL}) {FIRST_OF_DAY_SQL}),
    paged AS (SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 500 * 500 AS page_offset
              FROM price_feed)
    SELECT page_offset, page_offset + 500 AS next_offset, count(*) AS page_rows,
           count(added.seq) AS rows_added, (SELECT count(*) FROM price_feed) AS total_rows
    FROM paged LEFT JOIN added ON paged.seq = added.seq GROUP BY page_offset"""


def yearly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each ticker's yearly mean close and volume over all bars in the feed."""
    feed = read_table(spark, data_dir, "price_feed")
    return jobs.write_yearly_averages(create_scratch_warehouse(spark), feed)


YEARLY_BAR_AVERAGES_SQL = """
    SELECT ticker, CAST(year(bar_time) AS INT) AS price_year,
           avg(close_price) FILTER (isfinite(close_price)) AS avg_close, avg(volume) AS avg_volume
    FROM price_feed WHERE ticker IS NOT NULL AND bar_time IS NOT NULL GROUP BY ALL"""

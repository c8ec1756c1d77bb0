"""Warehouse-level queries: setup, end-to-end loads and row counts by ticker."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.jobs import catch_up, loads, reports
from tickerloom.operators.rows import drop_nulls, count_rows_per_key
from tickerloom.plans.bars import RECENT_MISSING_DAYS_SQL, RECENT_STAGED_BARS_SQL
from tickerloom.plans.context import (
    NIGHTLY_RUN,
    RUN_DAY,
    TRACKED_SQL,
    copy_tables,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from tickerloom.plans.filings import NEW_SECTION_KEYS_SQL
from tickerloom.plans.news import NEW_HEADLINES_SQL
from tickerloom.runtime import make_unique_path
from tickerloom.sources.files import read_table

LAYER_BY_INPUT = {
    "news": "stage",
    "filings": "stage",
    "prices_daily": "curated",
    "forecasts": "curated",
    "index_ledger": "search",
    "chunks": "search",
}
COUNTED_TABLES = {
    "n_bars": "price_feed",
    "n_prices": "prices_daily",
    "n_headlines": "news",
    "n_sections": "filings",
    "n_chunks": "chunks",
    "n_forecasts": "forecasts",
}


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, load the input tables, rerun setup, and profile the columns."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.setup()
    copy_tables(warehouse, data_dir, *LAYER_BY_INPUT)
    warehouse.setup()
    return loads.profile_warehouse(warehouse)


WAREHOUSE_PROFILE_SQL = """
    SELECT 'stage' AS layer, 'staged_prices' AS table_name,
           unnest(['seq', 'ticker', 'bar_time', 'close_price', 'volume']) AS column_name,
           CAST(0 AS BIGINT) AS n_rows, CAST(0 AS BIGINT) AS n_filled""" + "".join(
    f"""
    UNION ALL
    SELECT '{layer}', '{table}', name, (SELECT count(*) FROM {table}), value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*))"""
    for table, layer in LAYER_BY_INPUT.items()
)


def daily_load(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Run the nightly load on copies of the stored tables and report row count changes."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "news", "prices_daily", "filings"
    )
    return loads.daily_load(warehouse, loads.Landing(spark, data_dir), run_time)


NIGHTLY_GROWTH_SQL = f"""
    SELECT *, rows_before + rows_added AS rows_after FROM (
        SELECT 'news' AS table_name, (SELECT count(*) FROM news) AS rows_before,
               count(*) AS rows_added
        FROM ({NEW_HEADLINES_SQL})
        UNION ALL
        SELECT 'staged_prices', 0, count(*) FROM ({RECENT_STAGED_BARS_SQL})
        UNION ALL
        SELECT 'prices_daily', (SELECT count(*) FROM prices_daily), count(*)
        FROM ({RECENT_MISSING_DAYS_SQL}) WHERE {TRACKED_SQL}
        UNION ALL
        SELECT 'filings', (SELECT count(*) FROM filings), count(*) FROM ({NEW_SECTION_KEYS_SQL}))"""


def catch_up_days(
    spark: SparkSession,
    data_dir: str,
    start_date: date = RUN_DAY.date() - timedelta(days=2),
    end_date: date = RUN_DAY.date(),
) -> DataFrame:
    """Backfill loads and forecasts in date order and report results per day and tracked ticker."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "news", "prices_daily", "filings", "forecasts"
    )
    return catch_up.backfill_days(
        warehouse, loads.Landing(spark, data_dir), start_date, end_date
    )


def history_load_report(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_DAY
) -> DataFrame:
    """Build a new warehouse from the raw feeds and report yearly sentiment alongside prices."""
    landing_zone = loads.Landing(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    return loads.load_history(
        create_scratch_warehouse(spark), landing_zone, lexicon, run_time
    )


def ticker_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table row counts and a tracked flag for every ticker found in the tables."""
    table_names = {"tracked": "universe", **COUNTED_TABLES}
    tables = {
        column: read_table(spark, data_dir, name)
        for column, name in table_names.items()
    }
    counts_df = drop_nulls(count_rows_per_key(tables, ["ticker"]), "ticker")
    return counts_df.withColumn("tracked", col("tracked") > 0)


ROWS_PER_TICKER_SQL = """
    SELECT ticker, bool_or(origin = 'universe') AS tracked, {counts}
    FROM (SELECT ticker, 'universe' AS origin FROM universe {others})
    WHERE ticker IS NOT NULL GROUP BY ticker""".format(
    counts=", ".join(
        f"count(*) FILTER (origin = '{t}') AS {n}" for n, t in COUNTED_TABLES.items()
    ),
    others=" ".join(
        f"UNION ALL SELECT ticker, '{t}' FROM {t}" for t in COUNTED_TABLES.values()
    ),
)


def warehouse_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Run the nightly load, write all warehouse reports, and summarize them per ticker."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "news", "prices_daily", "filings", "forecasts"
    )
    loads.daily_load(warehouse, loads.Landing(spark, data_dir), run_time)
    output_dir = make_unique_path(spark, "reports")
    lexicon = read_table(spark, data_dir, "lexicon")
    return reports.build_overview(
        reports.write_reports(warehouse, output_dir, lexicon=lexicon)
    )

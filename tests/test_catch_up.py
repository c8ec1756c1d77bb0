from collections import Counter
from datetime import date, datetime, timedelta

import duckdb
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    data_files,
    fail,
    frame,
    reopen,
    rows,
    sql_rows,
)
from tickerloom.jobs import catch_up
from tickerloom.jobs.loads import Landing
from tickerloom.jobs.steps import StepFailed
from tickerloom.operators.forecasts import forecast_both
from tickerloom.plans.bars import FIRST_OF_DAY_SQL, VALID_BARS_SQL
from tickerloom.plans.context import TRACKED_SQL, create_seeded_warehouse
from tickerloom.plans.news import FLAT_ARTICLES_SQL
from tickerloom.plans.warehouse import catch_up_days
from tickerloom.sources import schemas

DAYS = [date(2024, 12, day) for day in (8, 9, 10)]
CORE_TABLE_NAMES = ("news", "prices_daily", "filings", "forecasts")
OUTPUT_TABLE_NAMES = (
    *CORE_TABLE_NAMES,
    "staged_prices",
    "price_quarantine",
    "news_quarantine",
    "day_reports",
)


def load_day_in_duckdb(conn, day: date) -> tuple[Counter, Counter]:
    """Run one daily load in DuckDB and return per-ticker counts of inserted prices and headlines."""
    landed_filter = f"CAST(fetched_at AS DATE) <= '{day}' AND {TRACKED_SQL}"
    week_ago = day - timedelta(7)
    conn.sql(f"""
        INSERT INTO staged FROM ({VALID_BARS_SQL}) ANTI JOIN staged USING (ticker, bar_time)
        WHERE {landed_filter} AND bar_time >= '{week_ago}'
        QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY seq) = 1""")
    prices_sql = f"""
        INSERT INTO prices_daily SELECT ticker, trade_date, close_price, volume
        FROM staged ANTI JOIN prices_daily USING (ticker, trade_date)
        WHERE trade_date >= '{week_ago}' {FIRST_OF_DAY_SQL}"""
    headlines_sql = f"""
        INSERT INTO news BY NAME SELECT DISTINCT ticker, news_time, title
        FROM ({FLAT_ARTICLES_SQL}) ANTI JOIN news USING (ticker, news_time, title)
        WHERE fetch_id IN (SELECT fetch_id FROM news_feed WHERE {landed_filter})
          AND news_time >= '{day - timedelta(2555)} 02:15:00'"""
    inserted = (
        conn.execute(f"{sql} RETURNING ticker").fetchall()
        for sql in (prices_sql, headlines_sql)
    )
    return tuple(Counter(ticker for (ticker,) in table_rows) for table_rows in inserted)


def test_backfill_matches_daily_sql_loads_and_forecasts(spark, medium_dir):
    conn, expected = duckdb.connect(), []
    for name in ("universe", "price_feed", "news_feed", "news", "prices_daily"):
        conn.read_parquet(f"{medium_dir}/{name}.parquet").create(name)
    conn.sql(f"CREATE TABLE staged AS FROM ({VALID_BARS_SQL}) LIMIT 0")
    new_sections = brute_force.unstored_sections(
        medium_dir, brute_force.sections_by_year(medium_dir)
    )
    tracked_tickers = sql_rows(
        medium_dir, "SELECT DISTINCT ticker FROM universe WHERE ticker IS NOT NULL"
    )
    for day in DAYS:
        section_counts = Counter(row[0] for row in new_sections if day == DAYS[0])
        insert_counts = (*load_day_in_duckdb(conn, day), section_counts)
        closes = conn.sql(
            f"""
            SELECT ticker, trade_date, max(close_price) FROM prices_daily WHERE {TRACKED_SQL}
            AND isfinite(close_price) AND trade_date >= '{day - timedelta(730)}' GROUP BY ALL"""
        )
        forecasts_df = forecast_both(
            frame(spark, schemas.CLOSE_HISTORY, closes.fetchall())
        )
        forecasts = {
            ticker: rest for ticker, *rest in rows(forecasts_df.drop("arima_status"))
        }
        for (ticker,) in tracked_tickers:
            forecast = forecasts.get(ticker, [None] * 4)
            expected.append(
                (day, ticker, *(counts[ticker] for counts in insert_counts), *forecast)
            )
    assert_rows_equal(catch_up_days(spark, medium_dir), expected)
    assert any(row[0] == DAYS[-1] and row[2] and row[3] for row in expected)


def test_backfill_recovers_from_failures_and_skips_completed_days(
    spark, odd_dir, monkeypatch
):
    def run_backfill(warehouse):
        return rows(
            catch_up.backfill_days(warehouse, Landing(spark, odd_dir), *DAYS[1:])
        )

    baseline, interrupted = (
        create_seeded_warehouse(spark, odd_dir, *CORE_TABLE_NAMES) for _ in range(2)
    )
    report = run_backfill(baseline)
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="forecasts of 2024-12-09"
    ):
        patch.setattr(catch_up, "append_forecasts", fail)
        run_backfill(interrupted)
    assert interrupted.staged_prices.read().isEmpty()
    monkeypatch.setattr(interrupted.day_reports, "append", fail)
    with pytest.raises(StepFailed, match="report of 2024-12-09"):
        run_backfill(interrupted)

    restarted = reopen(interrupted)
    assert run_backfill(restarted) == report
    for name in OUTPUT_TABLE_NAMES:
        assert rows(getattr(restarted, name).read()) == rows(
            getattr(baseline, name).read()
        )
    # A seeded forecast already has the last evening's timestamp; that day's forecast is still appended.
    forecast_counts = Counter(
        (row[0], row[4]) for row in rows(restarted.forecasts.read())
    )
    assert [forecast_counts["AAA", datetime(2024, 12, day, 21)] for day in (9, 10)] == [
        1,
        2,
    ]
    files = data_files(restarted.location)
    assert run_backfill(restarted) == report and data_files(restarted.location) == files

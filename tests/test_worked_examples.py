"""Check queries against hand-computed results for ties, nulls and boundary values."""

import json
from datetime import date, datetime

import pytest

from tests.odd_tables import FETCHED_AT, INF, NAN, vector
from tests.support import assert_rows_equal, rows, write_tables
from tickerloom.plans import (
    bars,
    filings,
    forecasts,
    indexing,
    prices,
    search,
    sentiment,
    topics,
)
from tickerloom.plans.warehouse import ticker_row_counts

# A single "up" or "down" has a score of magnitude 1 / sqrt(1 + 15) = 0.25.
LEXICON = [
    ("up", 1.0, "word", False),
    ("down", -1.0, "word", False),
    ("the", 0.0, "plain", True),
]


def march_date(day: int) -> date:
    """Return the given day in March 2024. March 1 is a Friday."""
    return date(2024, 3, day)


def closes(ticker: str, close_by_day: dict[int, float | None]) -> list[tuple]:
    return [(ticker, march_date(day), close, 1) for day, close in close_by_day.items()]


def make_bar(seq: int, day: int, close: float) -> tuple:
    return (seq, "A", datetime(2024, 3, day), close, 1, FETCHED_AT)


def make_headlines(*headlines: tuple) -> list[tuple]:
    news_time = datetime(2024, 3, 31, 23, 59)
    return [
        (n, ticker, news_time, title, "", "")
        for n, (ticker, title) in enumerate(headlines)
    ]


def make_chunk(ticker: str, year: int, *leading_components: float) -> tuple:
    return (
        f"{ticker}_{year}_0",
        ticker,
        year,
        0,
        "text",
        0,
        vector(*leading_components),
    )


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables) -> None:
        assert_rows_equal(
            query(spark, write_tables(tmp_path, lexicon=LEXICON, **tables)), expected
        )

    return assert_query_result


def test_price_gaps_count_trading_days_missing_for_all_tickers(check):
    calendar = [
        (day, march_date(day), day not in (2, 3, 6, 9, 10)) for day in range(1, 13)
    ]
    price_rows = closes("A", {1: 1.0, 4: 1.0, 5: None, 7: 1.0, 12: 1.0, 20: 1.0})
    price_rows += closes("B", {2: 1.0, 5: 1.0, 7: 1.0})
    expected = [
        ("A", march_date(4), march_date(7), 1),
        ("A", march_date(7), march_date(12), 2),
    ]
    expected += [("B", march_date(2), march_date(5), 1)]
    check(
        prices.price_gaps, expected, prices_daily=price_rows, market_calendar=calendar
    )


def test_price_revisions_use_latest_valid_bar_and_apply_tolerance(check):
    price_rows = closes(
        "A", {1: 1000.0, 4: 1000.0, 5: 1000.0, 6: 1000.0, 7: 0.0, 8: 1000.0}
    )
    feed = [
        make_bar(1, 1, 500.0),
        make_bar(2, 1, 1000.0),
        make_bar(3, 4, 1000.9),
        make_bar(4, 5, 1001.1),
    ]
    feed += [make_bar(5, 6, 500.0), make_bar(6, 6, NAN), make_bar(7, 7, 5.0)]
    expected = [("A", 4, 2, march_date(5), march_date(6), 0.5)]
    check(prices.price_revisions, expected, prices_daily=price_rows, price_feed=feed)


def test_sector_trends_count_ticker_once_per_sector(check):
    universe = [("A", "x"), ("A", "x"), ("A", "y"), ("B", "x"), ("B", None)]
    price_rows = [
        ("A", march_date(1), 1.0, 10),
        ("A", march_date(1), 1.0, None),
        ("B", march_date(31), 4.0, 5),
    ]
    price_rows += [("B", date(2024, 4, 1), None, None), ("B", None, 9.0, 9)]
    news = make_headlines(("A", "up"), ("A", None), ("B", "down"), ("C", "up"))
    expected = [
        ("x", march_date(1), 2.0, 15, 3, 0.0),
        ("y", march_date(1), 1.0, 10, 2, 0.125),
    ]
    expected += [("x", date(2024, 4, 1), None, None, 0, None)]
    check(
        sentiment.sector_trends,
        expected,
        universe=universe,
        prices_daily=price_rows,
        news=news,
    )


def test_top_mover_handles_ties_and_negative_returns(check):
    price_rows = closes("A", {1: 2.0, 4: 4.0, 5: 1.0}) + closes("A", {4: 3.0})
    price_rows += closes("B", {1: 1.0, 4: 2.0, 5: 0.0}) + closes(
        "C", {1: 8.0, 5: 4.0, 6: 4.0}
    )
    price_rows += closes("UNTRACKED", {1: 1.0, 4: 9.0})
    expected = [
        (march_date(1), 3, 0, 0, None, None),
        (march_date(4), 2, 2, 0, "A", 1.0),
    ]
    expected += [
        (march_date(5), 2, 0, 2, "C", -0.5),
        (march_date(6), 1, 0, 0, "C", 0.0),
    ]
    universe = [(ticker, "x") for ticker in "AABC"]
    check(
        prices.daily_market_summary,
        expected,
        universe=universe,
        prices_daily=price_rows,
    )


def test_accuracy_compares_latest_forecast_per_date_to_next_close(check):
    forecast_rows = [
        ("A", march_date(1), 0.0, 0.0, None),
        ("A", march_date(1), 11.0, None, FETCHED_AT),
    ]
    forecast_rows += [
        ("A", march_date(2), 17.0, None, None),
        ("A", march_date(5), 1.0, 1.0, None),
    ]
    price_rows = closes("A", {1: 10.0, 4: 20.0}) + closes("A", {4: 19.0})
    check(
        forecasts.forecast_accuracy,
        [("A", 2, 2.0, None)],
        forecasts=forecast_rows,
        prices_daily=price_rows,
    )


def test_index_audit_reports_every_status(check):
    sections = [
        (n, "A", year, None, None)
        for n, year in enumerate([2020, 2020, 2021, 2022, 2023])
    ]
    ledger = [("A", 2020), ("A", 2020), ("A", 2021), ("a", 2020), ("A", None)]
    expected = [("A", 2020, 2, 2, 1, "indexed"), ("A", 2021, 1, 1, 0, "no_vectors")]
    expected += [("A", 2022, 1, 0, 1, "interrupted"), ("A", 2023, 1, 0, 0, "pending")]
    expected += [("a", 2020, 0, 1, 0, "orphan")]
    chunks = [make_chunk("A", 2020), make_chunk("A", 2022)]
    check(
        indexing.index_audit,
        expected,
        filings=sections,
        index_ledger=ledger,
        chunks=chunks,
    )


def test_ticker_year_grid_covers_seven_years_and_counts_only_annual_reports(check):
    dates = [
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2024, 1, 1),
        date(2024, 12, 31),
        None,
    ]
    feed = [
        (n, "A", "10-K", filed_at, "")
        for n, filed_at in enumerate([*dates, date(2025, 1, 1)])
    ]
    feed += [(9, "A", "10-K/A", march_date(1), "")]
    sections = [(n, "A", 2024, None, None) for n in range(3)]
    counts = {2018: (0, 1), 2024: (3, 2)}
    expected = [("A", year, *counts.get(year, (0, 0))) for year in range(2018, 2025)]
    universe = [("A", "x"), ("A", "y"), (None, "x")]
    check(
        filings.ticker_year_grid,
        expected,
        universe=universe,
        filings=sections,
        filing_feed=feed,
    )


def test_document_lookup_uses_only_top_hit(check):
    chunks = [
        make_chunk("A", 2020, 1.0),
        make_chunk("B", 2020, 2.0),
        make_chunk("C", 2020, 0.0, 1.0),
    ]
    chunks += [make_chunk("B", 2021, 0.0, 0.0, 1.0)]
    query_vectors = [vector(1.0), vector(0.1, 1.0), vector(0.0, 0.0, 1.0)]
    questions = [(n, "search", "?", 5, v, None) for n, v in enumerate(query_vectors)]
    sections = [
        (5, "A", 2020, "new", None),
        (4, "A", 2020, None, None),
        (6, "B", 2021, "b", None),
    ]
    tables = {
        "universe": [("A", "y"), ("A", "Z"), ("A", "y"), ("A", None)],
        "filings": sections,
    }
    expected = [(0, "A_2020_0", 4, None, "Z, y"), (2, "B_2021_0", 6, "b", None)]
    check(
        search.top_hit_document, expected, chunks=chunks, questions=questions, **tables
    )


def test_sentiment_counts_break_ties_by_label(check):
    news = make_headlines(("A", "UP"), ("A", "down"), (None, "up"), ("B", None))
    expected = [(False, "A", "Negative", 1, 1), (False, "A", "Positive", 1, 2)]
    expected += [(False, "B", "Neutral", 1, 1), (True, "All", "Positive", 2, 1)]
    expected += [(True, "All", "Negative", 1, 2), (True, "All", "Neutral", 1, 3)]
    check(sentiment.sentiment_counts, expected, news=news)


def test_top_terms_use_global_vocabulary(check):
    titles = ["all the oil OIL once", "all the gas coal", "all oil gas coal", "all"]
    expected = [("A", 1, "oil", 2), ("A", 2, "coal", 1), ("A", 3, "gas", 1)]
    news = make_headlines(*zip(["A", "A", None, "B"], titles))
    check(
        topics.ticker_top_terms, [(*row, "oil coal gas") for row in expected], news=news
    )


def test_yearly_bar_averages_include_duplicate_timestamps(check):
    timestamps = [datetime(2023, 12, 31, 23, 59, 59)] * 3 + [datetime(2024, 1, 1), None]
    values = [(1.0, 2), (3.0, None), (INF, 5), (NAN, None), (9.0, 9)]
    feed = [
        (n, "A", timestamp, *values[n], FETCHED_AT)
        for n, timestamp in enumerate(timestamps)
    ]
    check(
        bars.yearly_averages,
        [("A", 2023, 2.0, 3.5), ("A", 2024, None, None)],
        price_feed=feed,
    )


def test_yearly_prices_include_zeros_and_duplicates(check):
    price_rows = [("A", march_date(1), 3.0, 2**31)] * 2 + [
        ("A", march_date(4), 0.0, None)
    ]
    price_rows += [
        ("A", date(2023, 12, 31), None, None),
        (None, march_date(1), 1.0, 1),
        ("A", None, 1.0, 1),
    ]
    expected = [("A", 2023, None, None), ("A", 2024, 2.0, 2**32)]
    check(prices.yearly_price_volume, expected, prices_daily=price_rows)


def test_latest_forecast_breaks_ties_by_timestamp_then_value(spark, tmp_path):
    expected = [
        ("A", march_date(2), None, 1.0, FETCHED_AT),
        ("B", march_date(1), 2.0, 3.0, None),
    ]
    superseded = [
        ("A", march_date(2), 9.0, 9.0, None),
        ("A", None, 9.0, 9.0, FETCHED_AT),
    ]
    superseded += [
        ("B", march_date(1), 2.0, None, None),
        ("B", march_date(1), 1.0, 9.0, None),
    ]
    data_dir = write_tables(tmp_path, forecasts=superseded + expected * 2)
    actual = rows(forecasts.latest_forecast(spark, data_dir))
    assert [row[:5] for row in actual] == expected
    record = {
        "ticker": "A",
        "date": "2024-03-02",
        "arima_forecast": None,
        "sarima_forecast": 1.0,
    }
    assert json.loads(actual[0][5]) == record


def test_latest_filing_selects_last_annual_report_on_latest_date(check):
    feed = [(1, "A", "10-K", march_date(2), ""), (2, "A", "10-K", march_date(2), None)]
    feed += [
        (3, "A", "10-K", march_date(1), ""),
        (4, "A", "10-K", None, ""),
        (5, "B", "10-K", None, ""),
    ]
    feed += [(6, "A", "10-K/A", march_date(9), ""), (7, "C", "10-k", march_date(9), "")]
    check(
        filings.latest_filing,
        [("A", 2, march_date(2)), ("B", 5, None)],
        filing_feed=feed,
    )


def test_filing_lookup_returns_first_section_even_with_null_text(check):
    sections = [
        (2, "A", 2021, "text", None),
        (1, "A", 2021, None, None),
        (3, "A", None, "x", None),
    ]
    sections += [(4, "B", 2021, "unasked", None)]
    ledger = [("A", 2021), ("A", 2021), ("A", None), ("A", 2022)]
    expected = [("A", 2021, 1, None, 1_609_459_200_000_000_000)]
    check(filings.lookup_filings, expected, filings=sections, index_ledger=ledger)


def test_last_two_calendar_years_start_on_january_first(check):
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2021, 12, 31)]
    price_rows = [("A", day, 1.0, 1) for day in days] + [("A", days[2], 2.0, 1)]
    price_rows += closes("A", {1: None}) + [("SHORT", day, 1.0, 1) for day in days[::2]]
    expected = [("A", days[1], 1.0, 1), ("A", days[2], 2.0, 2)]
    check(prices.last_calendar_years, expected, prices_daily=price_rows)


def test_row_counts_are_case_sensitive_and_avoid_join_fanout(check):
    check(
        ticker_row_counts,
        [
            ("A", True, 2, 3, 1, 0, 1, 0),
            ("a", False, 0, 0, 1, 1, 0, 2),
            ("B", True, *[0] * 6),
        ],
        universe=[("A", "x"), ("A", "y"), ("B", None)],
        price_feed=[make_bar(1, 1, NAN), make_bar(2, 1, 1.0)],
        prices_daily=closes("A", {1: 1.0}) * 3,
        news=make_headlines(("A", ""), ("a", ""), (None, "")),
        filings=[(1, "a", None, None, None)],
        chunks=[make_chunk("A", 2020)],
        forecasts=[("a", None, None, None, None)] * 2,
    )

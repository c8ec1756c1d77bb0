import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    data_files,
    fail,
    reopen,
    rows,
    rows_scanned,
    run_sql,
    sql_rows,
)
from tickerloom.jobs.documents import ingest_filings, ingest_news
from tickerloom.operators.articles import examine_replies
from tickerloom.plans import filings, news
from tickerloom.plans.context import NIGHTLY_RUN, create_seeded_warehouse
from tickerloom.sources.files import read_table, write_files


def test_clean_filings(spark, data_dir):
    bodies = sql_rows(data_dir, "SELECT filing_id, body FROM filing_feed")
    expected = [(filing_id, brute_force.clean_text(body)) for filing_id, body in bodies]
    assert_rows_equal(filings.clean_filings(spark, data_dir), expected)


def test_ingests_latest_filing_per_year(spark, data_dir):
    expected = brute_force.unstored_sections(
        data_dir, brute_force.sections_by_year(data_dir)
    )
    assert_rows_equal(filings.filing_ingest(spark, data_dir), expected)


def test_backfills_missing_years_from_latest_filing(spark, data_dir):
    candidates = brute_force.sections_by_year(data_dir, match_year=False)
    expected = brute_force.unstored_sections(data_dir, candidates)
    assert_rows_equal(filings.filing_ingest_newest(spark, data_dir), expected)


@pytest.mark.parametrize("match_year", [True, False])
def test_filing_ingest_is_idempotent(spark, warehouse, odd_dir, match_year):
    inputs = [read_table(spark, odd_dir, name) for name in ("filing_feed", "universe")]
    assert not ingest_filings(warehouse, *inputs, NIGHTLY_RUN, match_year).isEmpty()
    assert ingest_filings(warehouse, *inputs, NIGHTLY_RUN, match_year).isEmpty()


def test_jsonl_news_ingest_deduplicates_assigns_ids_and_quarantines_rejects(
    spark, odd_dir, tmp_path
):
    write_files(
        read_table(spark, odd_dir, "news_feed"),
        str(tmp_path / "news_feed.json"),
        "json",
    )
    responses_df = read_table(spark, str(tmp_path), "news_feed", "json")
    warehouse = create_seeded_warehouse(spark, odd_dir, "news")
    universe_df = read_table(spark, odd_dir, "universe")

    inserted_df = ingest_news(warehouse, responses_df, universe_df, NIGHTLY_RUN)
    assert_rows_equal(
        inserted_df.drop("news_id"), run_sql(odd_dir, news.NEW_HEADLINES_SQL)
    )
    rejects = rows(warehouse.news_quarantine.read())
    assert ("news", 3, 3, "bad_article", '"text"') in rejects
    assert ("news", 20, 0, "bad_reply", "null") in rejects

    assert ingest_news(warehouse, responses_df, universe_df, NIGHTLY_RUN).isEmpty()
    assert rows(warehouse.news_quarantine.read()) == rejects
    total, distinct = (
        warehouse.news.read().agg(count("*"), count_distinct("news_id")).first()
    )
    assert total == distinct


@pytest.mark.parametrize("record_is_small", [True, False])
def test_parses_only_new_responses_and_skips_empty_writes(
    spark, warehouse, odd_dir, monkeypatch, record_is_small
):
    monkeypatch.setattr("tickerloom.jobs.documents.is_small", lambda _: record_is_small)
    feed_df, universe_df = (
        read_table(spark, odd_dir, name) for name in ("news_feed", "universe")
    )
    parsed_ids = []

    def run_ingest(responses_df, tickers_df) -> list[int]:
        parsed_ids.clear()
        ingest_news(warehouse, responses_df, tickers_df, NIGHTLY_RUN)
        return parsed_ids

    def parse_spy(responses_df):
        parsed_ids.extend(sorted(row.fetch_id for row in responses_df.collect()))
        return examine_replies(responses_df)

    monkeypatch.setattr("tickerloom.jobs.documents.examine_replies", parse_spy)
    single_ticker_df = universe_df.filter("ticker = 'BBB'")
    assert run_ingest(feed_df.filter("fetch_id != 3"), single_ticker_df) == [4, 5]
    assert run_ingest(feed_df, single_ticker_df) == [3]
    assert run_ingest(feed_df, universe_df.filter("ticker != 'AAA'")) == [6, 7, 8]
    files = data_files(warehouse.location)
    assert (
        run_ingest(feed_df, single_ticker_df) == []
        and data_files(warehouse.location) == files
    )
    processed_rows = rows(
        warehouse.processed_replies.read().select("fetch_id", "run_no")
    )
    assert processed_rows == [(3, 2), (4, 1), (5, 1), (6, 3), (7, 3), (8, 3)]


def test_new_response_id_filter_is_pushed_down_to_scan(
    spark, warehouse, tmp_path, monkeypatch
):
    columns = [
        "id fetch_id",
        "'A' ticker",
        "localtimestamp() fetched_at",
        "'[]' articles",
    ]
    source_df = spark.range(20_000, numPartitions=20).selectExpr(*columns)
    write_files(source_df, str(tmp_path / "news_feed.parquet"))
    feed_df = read_table(spark, str(tmp_path), "news_feed")
    scanned_row_counts = []
    ingest_news(
        warehouse,
        feed_df.filter("fetch_id BETWEEN 1 AND 17999"),
        source_df,
        NIGHTLY_RUN,
    )

    def parse_spy(responses_df):
        scanned_row_counts.append(rows_scanned(responses_df, "news_feed"))
        return examine_replies(responses_df)

    monkeypatch.setattr("tickerloom.jobs.documents.examine_replies", parse_spy)
    ingest_news(warehouse, feed_df, source_df, NIGHTLY_RUN)
    assert (
        scanned_row_counts == [3000]
        and warehouse.processed_replies.read().count() == 20_000
    )


def test_news_ingest_recovers_from_failure_to_mark_responses_processed(
    spark, odd_dir, monkeypatch
):
    inputs = [read_table(spark, odd_dir, name) for name in ("news_feed", "universe")]
    baseline, interrupted = (
        create_seeded_warehouse(spark, odd_dir, "news") for _ in range(2)
    )
    inserted_df = ingest_news(baseline, *inputs, NIGHTLY_RUN)
    monkeypatch.setattr(interrupted.processed_replies, "append", fail)
    with pytest.raises(OSError):
        ingest_news(interrupted, *inputs, NIGHTLY_RUN)
    restarted = reopen(interrupted)
    assert ingest_news(restarted, *inputs, NIGHTLY_RUN).isEmpty()
    for name in ("news", "news_quarantine", "processed_replies"):
        assert rows(getattr(restarted, name).read()) == rows(
            getattr(baseline, name).read()
        )
    assert (
        restarted.processed_replies.read().agg(F.sum("n_added")).first()[0]
        == inserted_df.count()
    )

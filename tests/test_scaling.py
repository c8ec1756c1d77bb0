"""Tests for query plan properties that determine scalability on a large cluster."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests import odd_tables
from tests.support import final_plan, frame, rows, session_settings
from tickerloom import runtime
from tickerloom.jobs.documents import ingest_filings, store_news_responses
from tickerloom.operators.filings import (
    newest_of_each_year,
    group_requested_reports,
    extract_requested_sections,
)
from tickerloom.operators.forecasts import forecast_both
from tickerloom.operators.rows import lookup_join
from tickerloom.plans import filings, prices, search, sentiment, statements, topics
from tickerloom.plans.context import NIGHTLY_RUN
from tickerloom.sources.files import read_table
from tickerloom.sources.schemas import FILING_FEED

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_optimization_applies_between_aggregations(spark, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts_df = spark.range(300_000, numPartitions=8).withColumn("key", skewed_key)
    with session_settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in final_plan(joined_df.groupBy("key").max())


def test_scoring_tokenizes_once_without_shuffle_or_python_udfs(
    spark, small_dir, large_inputs
):
    plan = final_plan(sentiment.sentiment_label(spark, small_dir))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("regexp_extract_all") == 1


def test_section_is_extracted_once_without_shuffle(spark, small_dir, large_inputs):
    plan = final_plan(filings.extract_section(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "body" not in final_plan(filings.latest_filing(spark, small_dir))
    single_year_df = statements.adhoc_sql(spark, small_dir)
    assert "GreaterThanOrEqual(trade_date,2021-01-01)" in final_plan(single_year_df)
    single_ticker_df = sentiment.yearly_sentiment_prices(spark, small_dir, "ZQVOR")
    assert final_plan(single_ticker_df).count("EqualTo(ticker,ZQVOR)") == 2


def test_ingest_parses_only_filings_eligible_for_storage(spark, warehouse, monkeypatch):
    def make_filing(filing_id: int, ticker: str, body: str) -> tuple:
        return (filing_id, ticker, "10-K", datetime(2024, 1, filing_id).date(), body)

    def run_ingest(forbidden_pattern: str) -> int:
        def fake_item_section(body: str, item: str):
            section = when(col(body) != "no review", "text")
            return when(
                col(body).rlike(forbidden_pattern), raise_error(body)
            ).otherwise(section)

        monkeypatch.setattr(
            "tickerloom.operators.filings.item_section", fake_item_section
        )
        return ingest_filings(
            warehouse, feed_df, universe_df, odd_tables.FETCHED_AT
        ).count()

    reports = [
        make_filing(1, "A", "older"),
        make_filing(2, "A", "newest"),
        make_filing(3, "B", "untracked"),
    ]
    reports += [make_filing(4, "C", "older"), make_filing(5, "C", "no review")]
    universe_df = frame(spark, "ticker string", [("A",), ("C",)])
    feed_df = frame(spark, FILING_FEED, reports)
    assert run_ingest(forbidden_pattern="older|untracked") == 1
    assert run_ingest(forbidden_pattern=".") == 0

    feed_df = frame(spark, FILING_FEED, [*reports, make_filing(6, "C", "mended")])
    assert run_ingest(forbidden_pattern="^(?!mended)") == 1
    assert rows(warehouse.sectionless_reports.read().select("ticker", "filing_id")) == [
        ("C", 5)
    ]


def test_requested_filing_ids_are_pushed_down_to_body_scan(
    spark, small_dir, large_inputs
):
    feed_df = read_table(spark, small_dir, "filing_feed")
    requested_df = newest_of_each_year(feed_df, range(2024, 2025))
    min_id = requested_df.agg(F.min("filing_id")).first()[0]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(
            extract_requested_sections(feed_df, group_requested_reports(requested_df))
        )
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "body" in line
    )
    assert f"GreaterThanOrEqual(filing_id,{min_id})" in scan
    assert extract_requested_sections(
        feed_df, group_requested_reports(requested_df.limit(0))
    ).isEmpty()


def test_store_news_responses_reads_each_response_once(
    spark, warehouse, odd_dir, large_inputs
):
    feed_df, universe_df = (
        read_table(spark, odd_dir, name) for name in ("news_feed", "universe")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inserted_df = store_news_responses(
        warehouse,
        feed_df.mapInArrow(count_rows, feed_df.schema),
        universe_df,
        NIGHTLY_RUN,
    )
    assert inserted_df.count() and warehouse.news_quarantine.read().count()
    assert rows_read.value == feed_df.count()


def test_both_forecasts_share_one_shuffle(spark, small_dir):
    series_df = read_table(spark, small_dir, "prices_daily").drop("volume").dropna()
    assert final_plan(forecast_both(series_df)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        prices.daily_market_summary,
        sentiment.sector_trends,
        sentiment.sentiment_impact,
        topics.ticker_top_terms,
        search.cosine_top_k,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(spark, small_dir, query):
    with session_settings(spark, LARGE_TABLE_CONF):
        assert not re.search("Broadcast|Cartesian", final_plan(query(spark, small_dir)))


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        runtime.shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_fake_session("yarn", None))
    output_file = runtime.materialize(spark.range(3), "numbers").inputFiles()[0]
    assert runtime.shared_folder(spark).removeprefix("file:") in output_file

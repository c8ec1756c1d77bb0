"""Queries that flatten, validate, load and order news."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.dates import clock_literal, time_to_date
from tickerloom.jobs.documents import ingest_news, quarantine_replies
from tickerloom.jobs.prices import quarantine_bars
from tickerloom.operators import articles
from tickerloom.operators.rows import ALL_TICKERS, union_batches
from tickerloom.plans.context import (
    NIGHTLY_RUN,
    TRACKED_SQL,
    read_text_table,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from tickerloom.runtime import run_concurrently
from tickerloom.sources.files import read_table

REPLY_IS_ARRAY_SQL = "if(json_valid(articles), json_type(articles) = 'ARRAY', false)"
REPLY_ELEMENTS_SQL = f"""
    SELECT *, CASE WHEN json_type(element, '$.providerPublishTime') IN ('BIGINT', 'UBIGINT')
                    AND seconds BETWEEN 0 AND 253402300799
                   THEN make_timestamp(seconds * 1000000) END AS news_time
    FROM (
        SELECT *, TRY_CAST(element ->> '$.providerPublishTime' AS BIGINT) AS seconds
        FROM (SELECT fetch_id, ticker, unnest(elements) AS element,
                     CAST(generate_subscripts(elements, 1) AS INT) AS article_no
              FROM (SELECT *, CASE WHEN {REPLY_IS_ARRAY_SQL}
                                   THEN json_extract(articles, '$[*]') END AS elements
                    FROM news_feed)))"""


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the news service responses into one typed row per article."""
    return articles.flatten_articles(read_text_table(spark, data_dir, "news_feed"))


FLAT_ARTICLES_SQL = f"""
    SELECT fetch_id, article_no, ticker, news_time, coalesce(element ->> '$.title', '') AS title,
           coalesce(element ->> '$.link', '') AS url,
           coalesce(element ->> '$.publisher', '') AS news_source
    FROM ({REPLY_ELEMENTS_SQL}) WHERE news_time IS NOT NULL"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid price and news feed records and return the rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    write_tasks = [
        partial(quarantine_bars, warehouse, read_table(spark, data_dir, "price_feed")),
        partial(
            quarantine_replies, warehouse, read_text_table(spark, data_dir, "news_feed")
        ),
    ]
    return union_batches(run_concurrently(spark, write_tasks)).drop("raw_record")


FEED_REJECTS_SQL = f"""
    SELECT * FROM (
        SELECT 'price' AS feed, seq AS record_id, 0 AS article_no,
               CASE WHEN ticker IS NULL THEN 'no_ticker' WHEN bar_time IS NULL THEN 'bad_time'
                    WHEN isfinite(close_price) IS NOT TRUE THEN 'bad_close'
                    WHEN volume IS NULL THEN 'no_volume' END AS reason
        FROM price_feed
        UNION ALL
        SELECT 'news', fetch_id, 0,
               CASE WHEN ticker IS NULL THEN 'no_ticker'
                    WHEN NOT {REPLY_IS_ARRAY_SQL} THEN 'bad_reply' END
        FROM news_feed
        UNION ALL
        SELECT 'news', fetch_id, article_no,
               CASE WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'bad_article'
                    WHEN news_time IS NULL THEN 'bad_time' END
        FROM ({REPLY_ELEMENTS_SQL}) WHERE ticker IS NOT NULL)
    WHERE reason IS NOT NULL"""


def news_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Ingest new headlines for tracked tickers and return the inserted rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, "news")
    responses = read_table(spark, data_dir, "news_feed")
    universe = read_table(spark, data_dir, "universe")
    return ingest_news(warehouse, responses, universe, run_time).drop("news_id")


NEW_HEADLINES_SQL = f"""
    SELECT ticker, news_time, title, url, news_source
    FROM ({FLAT_ARTICLES_SQL}) ANTI JOIN news USING (ticker, news_time, title)
    WHERE {TRACKED_SQL} AND news_time >= TIMESTAMP '2017-12-12 02:15:00'
    QUALIFY row_number() OVER (PARTITION BY ticker, news_time, title
                               ORDER BY fetch_id, article_no) = 1"""


def news_incremental_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = NIGHTLY_RUN,
    initial_sectors: Sequence[str] = ("cloud", "chip"),
    delayed_day: date = date(2024, 12, 4),
) -> DataFrame:
    """Load news incrementally in four runs and return the log of processed responses.

    The first two runs cover only `initial_sectors`. The first excludes responses fetched on
    `delayed_day` or from the run date onward. The third covers all tickers, so the fourth is a no-op.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, "news")
    responses, universe = (
        read_table(spark, data_dir, name) for name in ("news_feed", "universe")
    )
    fetch_date = time_to_date("fetched_at")
    initial_universe = universe.filter(col("sector").isin(*initial_sectors))
    is_on_time = (fetch_date != clock_literal(delayed_day)) & (
        fetch_date < clock_literal(run_time.date())
    )
    runs = [
        (responses.filter(is_on_time), initial_universe),
        (responses, initial_universe),
        *[(responses, universe)] * 2,
    ]
    for run_no, (run_responses, run_universe) in enumerate(runs, 1):
        ingest_news(warehouse, run_responses, run_universe, run_time, run_no=run_no)
    return warehouse.processed_replies.read().drop("ticker")


PROCESSED_REPLIES_SQL = f"""
    WITH runs AS (
        SELECT fetch_id, CASE
            WHEN NOT EXISTS (SELECT * FROM universe
                             WHERE ticker = feed.ticker AND sector IN ('cloud', 'chip')) THEN 3
            WHEN CAST(fetched_at AS DATE) = '2024-12-04' OR fetched_at >= '2024-12-10' THEN 2
            ELSE 1 END AS run_no
        FROM news_feed feed WHERE {TRACKED_SQL}),
    articles AS ({FLAT_ARTICLES_SQL}),
    added AS (
        SELECT fetch_id
        FROM articles JOIN runs USING (fetch_id) ANTI JOIN news USING (ticker, news_time, title)
        WHERE news_time >= TIMESTAMP '2017-12-12 02:15:00'
        QUALIFY row_number() OVER (PARTITION BY ticker, news_time, title
                                   ORDER BY run_no, fetch_id, article_no) = 1)
    SELECT *, (SELECT count(*) FROM articles WHERE fetch_id = runs.fetch_id) AS n_articles,
           (SELECT count(*) FROM ({FEED_REJECTS_SQL})
            WHERE feed = 'news' AND record_id = runs.fetch_id) AS n_rejected,
           (SELECT count(*) FROM added WHERE fetch_id = runs.fetch_id) AS n_added
    FROM runs"""


def ticker_timeline(
    spark: SparkSession, data_dir: str, ticker: str = ALL_TICKERS
) -> DataFrame:
    """Number the headlines for one ticker or 'All' chronologically, overall and per ticker."""
    return articles.build_timeline(read_table(spark, data_dir, "news"), ticker)


HEADLINE_TIMELINE_SQL = """
    SELECT news_id, ticker, CAST(news_time AS DATE) AS news_date,
           row_number() OVER (ORDER BY news_time NULLS LAST, news_id) AS overall_no,
           row_number() OVER (PARTITION BY ticker
                              ORDER BY news_time NULLS LAST, news_id) AS ticker_no
    FROM news"""

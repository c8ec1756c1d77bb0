"""Queries for headline term frequencies and topic models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators import terms, topics
from tickerloom.operators.insights import label_headlines
from tickerloom.operators.rows import ALL_TICKERS
from tickerloom.operators.topics import TOPIC_WORD_COLUMNS, TopicSettings
from tickerloom.plans.context import read_text_table
from tickerloom.sources.files import read_table


def _read_news_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lexicon = read_table(spark, data_dir, "lexicon")
    return read_text_table(spark, data_dir, "news"), terms.get_stop_words(lexicon)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms per headline, excluding stop words and rare or very common terms."""
    news, stop_words = _read_news_and_stop_words(spark, data_dir)
    return terms.build_document_term_counts(news, "news_id", "title", stop_words)


TERM_COUNTS_SQL = r"""
    SELECT news_id, term, CAST(count(*) AS INT) AS term_count,
           count(*) OVER (PARTITION BY term) AS doc_count
    FROM (SELECT news_id, unnest(regexp_extract_all(lower(title), '[\pL\pN_]{2,}')) AS term
          FROM news)
    WHERE term NOT IN (SELECT token FROM lexicon WHERE is_stop) GROUP BY news_id, term
    QUALIFY doc_count BETWEEN 2 AND 0.95 * (SELECT count(*) FROM news)"""


def ticker_top_terms(
    spark: SparkSession, data_dir: str, n_words: int = 10
) -> DataFrame:
    """Return each ticker's most frequent headline terms as ranked rows and a display string."""
    news, stop_words = _read_news_and_stop_words(spark, data_dir)
    top_terms = terms.get_top_terms(news, "ticker", "title", stop_words, n_words)
    return top_terms.select("ticker", "word_rank", "term", "weight", "top_words")


TOP_TERMS_SQL = f"""
    WITH ranked AS (
        SELECT ticker, term, CAST(sum(term_count) AS BIGINT) AS weight,
               CAST(row_number() OVER (PARTITION BY ticker ORDER BY weight DESC, term) AS INT) place
        FROM ({TERM_COUNTS_SQL}) JOIN news USING (news_id) WHERE ticker IS NOT NULL
        GROUP BY ticker, term QUALIFY place <= 10)
    SELECT ticker, place AS word_rank, term, weight, top_words FROM ranked
    JOIN (SELECT ticker, string_agg(term, ' ' ORDER BY place) AS top_words
          FROM ranked GROUP BY ticker) USING (ticker)"""


def topic_model(
    spark: SparkSession,
    data_dir: str,
    ticker: str = ALL_TICKERS,
    n_topics: int = 3,
    n_words: int = 10,
) -> DataFrame:
    """Fit 2 to 10 headline topics for one ticker or 'All' and return 5 to 20 words per topic."""
    news, stop_words = _read_news_and_stop_words(spark, data_dir)
    return topics.fit_headline_topics(
        news, stop_words, ticker, TopicSettings(n_topics)
    ).topic_lines(n_words)


def topic_model_per_ticker(
    spark: SparkSession, data_dir: str, n_topics: int = 3, n_words: int = 10
) -> DataFrame:
    """Fit a separate topic model for each ticker in a single run."""
    news, stop_words = _read_news_and_stop_words(spark, data_dir)
    top_words = topics.fit_topics_per_ticker(
        news, stop_words, TopicSettings(n_topics)
    ).top_words(n_words)
    ticker = col("corpus").alias("ticker")
    return top_words.select(
        ticker, *TOPIC_WORD_COLUMNS, "n_documents", "vocabulary_size"
    )


def topic_sentiment_trend(
    spark: SparkSession, data_dir: str, n_topics: int = 3
) -> DataFrame:
    """Compute each topic's share of headlines and its sentiment by month."""
    news, stop_words = _read_news_and_stop_words(spark, data_dir)
    model = topics.fit_headline_topics(
        news, stop_words, settings=TopicSettings(n_topics)
    )
    scored_headlines = label_headlines(news, read_table(spark, data_dir, "lexicon"))
    return topics.compute_topic_sentiment_trend(scored_headlines, model)

"""Queries that score headline and report sentiment and join the scores with prices."""

from string import Template

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import insights
from tickerloom.operators.rows import ALL_TICKERS, filter_ticker
from tickerloom.operators.sentiment import with_sentiment
from tickerloom.plans.context import WHITE_SPACE_SQL, read_text_table
from tickerloom.plans.prices import YEARLY_PRICE_VOLUME_SQL
from tickerloom.sources.files import read_table

# Adds a sentiment `score` for the expression $text to each row of $table, keyed by $key.
SCORED_ROWS_SQL = Template(
    f"""
    WITH texts AS (SELECT *, coalesce($text, '') AS body FROM $table),
    pieces AS (
        SELECT id, has_lower, generate_subscripts(parts, 1) AS place,
               regexp_replace(unnest(parts), '^[[:punct:]]+|[[:punct:]]+$$', '', 'g') AS piece
        FROM (SELECT $key AS id, regexp_matches(body, '\\p{{Ll}}') AS has_lower,
                     regexp_split_to_array(body, '{WHITE_SPACE_SQL}+') AS parts FROM texts)),
    tokens AS (
        SELECT *, if(kind = 'booster', valence, 0) AS boost,
               if(kind = 'negator', -0.74e0, 1) AS flip,
               min(place) FILTER (lower(piece) = 'but') OVER (PARTITION BY id) AS but_place
        FROM pieces LEFT JOIN lexicon ON lower(piece) = token WHERE piece <> ''),
    valences AS (
        SELECT id, kind,
               (valence + sign(valence) * (
                    if(has_lower AND piece = upper(piece) AND piece <> token, 0.733, 0)
                    + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w
                    + 0.9 * lag(boost, 3, 0) OVER w))
               * lag(flip, 1, 1) OVER w * lag(flip, 2, 1) OVER w * lag(flip, 3, 1) OVER w
               * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END v
        FROM tokens WINDOW w AS (PARTITION BY id ORDER BY place)),
    sums AS (SELECT id, sum(v) AS s FROM valences WHERE kind = 'word' GROUP BY id
             HAVING abs(s) >= 1e-9),
    amplified AS (
        SELECT texts.*, len(string_split(body, '?')) - 1 AS asks,
               coalesce(s + sign(s) * (0.292 * least(len(string_split(body, '!')) - 1, 4)
                   + CASE WHEN asks > 3 THEN 0.96 WHEN asks > 1 THEN 0.18 * asks ELSE 0 END), 0) a
        FROM texts LEFT JOIN sums ON $key = id)
    SELECT *, CAST(round(a / sqrt(a * a + 15), 4) AS DECIMAL(5, 4)) AS score FROM amplified"""
)
SCORED_HEADLINES_SQL = SCORED_ROWS_SQL.substitute(
    table="news", key="news_id", text="title"
)
SCORED_LOWER_CASE_SQL = SCORED_ROWS_SQL.substitute(
    table="news", key="news_id", text="lower(title)"
)
SCORED_SECTIONS_SQL = SCORED_ROWS_SQL.substitute(
    table="filings", key="section_id", text="mda_text"
)
MEAN_SCORE_SQL = "CAST(sum(score) AS DOUBLE) / count(score)"


def _read_news_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_text_table(spark, data_dir, "news"), read_table(
        spark, data_dir, "lexicon"
    )


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's sentiment from -1 to 1."""
    news, lexicon = _read_news_and_lexicon(spark, data_dir)
    return with_sentiment(news, "title", lexicon, "news_id").select(
        "news_id", "sentiment"
    )


HEADLINE_SCORES_SQL = f"""
    SELECT news_id, CAST(score AS DOUBLE) AS sentiment FROM ({SCORED_HEADLINES_SQL})"""


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each headline as positive, neutral or negative, ignoring case."""
    labelled = insights.label_headlines(*_read_news_and_lexicon(spark, data_dir))
    return labelled.select("news_id", "ticker", "clean_title", "sentiment", "label")


HEADLINE_LABELS_SQL = f"""
    SELECT news_id, ticker, body AS clean_title, CAST(score AS DOUBLE) AS sentiment,
           CASE WHEN score > 0.05 THEN 'Positive' WHEN score < -0.05 THEN 'Negative'
                ELSE 'Neutral' END AS label
    FROM ({SCORED_LOWER_CASE_SQL})"""


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines by sentiment label, per ticker and across all tickers."""
    return insights.count_sentiment_labels(*_read_news_and_lexicon(spark, data_dir))


LABEL_COUNTS_SQL = f"""
    WITH labels AS ({HEADLINE_LABELS_SQL}),
    counts AS (
        SELECT false AS combined, ticker, label, count(*) AS n_headlines FROM labels
        WHERE ticker IS NOT NULL GROUP BY ticker, label
        UNION ALL
        SELECT true, 'All', label, count(*) FROM labels GROUP BY label)
    SELECT *, CAST(row_number() OVER (PARTITION BY combined, ticker
                                      ORDER BY n_headlines DESC, label) AS INT) AS label_rank
    FROM counts"""


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean headline sentiment for every calendar day with news."""
    return insights.daily_sentiment(*_read_news_and_lexicon(spark, data_dir))


DAILY_SENTIMENT_SQL = f"""
    SELECT ticker, CAST(news_time AS DATE) AS news_date, count(*) AS n_headlines,
           {MEAN_SCORE_SQL} AS sentiment
    FROM ({SCORED_HEADLINES_SQL}) WHERE ticker IS NOT NULL AND news_time IS NOT NULL GROUP BY ALL"""


def yearly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean annual-report sentiment per ticker and year."""
    sections = read_text_table(spark, data_dir, "filings")
    return insights.yearly_sentiment(sections, read_table(spark, data_dir, "lexicon"))


YEARLY_SENTIMENT_SQL = f"""
    SELECT ticker, filing_year, count(*) AS n_sections, {MEAN_SCORE_SQL} AS sentiment
    FROM ({SCORED_SECTIONS_SQL})
    WHERE ticker IS NOT NULL AND filing_year IS NOT NULL GROUP BY ALL"""


def yearly_sentiment_prices(
    spark: SparkSession, data_dir: str, ticker: str = ALL_TICKERS
) -> DataFrame:
    """Join report sentiment with mean price and total volume on ticker and year."""
    return insights.yearly_sentiment_prices(
        filter_ticker(read_text_table(spark, data_dir, "filings"), ticker),
        read_table(spark, data_dir, "prices_daily"),
        read_table(spark, data_dir, "lexicon"),
    )


YEARLY_SENTIMENT_PRICES_SQL = f"""
    SELECT s.ticker, filing_year, sentiment, avg_price, total_volume
    FROM ({YEARLY_SENTIMENT_SQL}) s JOIN ({YEARLY_PRICE_VOLUME_SQL}) p
      ON s.ticker = p.ticker AND filing_year = price_year"""


def daily_sentiment_prices(
    spark: SparkSession, data_dir: str, ticker: str = ALL_TICKERS
) -> DataFrame:
    """Join daily close and volume with mean headline sentiment on ticker and date."""
    news, lexicon = _read_news_and_lexicon(spark, data_dir)
    prices = filter_ticker(read_table(spark, data_dir, "prices_daily"), ticker)
    return insights.daily_sentiment_prices(filter_ticker(news, ticker), prices, lexicon)


DAILY_SENTIMENT_PRICES_SQL = f"""
    SELECT p.*, sentiment, n_headlines FROM prices_daily p
    JOIN ({DAILY_SENTIMENT_SQL}) s ON p.ticker = s.ticker AND trade_date = news_date"""


def sentiment_impact(
    spark: SparkSession, data_dir: str, ticker: str = ALL_TICKERS
) -> DataFrame:
    """Compute per-ticker regression slopes of close and volume on daily headline sentiment."""
    return insights.sentiment_impact(daily_sentiment_prices(spark, data_dir, ticker))


SENTIMENT_SLOPES_SQL = f"""
    SELECT ticker, count(*) AS n_rows,
           if(max(sentiment) - min(sentiment) < 1e-9 OR count(DISTINCT close_price) = 1,
              0, regr_slope(close_price, sentiment)) AS price_slope,
           if(max(sentiment) - min(sentiment) < 1e-9 OR count(DISTINCT volume) = 1,
              0, regr_slope(volume, sentiment)) AS volume_slope
    FROM ({DAILY_SENTIMENT_PRICES_SQL})
    WHERE isfinite(close_price) AND volume IS NOT NULL GROUP BY ticker"""


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price, volume and headline sentiment by sector and month."""
    return insights.compute_sector_trends(
        read_table(spark, data_dir, "universe"),
        read_table(spark, data_dir, "prices_daily"),
        *_read_news_and_lexicon(spark, data_dir),
    )


SECTOR_TRENDS_SQL = f"""
    WITH members AS (SELECT DISTINCT ticker, sector FROM universe WHERE sector IS NOT NULL),
    facts AS (
        SELECT ticker, trade_date, close_price, volume FROM prices_daily
        UNION ALL BY NAME
        SELECT ticker, CAST(news_time AS DATE) AS trade_date, score FROM ({SCORED_HEADLINES_SQL}))
    SELECT sector, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
           avg(close_price) AS avg_price, CAST(sum(volume) AS BIGINT) AS total_volume,
           count(score) AS n_headlines, {MEAN_SCORE_SQL} AS sentiment
    FROM facts JOIN members USING (ticker) WHERE trade_date IS NOT NULL GROUP BY ALL"""

"""Analyze sentiment over time and its relationship to price and volume.

Inputs are aggregated to the join grain before joining, so duplicate keys cause no fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    regr_slope,
    row_number,
    when,
)

from tickerloom.functions.columns import is_finite
from tickerloom.functions.dates import period_start, time_to_date
from tickerloom.functions.text import normalize_title
from tickerloom.operators.filings import SECTION_KEY
from tickerloom.operators.prices import (
    partial_close_aggregates,
    mean_close_from_partials,
    aggregate_yearly_price_volume,
)
from tickerloom.operators.rows import ALL_TICKERS, drop_nulls, lookup_join
from tickerloom.operators.sentiment import (
    mean_from_fixed_point,
    mean_sentiment,
    to_fixed_point,
    sentiment_label,
    with_sentiment,
)

MIN_SENTIMENT_SPREAD = 1e-9


def score_headlines(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each headline that has a ticker and a timestamp, and add its `news_date`."""
    scored = with_sentiment(
        drop_nulls(news, "ticker", "news_time"), "title", lexicon, "news_id"
    )
    news_date = time_to_date("news_time").alias("news_date")
    return scored.select("news_id", "ticker", news_date, "sentiment")


def aggregate_daily_scores(scores: DataFrame) -> DataFrame:
    """Aggregate the output of `score_headlines` into a count and mean per ticker and day."""
    return scores.groupBy("ticker", "news_date").agg(
        count("*").alias("n_headlines"), mean_sentiment().alias("sentiment")
    )


def daily_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the mean headline score per ticker and calendar day; blank titles score 0."""
    return aggregate_daily_scores(score_headlines(news, lexicon))


def yearly_sentiment(sections: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the mean score of the full MD&A sections per ticker and filing year."""
    scored = with_sentiment(
        drop_nulls(sections, *SECTION_KEY), "mda_text", lexicon, "section_id"
    )
    return scored.groupBy(SECTION_KEY).agg(
        count("*").alias("n_sections"), mean_sentiment().alias("sentiment")
    )


def label_headlines(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the lowercased `clean_title`, its `sentiment` and its `label`; scoring ignores case."""
    normalized = news.withColumn("clean_title", normalize_title("title"))
    scored = with_sentiment(normalized, "clean_title", lexicon, "news_id")
    return scored.withColumn("label", sentiment_label())


def count_sentiment_labels(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count and rank headline labels, per ticker and across all tickers (`combined`)."""
    per_ticker = label_headlines(news, lexicon).groupBy("ticker", "label").count()
    is_combined = col("combined")
    rank_window = Window.partitionBy("combined", "ticker").orderBy(
        desc("n_headlines"), "label"
    )
    return (
        per_ticker.withColumn("combined", explode(lit([False, True])))
        .withColumn("ticker", when(is_combined, ALL_TICKERS).otherwise(col("ticker")))
        .filter(col("ticker").isNotNull())
        .groupBy("combined", "ticker", "label")
        .agg(F.sum("count").alias("n_headlines"))
        .withColumn("label_rank", row_number().over(rank_window))
    )


def yearly_sentiment_prices(
    sections: DataFrame, prices: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Join each year's report sentiment to that year's mean close and total volume."""
    price_stats = aggregate_yearly_price_volume(prices).withColumnRenamed(
        "price_year", "filing_year"
    )
    return (
        yearly_sentiment(sections, lexicon)
        .drop("n_sections")
        .join(price_stats, SECTION_KEY)
    )


def daily_sentiment_prices(
    news: DataFrame, prices: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Join price rows to same-day headline sentiment; weekend news is not carried forward."""
    daily_scores = daily_sentiment(news, lexicon).select(
        "ticker", col("news_date").alias("trade_date"), "sentiment", "n_headlines"
    )
    return lookup_join(prices, daily_scores, ["ticker", "trade_date"])


def sentiment_impact(daily_df: DataFrame) -> DataFrame:
    """Compute the least-squares slopes of close and volume on sentiment for each ticker.

    `daily_df` is the output of `daily_sentiment_prices`. A constant variable gives a slope of 0.
    """

    def compute_slope(target_col: str) -> Column:
        has_variance = (
            F.max("sentiment") - F.min("sentiment") >= MIN_SENTIMENT_SPREAD
        ) & (F.max(target_col) > F.min(target_col))
        return when(has_variance, regr_slope(target_col, "sentiment")).otherwise(0.0)

    return (
        daily_df.filter(is_finite("close_price") & col("volume").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("n_rows"),
            compute_slope("close_price").alias("price_slope"),
            compute_slope("volume").alias("volume_slope"),
        )
    )


def compute_sector_trends(
    universe: DataFrame, prices: DataFrame, news: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute mean close, total volume and headline sentiment per sector and month.

    Prices and headlines are pre-aggregated per ticker and month before joining to sectors, so a
    ticker with most of the rows cannot skew the join.
    """
    monthly_prices = (
        drop_nulls(prices, "ticker", "trade_date")
        .groupBy("ticker", period_start("trade_date", "month").alias("month_start"))
        .agg(*partial_close_aggregates(), F.sum("volume").alias("volume"))
    )
    monthly_sentiment = (
        score_headlines(news, lexicon)
        .groupBy("ticker", period_start("news_date", "month").alias("month_start"))
        .agg(F.sum(to_fixed_point()).alias("points"), count("*").alias("n_headlines"))
    )
    sector_lookup = (
        drop_nulls(universe, "ticker", "sector").select("ticker", "sector").distinct()
    )
    return (
        monthly_prices.unionByName(monthly_sentiment, allowMissingColumns=True)
        .join(sector_lookup, "ticker")
        .groupBy("sector", "month_start")
        .agg(
            mean_close_from_partials().alias("avg_price"),
            F.sum("volume").alias("total_volume"),
            coalesce(F.sum("n_headlines"), lit(0)).alias("n_headlines"),
            mean_from_fixed_point(F.sum("points"), F.sum("n_headlines")).alias(
                "sentiment"
            ),
        )
    )

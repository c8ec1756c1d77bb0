"""Parse, validate and deduplicate articles from news API responses, and build the timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    to_json,
    try_variant_get,
    when,
)

from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import epoch_to_time, time_to_date
from tickerloom.functions.json import is_json_object, json_integer, parse_json_array
from tickerloom.functions.text import null_to_empty
from tickerloom.operators.ordering import SortedRows
from tickerloom.operators.rows import ALL_TICKERS, filter_ticker, first_per_key

# Source JSON field names and the output columns they map to.
TIME_FIELD = "providerPublishTime"
TEXT_FIELDS = {"title": "title", "link": "url", "publisher": "news_source"}
REPLY_KEY = ["fetch_id", "ticker"]
HEADLINE_KEY = ["ticker", "news_time", "title"]


def _parse_articles() -> Column:
    return parse_json_array("articles", [TIME_FIELD, *TEXT_FIELDS])


def _publish_time(article_col: str) -> Column:
    return epoch_to_time(json_integer(article_col, TIME_FIELD))


def _text_columns(article_col: str) -> list[Column]:
    return [
        null_to_empty(try_variant_get(article_col, f"$.{field}", "string")).alias(
            column
        )
        for field, column in TEXT_FIELDS.items()
    ]


def flatten_articles(responses: DataFrame) -> DataFrame:
    """Explode responses into one typed row per article with a valid publish time.

    `article_no` is the 1-based position in the response. Missing text fields become empty strings.
    Malformed responses and elements are dropped; `examine_replies` reports the reasons.
    """
    exploded = responses.select(
        "fetch_id", "ticker", posexplode(_parse_articles()).alias("index", "article")
    )
    return exploded.select(
        "fetch_id",
        (col("index") + 1).alias("article_no"),
        "ticker",
        evaluate_once(_publish_time("article")).alias("news_time"),
        *_text_columns("article"),
    ).filter(col("news_time").isNotNull())


def examine_replies(responses: DataFrame) -> DataFrame:
    """Validate responses, returning one row per array element and one per invalid response.

    Each response is parsed once. The result feeds both `accepted_articles` and `article_rejects`.
    """
    parsed_articles = when(col("ticker").isNotNull(), _parse_articles())
    response_error = when(col("ticker").isNull(), "no_ticker").when(
        col("list").isNull(), "bad_reply"
    )
    article_error = when(
        col("index").isNotNull() & col("news_time").isNull(),
        when(is_json_object("article"), "bad_time").otherwise("bad_article"),
    )
    exploded = (
        responses.withColumn("list", evaluate_once(parsed_articles))
        .select(
            *("fetch_id", "ticker", "list"),
            response_error.alias("reply_reason"),
            when(col("list").isNull(), null_to_empty("articles")).alias("raw_reply"),
        )
        .select("*", posexplode_outer("list").alias("index", "article"))
        .withColumn("news_time", evaluate_once(_publish_time("article")))
    )
    raw_record = coalesce("raw_reply", to_json("article"))
    return exploded.select(
        "fetch_id",
        coalesce(col("index") + 1, lit(0)).alias("article_no"),
        *("ticker", "news_time", *_text_columns("article")),
        coalesce("reply_reason", article_error).alias("reason"),
        when(col("news_time").isNull(), raw_record).alias("raw_record"),
    )


def accepted_articles(validated: DataFrame) -> DataFrame:
    """Return the valid articles, equivalent to the `flatten_articles` rows that have a ticker."""
    return validated.filter(col("news_time").isNotNull()).drop("reason", "raw_record")


def article_rejects(validated: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid articles and invalid responses (`article_no` 0)."""
    return validated.filter(col("reason").isNotNull()).select(
        lit("news").alias("feed"),
        coalesce("fetch_id", lit(-1)).alias("record_id"),
        *("article_no", "reason", "raw_record"),
    )


def deduplicate_headlines(articles: DataFrame) -> DataFrame:
    """Keep the first fetched article per ticker, time and title, along with its `fetch_id`."""
    return first_per_key(articles, HEADLINE_KEY, ["fetch_id", "article_no"]).drop(
        "article_no"
    )


def build_timeline(news: DataFrame, ticker: str = ALL_TICKERS) -> DataFrame:
    """Number headlines chronologically, overall and per ticker, with null timestamps last."""
    filtered = filter_ticker(news, ticker).select("news_id", "ticker", "news_time")
    ordered = SortedRows(filtered, ["news_time", "news_id"])
    return ordered.numbered_by_group("overall_no", "ticker", "ticker_no").select(
        "news_id",
        "ticker",
        time_to_date("news_time").alias("news_date"),
        "overall_no",
        "ticker_no",
    )

"""Named analyst reports built from warehouse tables, without modifying those tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickerloom.operators import forecasts, insights, topics
from tickerloom.operators.rows import last_per_key
from tickerloom.operators.terms import get_stop_words
from tickerloom.runtime import run_concurrently, repartition_if_small
from tickerloom.sources.lexicon import build_default_lexicon
from tickerloom.sources.warehouse import Warehouse

LABEL_COUNT_COLUMNS = {
    "n_positive": "Positive",
    "n_neutral": "Neutral",
    "n_negative": "Negative",
}


def _yearly_sentiment_prices(warehouse: Warehouse, lexicon: DataFrame) -> DataFrame:
    sections = repartition_if_small(warehouse.filings.read())
    prices = warehouse.prices_daily.read()
    return insights.yearly_sentiment_prices(sections, prices, lexicon)


def _daily_sentiment_prices(warehouse: Warehouse, lexicon: DataFrame) -> DataFrame:
    news = repartition_if_small(warehouse.news.read())
    prices = warehouse.prices_daily.read()
    return insights.daily_sentiment_prices(news, prices, lexicon)


def _sentiment_impact(warehouse: Warehouse, lexicon: DataFrame) -> DataFrame:
    return insights.sentiment_impact(_daily_sentiment_prices(warehouse, lexicon))


def _sentiment_counts(warehouse: Warehouse, lexicon: DataFrame) -> DataFrame:
    return insights.count_sentiment_labels(
        repartition_if_small(warehouse.news.read()), lexicon
    )


def _topic_model(warehouse: Warehouse, lexicon: DataFrame) -> DataFrame:
    return topics.fit_headline_topics(
        repartition_if_small(warehouse.news.read()), get_stop_words(lexicon)
    ).topic_lines()


def _latest_forecast(warehouse: Warehouse, lexicon: DataFrame) -> DataFrame:
    return forecasts.with_json_record(
        forecasts.latest_forecasts(warehouse.forecasts.read())
    )


REPORT_BUILDERS: dict[str, Callable[[Warehouse, DataFrame], DataFrame]] = {
    "yearly_sentiment_prices": _yearly_sentiment_prices,
    "daily_sentiment_prices": _daily_sentiment_prices,
    "sentiment_impact": _sentiment_impact,
    "sentiment_counts": _sentiment_counts,
    "topic_model": _topic_model,
    "latest_forecast": _latest_forecast,
}


def write_reports(
    warehouse: Warehouse,
    folder: str,
    names: Sequence[str] = tuple(REPORT_BUILDERS),
    lexicon: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write each named report in full to a new folder, `<folder>/<name>`, and read it back."""
    if unknown := sorted(set(names) - set(REPORT_BUILDERS)):
        raise ValueError(
            f"no report {', '.join(unknown)}; choose from {', '.join(REPORT_BUILDERS)}"
        )
    spark, names = warehouse.spark, list(dict.fromkeys(names))
    lexicon = build_default_lexicon(spark) if lexicon is None else lexicon
    warehouse.setup()

    def write_report(name: str) -> DataFrame:
        report = REPORT_BUILDERS[name](warehouse, lexicon)
        report.write.parquet(f"{folder}/{name}")
        return spark.read.schema(report.schema).parquet(f"{folder}/{name}")

    return dict(
        zip(
            names,
            run_concurrently(spark, [partial(write_report, name) for name in names]),
        )
    )


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ticker found in any report, with its latest or aggregate metrics.

    If a ticker is missing from a report, that report's counts are 0 and its other values are null.
    """
    label_counts = (
        when(col("label") == label, col("n_headlines")).alias(name)
        for name, label in LABEL_COUNT_COLUMNS.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            last_per_key(
                reports["yearly_sentiment_prices"], ["ticker"], ["filing_year"]
            ),
            reports["daily_sentiment_prices"].select(
                "ticker", lit(1).alias("n_daily_rows")
            ),
            reports["sentiment_impact"].drop("n_rows"),
            reports["sentiment_counts"]
            .filter("NOT combined")
            .select("ticker", *label_counts),
            reports["latest_forecast"].drop("created_at", "record_json"),
        ],
    )
    count_columns = ("n_daily_rows", *LABEL_COUNT_COLUMNS)
    return unioned.groupBy("ticker").agg(
        *(
            (
                coalesce(F.sum(name), lit(0)) if name in count_columns else F.max(name)
            ).alias(name)
            for name in unioned.columns[1:]
        )
    )

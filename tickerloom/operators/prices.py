"""Daily prices: clean close series, period averages and the market summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from tickerloom.functions.columns import is_finite
from tickerloom.functions.dates import (
    ALL_TIME,
    PERIOD_EXTRACTORS,
    TimeRange,
    period_number,
    period_start,
)
from tickerloom.operators.rows import distinct_tickers, drop_nulls

GRAINS = tuple(PERIOD_EXTRACTORS)


def build_close_series(prices: DataFrame) -> DataFrame:
    """Deduplicate to the highest finite close per ticker and date. Gaps are not filled.

    The result has at most about 250 rows per ticker per year, however skewed the input is, which
    makes it safe for per-ticker windows and model fits.
    """
    return (
        drop_nulls(prices, "ticker", "trade_date")
        .filter(is_finite("close_price"))
        .groupBy("ticker", "trade_date")
        .agg(F.max("close_price").alias("close_price"))
    )


def build_positive_close_series(prices: DataFrame) -> DataFrame:
    """Build the close series from positive closes only, so that returns are well defined."""
    return build_close_series(prices.filter(col("close_price") > 0))


def filter_tracked_series(series: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter to tracked tickers. There are no hot keys, so later windows can reuse this shuffle."""
    return series.join(distinct_tickers(universe), "ticker", "left_semi")


def series_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def filter_min_history(series: DataFrame, min_closes: int = 2) -> DataFrame:
    """Keep the tickers that have at least `min_closes` rows."""
    length = count("*").over(Window.partitionBy("ticker"))
    return (
        series.withColumn("_length", length)
        .filter(col("_length") >= min_closes)
        .drop("_length")
    )


def filter_last_calendar_years(series: DataFrame, years: int = 2) -> DataFrame:
    """Keep each ticker's own last `years` calendar years, so delisted tickers retain history."""
    last_year = year(F.max("trade_date").over(Window.partitionBy("ticker")))
    return (
        series.withColumn("_last_year", last_year)
        .filter(year("trade_date") > col("_last_year") - years)
        .drop("_last_year")
    )


def aggregate_yearly_price_volume(prices: DataFrame) -> DataFrame:
    """Compute mean close and total volume per ticker and calendar year, including duplicates."""
    return (
        drop_nulls(prices, "ticker", "trade_date")
        .groupBy("ticker", year("trade_date").alias("price_year"))
        .agg(
            avg("close_price").alias("avg_price"), F.sum("volume").alias("total_volume")
        )
    )


def partial_close_aggregates() -> list[Column]:
    """Return the partial aggregates that `mean_close_from_partials` rolls up to a coarser grain."""
    return [
        F.sum("close_price").alias("close_sum"),
        count("close_price").alias("n_closes"),
    ]


def mean_close_from_partials() -> Column:
    return try_divide(F.sum("close_sum"), F.sum("n_closes"))


def period_average(
    prices: DataFrame, grains: Sequence[str] = GRAINS, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute the mean close per ticker and calendar period, for several grains in one scan.

    Prices are pre-aggregated by the combination of all requested periods, so only the partial
    aggregates are exploded to each grain.
    """
    grains = list(dict.fromkeys(grains))
    if not grains:
        raise ValueError("name at least one grain")
    partials = (
        drop_nulls(prices, "ticker", "trade_date")
        .filter(time_range.contains("trade_date"))
        .groupBy(
            "ticker",
            *(period_start("trade_date", grain).alias(grain) for grain in grains)
        )
        .agg(count("*").alias("n_rows"), *partial_close_aggregates())
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            col(grain).alias("period_start"),
            period_number(grain, grain).alias("period_no"),
        )
        for grain in grains
    ]
    return (
        partials.select("*", inline(array(periods)))
        .groupBy("grain", "ticker", "period_start", "period_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            mean_close_from_partials().alias("avg_price"),
        )
    )


def summarize_daily_market(series: DataFrame) -> DataFrame:
    """Count the traded, advancing and declining tickers per date, and find the top performer.

    `series` comes from `build_positive_close_series`. Returns are measured from the ticker's
    previous close, however old it is.
    """
    daily_return = col("move")
    previous_close = lag("close_price").over(series_window())
    top_performer = F.min(
        when(daily_return.isNotNull(), struct(-daily_return, "ticker", daily_return))
    )
    return (
        series.withColumn("move", col("close_price") / previous_close - 1)
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_tickers"),
            count_if(daily_return > 0).alias("n_up"),
            count_if(daily_return < 0).alias("n_down"),
            top_performer["ticker"].alias("top_ticker"),
            top_performer["move"].alias("top_move"),
        )
    )

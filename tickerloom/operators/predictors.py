"""Next-close models shared by all tickers, based on past returns and annual-report sentiment."""

import logging
import math
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    year,
)

from tickerloom.functions.dates import clock_literal
from tickerloom.operators.prices import series_window
from tickerloom.operators.rows import drop_nulls
from tickerloom.operators.sarima import PERIOD
from tickerloom.sources import folders

FEATURES = [
    "return_0",
    "return_1",
    "momentum",
    "seasonal",
    "volatility",
    "report_sentiment",
]
# Clip log returns to this magnitude so that stock splits and bad ticks don't dominate the fit.
RETURN_LIMIT = 0.08
LOOKBACK_SEASONS = 8
# The only history needed to compute a date's features is this many closes and these running sums.
LOOKBACK = LOOKBACK_SEASONS * PERIOD
RUNNING_SUM_COLUMNS = ("n_returns", "sum_sizes", "sum_products", "sum_squares")
# Marker created in a model's folder when there were no training examples.
UNTRAINED_MARKER = "untrained"
# Limit on examples per task. Both estimators cache them across all iterations, which can take
# many times their size on disk.
TASK_EXAMPLES = 500_000

log = logging.getLogger(__name__)


def build_examples(series: DataFrame, yearly_sentiment: DataFrame) -> DataFrame:
    """Return the rows of `build_daily_features` that have a next close."""
    return drop_nulls(build_daily_features(series, yearly_sentiment), "next_close")


def build_daily_features(series: DataFrame, yearly_sentiment: DataFrame) -> DataFrame:
    """Add features and the next close, if known, to each row from `build_positive_close_series`.

    The features use only closes up to that date and reports filed in earlier years, and default
    to 0 where those are missing:

    - `return_0`, `return_1`: the last two log returns;
    - `momentum`: the last return times the ticker's autocorrelation to date;
    - `seasonal`: the mean return at the next close's seasonal phase over recent seasons;
    - `volatility`: the mean absolute return to date;
    - `report_sentiment`: the sentiment of the latest earlier year with a report.
    """
    return with_features(compute_running_returns(series), yearly_sentiment)


def compute_running_returns(
    series: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Compute each date's latest returns, seasonal mean return and `RUNNING_SUM_COLUMNS`.

    A ticker in `states` (from `build_series_states`) resumes from its saved state, so its closes
    must all be newer. The closes saved in the state also appear in the output, but are only meant
    for building the next state.
    """
    rows = series.withColumns(
        dict.fromkeys(RUNNING_SUM_COLUMNS, lit(None).cast("double"))
    )
    if states is not None:
        is_last = col("trade_date") == col("last_date")
        initial_sums = {
            name: when(is_last, col(name)).otherwise(0.0)
            for name in RUNNING_SUM_COLUMNS
        }
        state_rows = states.select(
            "ticker", "last_date", *RUNNING_SUM_COLUMNS, inline("last_closes")
        )
        rows = rows.unionByName(
            state_rows.withColumns(initial_sums), allowMissingColumns=True
        )

    window = series_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    close = col("close_price")
    latest = col("return_0")
    previous = col("return_1")
    returns = rows.withColumns(
        {
            "next_close": lead(close).over(window),
            "next_date": lead("trade_date").over(window),
            "close_1": lag(close, 1).over(window),
            "close_2": lag(close, 2).over(window),
        }
    ).withColumns(
        {
            "return_0": _log_return(col("close_1"), close),
            "return_1": _log_return(col("close_2"), col("close_1")),
        }
    )
    seasons = range(1, LOOKBACK_SEASONS + 1)
    seasonal_lags = [lag(latest, n * PERIOD - 1, 0.0).over(window) for n in seasons]
    terms = zip(
        RUNNING_SUM_COLUMNS,
        (lit(1.0), F.abs(latest), latest * previous, latest * latest),
    )
    sums = {
        name: F.sum(coalesce(name, term)).over(cumulative_window)
        for name, term in terms
    }
    return returns.withColumns(
        {"seasonal": sum(seasonal_lags) / LOOKBACK_SEASONS, **sums}
    )


def build_series_states(returns: DataFrame) -> DataFrame:
    """Reduce `compute_running_returns` output to one bounded state row per ticker to resume from."""
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("trade_date"))
    )
    recent = returns.withColumn("age", recency_rank).filter(col("age") <= LOOKBACK)
    return recent.groupBy("ticker").agg(
        F.max("trade_date").alias("last_date"),
        sort_array(collect_list(struct("trade_date", "close_price"))).alias(
            "last_closes"
        ),
        *(max_by(name, "trade_date").alias(name) for name in RUNNING_SUM_COLUMNS),
    )


def with_features(returns: DataFrame, yearly_sentiment: DataFrame) -> DataFrame:
    """Derive the `build_daily_features` columns from the output of `compute_running_returns`."""
    regularized_sum_squares = col("sum_squares") + RETURN_LIMIT**2
    features = returns.withColumns(
        {
            "volatility": try_divide("sum_sizes", "n_returns"),
            "momentum": col("return_0") * col("sum_products") / regularized_sum_squares,
        }
    )
    days = _with_report_sentiment(features, yearly_sentiment)
    return days.select(
        "ticker", "trade_date", "close_price", "next_date", "next_close", *FEATURES
    )


def _with_report_sentiment(days: DataFrame, yearly_sentiment: DataFrame) -> DataFrame:
    """Add `report_sentiment`, joining on ticker alone to reuse the windows' partitioning."""
    reports = yearly_sentiment.groupBy("ticker").agg(
        F.min("filing_year").alias("first_year"),
        F.max("filing_year").alias("last_year"),
        collect_list(struct("filing_year", "sentiment")).alias("reports"),
    )
    forward_fill_sql = """transform(sequence(first_year, last_year),
        year -> array_max(filter(reports, report -> report.filing_year <= year)).sentiment)"""
    index = least(year("trade_date") - 1, "last_year") - col("first_year")
    joined = days.join(
        reports.withColumn("by_year", expr(forward_fill_sql)), "ticker", "left"
    )
    return joined.withColumn(
        "report_sentiment", coalesce(get("by_year", index), lit(0.0))
    )


def split_examples(
    examples: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split into training (label known before `holdout_start`) and holdout (dated on or after)."""
    start = clock_literal(holdout_start)
    return examples.filter(col("next_date") < start), examples.filter(
        col("trade_date") >= start
    )


def train_direction_model(examples: DataFrame, path: str) -> None:
    """Fit a logistic regression of whether the next close is higher, and save it at `path`."""
    regression = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5)
    _train(regression, examples, _direction_label().cast("double"), path)


def train_close_model(
    examples: DataFrame, path: str, trees: int = 8, depth: int = 3
) -> None:
    """Fit gradient-boosted trees to the next log return, and save them at `path`."""
    booster = GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=200, seed=42
    )
    _train(booster, examples, _log_return(col("close_price"), col("next_close")), path)


class DirectionModel:
    """The model saved by `train_direction_model`. Predicts a probability of 0.5 if untrained."""

    def __init__(self, spark: SparkSession, path: str):
        self._model = _load(spark, LogisticRegressionModel, path)

    def score(self, days: DataFrame) -> DataFrame:
        """Add `p_up`, the probability that the next close is higher."""
        if self._model is None:
            return days.withColumn("p_up", lit(0.5))
        p_up = _clip(vector_to_array("probability")[1], 1e-6, 1 - 1e-6).alias("p_up")
        return self._model.transform(_vectorize(days)).select(*days.columns, p_up)


class CloseModel:
    """The model saved by `train_close_model`. Predicts no change if untrained."""

    def __init__(self, spark: SparkSession, path: str):
        self._model = _load(spark, GBTRegressionModel, path)

    def score(self, days: DataFrame) -> DataFrame:
        """Add `predicted_close`."""
        if self._model is None:
            return days.withColumn("predicted_close", col("close_price"))
        predicted = (col("close_price") * exp("prediction")).alias("predicted_close")
        return self._model.transform(_vectorize(days)).select(*days.columns, predicted)


def predict_direction(examples: DataFrame, path: str) -> DataFrame:
    """Return each example's `went_up` label and the `p_up` predicted by the model at `path`."""
    scored = DirectionModel(examples.sparkSession, path).score(examples)
    return scored.select(
        "ticker", "trade_date", _direction_label().alias("went_up"), "p_up"
    )


def predict_close(examples: DataFrame, path: str) -> DataFrame:
    """Return each example's actual next close and `predicted_close` from the model at `path`."""
    scored = CloseModel(examples.sparkSession, path).score(examples)
    return scored.select(
        "ticker", "trade_date", "close_price", "next_close", "predicted_close"
    )


def _rebalance_examples(examples: DataFrame, in_order: bool) -> DataFrame:
    """Repartition the examples evenly if any partition has more than `TASK_EXAMPLES` rows.

    With `in_order`, the new partitions are also sorted. Boosting samples its thresholds and pairs
    each example with its residual by position, so row order must be stable across task retries.
    """
    partition_sizes = examples.groupBy(spark_partition_id()).count()
    total_rows, max_partition_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (max_partition_size or 0) <= TASK_EXAMPLES:
        return examples
    cores = examples.sparkSession.sparkContext.defaultParallelism
    n_partitions = cores * math.ceil(total_rows / TASK_EXAMPLES / cores)
    repartitioned = examples.repartition(n_partitions)
    return (
        repartitioned.sortWithinPartitions(examples.columns)
        if in_order
        else repartitioned
    )


def _train(estimator: Estimator, examples: DataFrame, label: Column, path: str) -> None:
    if examples.isEmpty():
        log.warning("no training examples; the model at %s will expect no change", path)
        folders.make_folder(examples.sparkSession, f"{path}/{UNTRAINED_MARKER}")
    else:
        labelled = examples.select(*FEATURES, label.alias("label"))
        rebalanced = _rebalance_examples(
            labelled, in_order=isinstance(estimator, GBTRegressor)
        )
        estimator.fit(_vectorize(rebalanced)).save(path)


def _load(spark: SparkSession, kind: type[Model], path: str) -> Model | None:
    return (
        None if folders.exists(spark, f"{path}/{UNTRAINED_MARKER}") else kind.load(path)
    )


def _vectorize(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(array(FEATURES)))


def _direction_label() -> Column:
    return col("next_close") > col("close_price")


def _log_return(before: Column, after: Column) -> Column:
    return _clip(
        coalesce(F.log(after) - F.log(before), lit(0.0)), -RETURN_LIMIT, RETURN_LIMIT
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))

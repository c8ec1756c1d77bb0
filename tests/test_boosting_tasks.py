"""Tests that gradient boosting limits the number of training examples per task."""

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import rows
from tickerloom.operators import predictors
from tickerloom.plans import forecasts

# Round-robin partitioning leaves task sizes a few rows apart, so allow a small margin.
TASK_EXAMPLES, MOST_EXAMPLES = 200, 216


@pytest.fixture
def task_sizes(monkeypatch) -> list[int]:
    """Return a list that records the number of examples per task in each `GBTRegressor.fit` call."""
    sizes, original_fit = [], GBTRegressor.fit

    def record_sizes_and_fit(regressor, examples):
        sizes.extend(
            size for _, size in rows(examples.groupBy(spark_partition_id()).count())
        )
        return original_fit(regressor.setMaxIter(1), examples)

    monkeypatch.setattr(predictors, "TASK_EXAMPLES", TASK_EXAMPLES)
    monkeypatch.setattr(GBTRegressor, "fit", record_sizes_and_fit)
    return sizes


def test_large_input_split_is_repartitioned_without_losing_examples(
    spark, tmp_path, task_sizes
):
    columns = dict.fromkeys(
        [*predictors.FEATURES, "close_price", "next_close"], lit(1.0)
    )
    examples = spark.range(3000, numPartitions=1).withColumns(columns)
    predictors.train_close_model(examples, str(tmp_path / "trees"))
    assert sum(task_sizes) == 3000 and max(task_sizes) <= MOST_EXAMPLES


def test_benchmark_training_limits_examples_per_task(spark, small_dir, task_sizes):
    forecasts.price_model_benchmark(spark, small_dir)
    assert max(task_sizes) <= MOST_EXAMPLES < sum(task_sizes)


def test_serving_model_training_limits_examples_per_task(
    spark, small_dir, task_sizes, monkeypatch
):
    monkeypatch.setattr(forecasts, "replay", lambda *_: None)
    forecasts.serve_price_predictions(spark, small_dir)
    assert max(task_sizes) <= MOST_EXAMPLES < sum(task_sizes)

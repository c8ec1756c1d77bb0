"""Test that logistic regression training limits the number of examples per Spark task."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, cos, lit, sin, spark_partition_id

from tests.support import rows
from tickerloom.operators import predictors

N_EXAMPLES, TASK_EXAMPLES = 3000, 200


def test_large_training_set_is_repartitioned_without_changing_predictions(
    spark, tmp_path, monkeypatch
):
    features = {
        name: sin(col("id") * n) for n, name in enumerate(predictors.FEATURES, 1)
    }
    closes = {
        "close_price": lit(9.0),
        "next_close": 9 + features["momentum"] + cos("id"),
    }
    train_df = spark.range(N_EXAMPLES, numPartitions=1).withColumns(
        {**features, **closes}
    )
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def fit_spy(estimator, labelled_df):
        partition_sizes.append(
            [n for _, n in rows(labelled_df.groupBy(spark_partition_id()).count())]
        )
        return original_fit(estimator, labelled_df)

    def train_and_score(name: str) -> list[float]:
        predictors.train_direction_model(train_df, path := str(tmp_path / name))
        scored_df = predictors.DirectionModel(spark, path).score(train_df)
        return [p_up for _, p_up in rows(scored_df.select("id", "p_up"))]

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    expected = train_and_score("whole")
    monkeypatch.setattr(predictors, "TASK_EXAMPLES", TASK_EXAMPLES)
    assert train_and_score("dealt") == pytest.approx(expected, rel=1e-6)
    sizes_before, sizes_after = partition_sizes
    assert (
        sizes_before == [N_EXAMPLES]
        and sum(sizes_after) == N_EXAMPLES
        and max(sizes_after) <= TASK_EXAMPLES
    )

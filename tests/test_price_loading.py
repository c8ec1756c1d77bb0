import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import fail, rows, run_sql
from tickerloom.plans import bars, prices
from tickerloom.sources.files import read_table


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "price_feed")


@pytest.fixture
def universe(spark, odd_dir):
    return read_table(spark, odd_dir, "universe")


@pytest.fixture
def filled_days(odd_dir):
    return run_sql(odd_dir, bars.FILLED_DAILY_PRICES_SQL).drop_columns("added")


def test_period_average_validates_grains_and_uses_inclusive_date_range(spark, odd_dir):
    result_df = prices.period_average(
        spark, odd_dir, ["month"], date(2023, 12, 31), date(2024, 1, 2)
    )
    assert rows(result_df.filter(col("ticker") == "FLAT")) == [
        ("month", "FLAT", date(2023, 12, 1), 12, 1, 7.0),
        ("month", "FLAT", date(2024, 1, 1), 1, 2, 7.0),
    ]
    with pytest.raises(ValueError):
        prices.period_average(spark, odd_dir, ["decade"])

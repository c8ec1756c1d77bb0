import math
import random
from datetime import date

import pytest

from tests import odd_tables
from tests.support import assert_rows_equal, frame, rows, run_sql, write_tables
from tickerloom.operators import sentiment
from tickerloom.operators.insights import sentiment_impact
from tickerloom.plans import sentiment as plans
from tickerloom.sources import schemas

VALENCE_SUMS = {
    "good": 2.0,
    "not good": 2.0 * -0.74,
    "not not good": 2.0 * 0.74 * 0.74,
    "not one two three good": 2.0,
    "not - - - good": 2.0 * -0.74,
    "very one bad": -2.0 - 0.293 * 0.95,
    "barely modest": 0.1 - 0.293,
    "a GOOD day": 2.733,
    "A GOOD DAY": 2.0,
    "good but bad but bad": 1.0 - 3.0 - 3.0,
    "good!!!!!!": 2.0 + 4 * 0.292,
    "bad?": -2.0,
    "bad???": -2.0 - 3 * 0.18,
    "bad????": -2.96,
    "good bad!!": 0.0,
    "goodness": 0.0,
    " ": 0.0,
    None: 0.0,
}


def scores(spark, texts) -> list[float]:
    lexicon_df = frame(spark, schemas.LEXICON, odd_tables.LEXICON)
    texts_df = frame(spark, "id int, text string", enumerate(texts))
    return [
        row[2]
        for row in rows(sentiment.with_sentiment(texts_df, "text", lexicon_df, "id"))
    ]


def normalize_valence(valence_sum: float) -> float:
    return round(valence_sum / math.sqrt(valence_sum * valence_sum + 15), 4)


@pytest.mark.parametrize("inline_limit", [50_000, 3], ids=["inline", "joined"])
def test_applies_each_scoring_rule(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(sentiment, "MAX_INLINE_ENTRIES", inline_limit)
    assert scores(spark, VALENCE_SUMS) == [
        normalize_valence(valence_sum) for valence_sum in VALENCE_SUMS.values()
    ]


def test_long_text_is_scored_without_truncation(spark):
    assert scores(spark, ["GOOD BAD " * 100_000 + "BUT GOOD"]) == [
        normalize_valence(3.0)
    ]


def test_random_text_scores_match_reference_sql(spark, tmp_path):
    rng = random.Random(7)
    words = [entry[0] for entry in odd_tables.LEXICON] + ["sales", "-", "!", "??", "é"]

    def make_random_word() -> str:
        word = rng.choice([str.lower, str.lower, str.upper, str.title])(
            rng.choice(words)
        )
        return (
            rng.choice(["", "", '"'])
            + word
            + rng.choice([" ", " ", ", ", "\xa0", "!\n"])
        )

    titles = [
        "".join(make_random_word() for _ in range(rng.randrange(12)))
        for _ in range(3000)
    ]
    news = [
        (news_id, "A", None, title, None, None) for news_id, title in enumerate(titles)
    ]
    folder = write_tables(tmp_path, news=news, lexicon=odd_tables.LEXICON)
    expected = run_sql(folder, plans.HEADLINE_SCORES_SQL)
    assert_rows_equal(plans.sentiment_score(spark, folder), expected)


def test_neutral_label_thresholds_are_inclusive(spark):
    scores_df = frame(
        spark, "sentiment double", [(-0.0501,), (-0.05,), (0.05,), (0.0501,)]
    )
    labels = [row[0] for row in scores_df.select(sentiment.sentiment_label()).collect()]
    assert labels == ["Negative", "Neutral", "Neutral", "Positive"]


def test_mean_of_offsetting_scores_is_exactly_zero(spark):
    scores_df = frame(spark, "sentiment double", [(0.1,), (0.2,), (-0.3,)])
    assert scores_df.agg(sentiment.mean_sentiment()).first()[0] == 0.0


def test_sentiment_impact_computes_regression_slopes(spark):
    points_by_ticker = {
        "line": [(0.0, 10.0), (0.5, 11.0), (1.0, 12.0)],
        "lifted": [(0.0, 1e9), (0.5, 1e9 + 1), (1.0, 1e9 + 2)],
        "single": [(0.3, 10.0)],
        "unmoved": [(0.3, 10.0), (0.3 + 1e-12, 20.0)],
    }
    records = [
        (ticker, score, close, 5)
        for ticker, points in points_by_ticker.items()
        for score, close in points
    ]
    schema = "ticker string, sentiment double, close_price double, volume bigint"
    expected = [
        ("line", 3, 2.0),
        ("lifted", 3, 2.0),
        ("single", 1, 0.0),
        ("unmoved", 2, 0.0),
    ]
    assert_rows_equal(
        sentiment_impact(frame(spark, schema, records)),
        [(*row, 0.0) for row in expected],
    )


def test_single_ticker_query_matches_filtered_full_result(spark, odd_dir):
    ticker_rows = rows(plans.daily_sentiment_prices(spark, odd_dir, "BBB"))
    assert ticker_rows == rows(
        plans.daily_sentiment_prices(spark, odd_dir).filter("ticker = 'BBB'")
    )
    assert [row[1] for row in ticker_rows] == [date(2024, 3, 1)]

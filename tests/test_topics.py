import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    assert_rows_equal,
    final_plan,
    frame,
    plan_nodes,
    rows,
    sql_rows,
)
from tickerloom import runtime
from tickerloom.operators import topic_steps
from tickerloom.operators.topic_steps import (
    TOTALS_TERM,
    _exp_digamma,
    _log_gamma,
    has_converged,
)
from tickerloom.operators.topics import (
    TopicSettings,
    fit_headline_topics,
    fit_topics_per_ticker,
)
from tickerloom.plans import topics
from tickerloom.plans.sentiment import MEAN_SCORE_SQL, SCORED_LOWER_CASE_SQL

TOPIC_VOCABULARIES = [
    [f"{theme}{n}" for n in range(10)] for theme in ("chip", "drug", "ship")
]
HEADLINES_SCHEMA = "news_id bigint, ticker string, title string"


def make_topic_headlines(ticker: str, count: int, first_id: int = 0) -> list[tuple]:
    rng = random.Random(count)
    titles = (
        " ".join(rng.choices(TOPIC_VOCABULARIES[n % 3], k=8)) for n in range(count)
    )
    return [(first_id + n, ticker, title) for n, title in enumerate(titles)]


def word_lists(top_words_df, *key_columns: str) -> dict[tuple, list]:
    rows_by_key = defaultdict(list)
    for row in top_words_df.orderBy("word_rank").collect():
        rows_by_key[tuple(row[column] for column in key_columns)].append(row)
    return rows_by_key


def assert_well_formed(top_words: list, vocabulary: set[str]) -> None:
    assert [row.word_rank for row in top_words] == list(
        range(1, min(10, len(vocabulary)) + 1)
    )
    assert top_words == sorted(top_words, key=lambda row: (-row.weight, row.term))
    assert len({row.term for row in top_words} & vocabulary) == len(top_words)
    assert top_words[-1].weight > 0 and sum(row.weight for row in top_words) <= 1


@pytest.fixture
def no_stops(spark):
    return frame(spark, "term string", [])


@pytest.mark.parametrize(
    "shard_entries", [100_000, 500], ids=["one shard", "many shards"]
)
def test_recovers_synthetic_topics_and_counts_all_tokens(
    spark, no_stops, shard_entries
):
    news = frame(spark, HEADLINES_SCHEMA, make_topic_headlines("A", 900))
    model = fit_headline_topics(
        news, no_stops, settings=TopicSettings(shard_entries=shard_entries)
    )
    topic_words = word_lists(model.top_words(), "topic_no").values()
    assert (
        sorted(sorted(row.term for row in words) for words in topic_words)
        == TOPIC_VOCABULARIES
    )
    totals = model.counts.filter(model.counts.term == TOTALS_TERM).first().counts
    assert sum(totals) == pytest.approx(900 * 8)
    shares = [row.shares for row in model.document_shares().collect()]
    assert len(shares) == 900 and all(max(mixture) > 0.9 for mixture in shares)
    assert max(row.n_entries for row in model.shards.collect()) < 1.5 * shard_entries


@pytest.mark.parametrize(("n_shards", "common_rows"), [(4, 1000), (50, 31)])
def test_sharded_fit_matches_single_shard_within_tolerance(
    spark, no_stops, monkeypatch, n_shards, common_rows
):
    news = frame(spark, HEADLINES_SCHEMA, make_topic_headlines("A", 600))
    baseline = fit_headline_topics(
        news, no_stops, settings=TopicSettings(max_iterations=4)
    )
    monkeypatch.setattr("tickerloom.operators.topics.MAX_COMMON_ROWS", common_rows)
    shard_size = math.ceil(baseline.shards.first().n_entries / n_shards)
    settings = TopicSettings(max_iterations=4, shard_entries=shard_size)
    sharded = fit_headline_topics(news, no_stops, settings=settings)
    assert (baseline.shards.count(), sharded.shards.count()) == (1, n_shards)
    assert_rows_equal(
        *(model.counts.drop("bound", "history") for model in (sharded, baseline))
    )
    assert_rows_equal(sharded.bounds(), baseline.bounds())
    assert_rows_equal(sharded.document_shares(), baseline.document_shares())


def test_each_corpus_converges_independently(spark, no_stops):
    rng = random.Random(1)
    words = sum(TOPIC_VOCABULARIES, [])
    random_headlines = [
        (5000 + n, "B", " ".join(rng.choices(words, k=8))) for n in range(300)
    ]
    news = frame(
        spark, HEADLINES_SCHEMA, make_topic_headlines("A", 600) + random_headlines
    )
    baseline = fit_topics_per_ticker(news, no_stops)
    sharded = fit_topics_per_ticker(news, no_stops, TopicSettings(shard_entries=800))
    assert_rows_equal(sharded.bounds(), baseline.bounds())
    assert_rows_equal(
        *(model.counts.drop("bound", "history") for model in (sharded, baseline))
    )
    (_, bounds_a), (_, bounds_b) = rows(sharded.bounds())
    assert len(bounds_a) != len(bounds_b)
    for bounds in (bounds_a, bounds_b):
        converged = [has_converged(bounds[: n + 1], 1e-3) for n in range(len(bounds))]
        assert converged.index(True) == len(bounds) - 1 and bounds == sorted(bounds)


def test_elbo_matches_reference_formula(monkeypatch):
    def digamma(x: np.ndarray) -> np.ndarray:
        return (log_gamma(x + 1e-5) - log_gamma(x - 1e-5)) / 2e-5

    def expected_log(alpha: np.ndarray) -> np.ndarray:
        return digamma(alpha) - digamma(alpha.sum(axis=1, keepdims=True))

    def kl_divergence(alpha: np.ndarray) -> float:
        """Sum the KL divergence of each row's Dirichlet distribution from the prior."""
        prior = np.full_like(alpha, 1 / 3)
        norms = [
            (log_gamma(p.sum(axis=1)) - log_gamma(p).sum(axis=1)).sum()
            for p in (alpha, prior)
        ]
        return norms[0] - norms[1] + ((alpha - prior) * expected_log(alpha)).sum()

    log_gamma = np.vectorize(math.lgamma)
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (6, 5))
    cells = np.ndenumerate(counts)
    entries = [
        {"doc_id": doc, "term": f"t{word}", "term_count": n} for (doc, word), n in cells
    ]
    shard = {"corpus": "A", "vocabulary_size": 5, "n_shards": 1, "entries": entries}
    (batch,) = topic_steps.encode_shards([pa.RecordBatch.from_pylist([shard])])
    model = rng.dirichlet([1, 1, 1], 5).T * counts.sum(axis=0)
    monkeypatch.setattr(topic_steps, "SWEEPS_PER_STEP", 500)
    e_step = topic_steps._ShardBatch(batch, 3).expect(
        model, model.sum(axis=1, keepdims=True)
    )
    doc_topic = e_step.mix.T
    topic_term = model + 1 / 3
    data_term = (
        counts
        * np.log(np.exp(expected_log(doc_topic)) @ np.exp(expected_log(topic_term)))
    ).sum()
    assert e_step.bounds[0] == pytest.approx(
        data_term - kl_divergence(doc_topic) - kl_divergence(topic_term), rel=1e-5
    )


def test_iterations_shuffle_only_model_rows(spark, no_stops, monkeypatch):
    plans, original_write = [], runtime.write_once

    def capture_plan_and_write(df, path: str) -> None:
        plans.append(plan_nodes(df.select("*")))
        original_write(df, path)

    monkeypatch.setattr(runtime, "write_once", capture_plan_and_write)
    monkeypatch.setattr("tickerloom.operators.topics.MAX_COMMON_ROWS", 5)
    settings = TopicSettings(max_iterations=2, shard_entries=500)
    fit_headline_topics(
        frame(spark, HEADLINES_SCHEMA, make_topic_headlines("A", 300)),
        no_stops,
        settings=settings,
    )
    for nodes in plans[-3:-1]:
        shuffled = [
            node.schema().fieldNames()
            for node in nodes
            if node.nodeName() == "Exchange"
        ]
        assert [node.nodeName() for node in nodes].count("InMemoryTableScan") == 2
        # Expect three shuffles: updated sums by term, model rows by shard, and the model by term.
        assert [columns[1] for columns in shuffled] == ["term", "shard", "term"]
        assert not any("entries" in list(columns) for columns in shuffled)


def test_convergence_requires_small_non_increasing_gains():
    assert not has_converged([-1000, -999.99, -999.9], 1e-3)
    assert not has_converged([-1000, -900, -890], 1e-3)
    assert has_converged([-1000, -900, -899.5], 1e-3) and has_converged(
        [-5, -5, -5], 1e-3
    )


def test_recovers_topic_missing_from_first_shard(spark, no_stops):
    news = frame(spark, HEADLINES_SCHEMA, make_topic_headlines("A", 900))
    news = news.filter("title NOT LIKE 'ship%' OR pmod(xxhash64(news_id), 2) = 1")
    model = fit_headline_topics(
        news, no_stops, settings=TopicSettings(shard_entries=3000)
    )
    first_shard, second_shard = model.shards.orderBy("shard").collect()
    assert "ship0" not in first_shard.terms and "ship0" in second_shard.terms
    topic_words = word_lists(model.top_words(), "topic_no").values()
    assert (
        sorted(sorted(row.term for row in words) for words in topic_words)
        == TOPIC_VOCABULARIES
    )


def test_results_match_when_vocabulary_exceeds_broadcast_limit(
    spark, small_dir, monkeypatch
):
    expected = rows(topics.topic_model_per_ticker(spark, small_dir))
    monkeypatch.setattr("tickerloom.operators.terms.MAX_BROADCAST_TERMS", 200)
    monkeypatch.setattr("tickerloom.operators.terms.MAX_BROADCAST_KEY_BYTES", 12)
    assert rows(topics.topic_model_per_ticker(spark, small_dir)) == expected
    counts = topics.term_counts(spark, small_dir)
    assert "Union" in final_plan(counts)
    assert rows(counts) == sql_rows(small_dir, topics.TERM_COUNTS_SQL)


def test_ticker_topics_are_independent_of_other_tickers(spark, no_stops):
    target = make_topic_headlines("A", 40)
    others = make_topic_headlines("B", 600, 1000) + make_topic_headlines("C", 7, 5000)
    settings = TopicSettings(shard_entries=1000)
    isolated = fit_topics_per_ticker(
        frame(spark, HEADLINES_SCHEMA, target), no_stops, settings
    )
    combined = fit_topics_per_ticker(
        frame(spark, HEADLINES_SCHEMA, others + target), no_stops, settings
    )
    assert rows(combined.top_words().filter("corpus = 'A'")) == rows(
        isolated.top_words()
    )


def test_global_topics_group_cooccurring_terms(spark, medium_dir):
    postings = defaultdict(set)
    for news_id, term, *_ in sql_rows(medium_dir, topics.TERM_COUNTS_SQL):
        postings[term].add(news_id)
    term_sets = []
    for (topic_no,), words in word_lists(
        topics.topic_model(spark, medium_dir), "topic_no"
    ).items():
        assert_well_formed(words, set(postings))
        assert (
            words[0].topic_line
            == f"Topic {topic_no}: {' '.join(row.term for row in words)}"
        )
        term_sets.append(frozenset(row.term for row in words))
    assert len(set(term_sets)) == 3

    same_topic = {
        pair for terms in term_sets for pair in combinations(sorted(terms), 2)
    }
    cross_topic = set(combinations(sorted(frozenset.union(*term_sets)), 2)) - same_topic
    cooccurrence = [
        mean(len(postings[a] & postings[b]) for a, b in p)
        for p in (same_topic, cross_topic)
    ]
    assert cooccurrence[0] > 1.5 * cooccurrence[1]


def test_vocabulary_is_built_per_ticker(spark, data_dir):
    topic_words = word_lists(
        topics.topic_model_per_ticker(spark, data_dir), "ticker", "topic_no"
    )
    doc_counts_sql = (
        "SELECT ticker, count(*) FROM news WHERE ticker IS NOT NULL GROUP BY ticker"
    )
    for ticker, n_documents in sql_rows(data_dir, doc_counts_sql):
        sql = f"WITH news AS (FROM main.news WHERE ticker = '{ticker}') {topics.TERM_COUNTS_SQL}"
        vocabulary = {row[1] for row in sql_rows(data_dir, sql)}
        for topic_no in (1, 2, 3) if vocabulary else ():
            words = topic_words.pop((ticker, topic_no))
            assert_well_formed(words, vocabulary)
            assert words[0][-2:] == (n_documents, len(vocabulary))
    assert not topic_words


def test_topic_and_word_counts_are_configurable_within_limits(spark, small_dir):
    ticker = sql_rows(small_dir, "SELECT mode(ticker) FROM news")[0][0]
    assert (
        topics.topic_model(spark, small_dir, ticker, n_topics=10, n_words=5).count()
        == 50
    )
    for kwargs in ({"n_topics": 1}, {"n_topics": 11}, {"n_words": 4}, {"n_words": 21}):
        with pytest.raises(ValueError):
            topics.topic_model(spark, small_dir, **kwargs)


def test_topic_shares_reconcile_with_monthly_totals(spark, data_dir):
    trend = topics.topic_sentiment_trend(spark, data_dir).collect()
    sql = f"""SELECT CAST(date_trunc('month', news_time) AS DATE), count(*), {MEAN_SCORE_SQL}
                 FROM ({SCORED_LOWER_CASE_SQL}) WHERE news_time IS NOT NULL GROUP BY ALL"""
    expected = [
        (m, topic, *rest) for m, *rest in sql_rows(data_dir, sql) for topic in (1, 2, 3)
    ]
    assert_rows_equal([row[:4] for row in trend], expected)
    for month in {row.month_start for row in trend}:
        month_rows = [row for row in trend if row.month_start == month]
        assert sum(row.topic_share for row in month_rows) == pytest.approx(1)
        weighted_sentiment = sum(
            row.topic_share * row.topic_sentiment for row in month_rows
        )
        assert weighted_sentiment == pytest.approx(
            month_rows[0].month_sentiment, abs=1e-9
        )


def test_fit_is_independent_of_block_size_and_entry_order(monkeypatch):
    rng = random.Random(0)
    shards = [
        {
            "corpus": corpus,
            "vocabulary_size": 10,
            "n_shards": 1,
            "entries": [
                {"doc_id": 100 * corpus_index + doc, "term": term, "term_count": 1}
                for doc in range(10)
                for term in rng.sample(TOPIC_VOCABULARIES[0], 3)
            ],
        }
        for corpus_index, corpus in enumerate("ABCDE")
    ]

    def fit() -> list[tuple]:
        encoded = topic_steps.encode_shards([pa.RecordBatch.from_pylist(shards)])
        return rows(
            pa.Table.from_batches(topic_steps.fit_whole(encoded, 3, 42, 1e-3, 15))
        )

    expected = fit()
    monkeypatch.setattr(topic_steps, "BLOCK_ENTRIES", 70)
    assert fit() == expected
    for shard in shards:
        rng.shuffle(shard["entries"])
    assert fit() == expected


def test_gamma_approximations_match_reference_values():
    values = np.array([0.1, 1 / 3, 1.0, 7.5, 1e4])
    digammas = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 2e-5)
        for x in values
    ]
    assert _exp_digamma(values) == pytest.approx(np.exp(digammas), rel=1e-4)
    assert _log_gamma(values) == pytest.approx([*map(math.lgamma, values)], abs=1e-6)

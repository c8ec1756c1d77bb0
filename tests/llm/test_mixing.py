import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    prose,
    tokenize_words,
)
from tests.support import frame, rows
from tickerloom.llm import mixing, queries
from tickerloom.llm.mixing import OTHER, MixConfig, mix, plan_mix

TARGETS = {
    "source": {"web": 2, "books": 2, OTHER: 1},
    "lang": {"en": 1, "de": 1, "unheard of": 5},
    "topic": {"art": 1, "law": 3},
}
EXPECTED_SHARES = {
    "source": [0.4, 0.4, 0.2],
    "lang": [0.5, 0.5, 0.0],
    "topic": [0.25, 0.75],
}


@pytest.fixture(scope="module")
def skewed(spark):
    rng, records = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["en", "en" if source == "web" else "de", "de", "fr"])
        theme = rng.choice(["art", "law", "art" if lang == "en" else "law"])
        records.append((doc_id, "word " * rng.randint(1, 20), lang, source, theme))
    return frame(spark, f"{DOCUMENTS_SCHEMA}, theme string", records)


def shares(plan, dimension: str, weight_expr: str) -> list[float]:
    totals = rows(
        plan.groupBy(dimension).agg(F.sum(col("n_tokens") * expr(weight_expr)))
    )
    return [tokens / sum(total for _, total in totals) for _, tokens in totals]


def solve(increasing_fn, target: float) -> float:
    low, high = 1e-12, 1e12
    for _ in range(100):
        mid = (low * high) ** 0.5
        low, high = (
            (mid, high) if increasing_fn(mid) < target * (1 + 1e-14) else (low, mid)
        )
    return high


def brute_force(
    sizes: dict[tuple, int], weights: list[dict], budget: float
) -> list[float]:
    """Compute sampling rates capped at 1, solving for each scale and raking factor by bisection."""

    def get_rate(cell: tuple, overrides: dict) -> float:
        return min(np.prod([(factors | overrides)[key] for key in enumerate(cell)]), 1)

    targets, margin_cells = {}, {}
    for dim, dim_weights in enumerate(weights):
        margin_cells |= {
            (dim, v): [cell for cell in sizes if cell[dim] == v] for v in dim_weights
        }
        totals = {v: sum(map(sizes.get, margin_cells[dim, v])) for v in dim_weights}
        scale = solve(
            lambda x: sum(min(x * dim_weights[v], totals[v]) for v in dim_weights),
            budget,
        )
        targets |= {
            (dim, v): min(scale * dim_weights[v], totals[v]) for v in dim_weights
        }
    factors = dict.fromkeys(targets, 1.0)
    for key in list(targets) * 40:
        cells, target = margin_cells[key], targets[key]
        factors[key] = solve(
            lambda x: sum(sizes[c] * get_rate(c, {key: x}) for c in cells), target
        )
    return [get_rate(cell, {}) for cell in sizes]


def get_sampling_rates(
    spark, sizes: dict[tuple, int], config: MixConfig
) -> list[float]:
    records = [(n, "x " * size, *cell) for n, (cell, size) in enumerate(sizes.items())]
    plan = plan_mix(frame(spark, DOCUMENTS_SCHEMA, records), config).rows
    return [rate for _, rate in rows(plan.select("doc_id", "rate"))]


def test_raking_matches_marginals_and_preserves_odds_ratio(spark):
    sizes = {("a", "a"): 80, ("a", "b"): 10, ("b", "a"): 2, ("b", "b"): 1}
    targets = dict.fromkeys(("lang", "source"), {"a": 1, "b": 1})
    raked = np.multiply(
        get_sampling_rates(spark, sizes, MixConfig(targets, token_budget=1)),
        [*sizes.values()],
    )
    assert raked == pytest.approx([1 / 3, 1 / 6, 1 / 6, 1 / 3])


def test_rates_match_targets_exactly_and_sample_approximately(skewed, caplog):
    config = MixConfig(TARGETS, keep=0.2, topic_column="theme")
    plan = plan_mix(skewed, config).rows
    for dimension, expected in EXPECTED_SHARES.items():
        assert shares(plan, dimension, "rate") == pytest.approx(expected, abs=1e-7)
        assert shares(plan, dimension, "copies") == pytest.approx(expected, abs=0.02)
    assert rows(plan.agg(F.max("copies"))) == [(1,)] and "can't meet" not in caplog.text
    sample = mix(skewed.repartition(3), config)
    assert rows(sample) == rows(skewed.join(plan.where("kept"), "doc_id", "left_semi"))


def test_oversamples_when_budget_exceeds_corpus_size(skewed):
    sample = mix(
        skewed,
        MixConfig(TARGETS, token_budget=10**6, max_rate=100, topic_column="theme"),
    )
    assert sample.agg(F.sum(length("text") / 5)).first()[0] == pytest.approx(
        10**6, rel=0.01
    )


def test_logs_conflicting_targets(spark, caplog):
    docs = frame(
        spark, "doc_id int, text string, a int, b int", [(0, "x", 0, 0), (1, "x", 1, 1)]
    )
    plan = plan_mix(
        docs, MixConfig({"b": {"0": 1, "1": 3}, "a": {"0": 9, "1": 1}}, token_budget=1)
    )
    assert rows(plan.rows.select("doc_id", "rate")) == [(0, 0.25), (1, 0.75)]
    assert rows(plan.shares)[0] == ("a", "0", 0.9, pytest.approx(0.25))
    assert "can't meet" in caplog.text


def test_long_tail_sources_get_individual_targets(spark):
    sizes = {("en", "large"): 2500} | {("en", f"s{n}"): 1 for n in range(5000)}
    small_source_rate = 0.6 * 7500 / (2500**0.7 + 5000)
    expected = [small_source_rate * 2500**-0.3] + [small_source_rate] * 5000
    assert get_sampling_rates(
        spark, sizes, MixConfig({"source": None})
    ) == pytest.approx(expected)


@pytest.mark.parametrize("local_cells", [100, 0], ids=["in memory", "by Spark"])
def test_local_and_distributed_capped_raking_match_brute_force(
    spark, monkeypatch, local_cells
):
    sizes = {
        ("en", "web"): 4000,
        ("de", "web"): 2000,
        ("en", "books"): 900,
        ("de", "books"): 30,
    }
    sizes["de", "tiny"] = 2
    weights = [{"en": 3, "de": 2}, {"web": 20, "books": 5, "tiny": 1}]
    expected = brute_force(sizes, weights, 0.5 * sum(sizes.values()))
    monkeypatch.setattr(mixing, "LOCAL_CELLS", local_cells)
    config = MixConfig(dict(zip(("lang", "source"), weights)), keep=0.5, tolerance=1e-6)
    actual = get_sampling_rates(spark, sizes | {("fr", "web"): 50}, config)
    assert actual == pytest.approx([*expected, 0], rel=1e-5)
    assert expected[3:] == [1, 1] and max(expected[:3]) < 1


def test_single_row_from_new_or_null_source_barely_changes_sample_size(
    spark, medium_dir
):
    docs = queries.read(spark, medium_dir, "documents").drop("n_chars")
    extra_docs = frame(
        spark, DOCUMENTS_SCHEMA, [(-1, "one", "en", "new"), (-2, "two", None, None)]
    )
    plans = (plan_mix(df).rows for df in (docs, docs.union(extra_docs)))
    before, after = (plan.agg(F.sum("rate"), F.sum("copies")).first() for plan in plans)
    assert tuple(after) == pytest.approx(tuple(before), rel=0.01)


def test_inferred_topics_match_ground_truth_labels(spark):
    rng = random.Random(0)
    labels = [n % 8 if n % 3 else 0 for n in range(1200)]
    keywords = (
        " ".join(f"t{label}word{rng.randrange(60)}" for _ in range(25))
        for label in labels
    )
    docs = documents(
        spark, [f"{prose(n, 80)} {words}" for n, words in enumerate(keywords)]
    )
    topics = [topic for _, topic in rows(plan_mix(docs).rows.select("doc_id", "topic"))]
    assert len(Counter(zip(labels, topics))) == len(set(topics)) == 8


def test_query_rebalances_every_dimension(spark, large_dir):
    plan = queries.source_mix(spark, large_dir).toPandas()
    assert len(plan) == queries.read(spark, large_dir, "documents").count()
    share = plan.n_tokens * plan.rate / (0.6 * plan.n_tokens.sum())
    for dimension in ("source", "lang"):
        smoothed = plan.n_tokens.groupby(plan[dimension]).sum() ** 0.7
        targets = smoothed / smoothed.sum()
        assert list(share.groupby(plan[dimension]).sum()) == pytest.approx(
            list(targets), abs=1e-7
        )
    topic_weights = plan.n_tokens.groupby(plan.topic).sum() ** -0.3
    expected = 0
    for lang, tokens in plan.pivot_table("n_tokens", "topic", "lang", "sum", 0).items():
        target_tokens = targets[lang] * 0.6 * plan.n_tokens.sum()
        scale = solve(
            lambda x: tokens @ np.minimum(x * topic_weights, 1), target_tokens
        )
        expected += tokens * np.minimum(scale * topic_weights, 1)
    actual = share.groupby(plan.topic).sum()
    assert list(actual) == pytest.approx(list(expected / expected.sum()), abs=1e-7)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    plan = rows(plan_mix(odd_docs).rows.select("doc_id", "n_tokens", "rate", "copies"))
    assert [row[:2] for row in plan] == rows(
        (r[0], len(tokenize_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert all(0 <= rate <= 1 for _, _, rate, _ in plan)
    sampled, total = np.sum(
        [(n_tokens * rate, n_tokens) for _, n_tokens, rate, _ in plan], axis=0
    )
    assert sampled == pytest.approx(0.6 * total, rel=1e-3)
    assert len({row for row in plan if row[0] == 1}) == 1
    sample = rows(mix(odd_docs))
    assert set(sample) <= set(rows(odd_docs))
    assert [row[0] for row in sample] == [row[0] for row in plan if row[3]] != []
    assert rows(mix(no_docs)) == rows(mix(odd_docs.where("text = ''"))) == []

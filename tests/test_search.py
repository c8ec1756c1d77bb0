import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.odd_tables import vector
from tests.support import assert_rows_equal, frame, rows, session_settings, sql_rows
from tickerloom.operators import search
from tickerloom.operators.vector_index import VectorIndex
from tickerloom.plans import search as plans
from tickerloom.plans.indexing import embed_text
from tickerloom.sources.files import read_table

QUESTIONS_SCHEMA = "query_id bigint, top_k int, embedding array<float>"
PASSAGES_SCHEMA = "chunk_id string, embedding array<float>"
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}


def make_clustered_vectors(
    count: int, seed: int, noise: float = 0.5
) -> list[list[float]]:
    centroids = np.random.default_rng(0).normal(size=(30, 768))
    rng = np.random.default_rng(seed)
    points = centroids[rng.integers(30, size=count)] + noise * rng.normal(
        size=(count, 768)
    )
    return points.astype(np.float32).tolist()


@pytest.fixture(params=["broadcast", "tiles"])
def strategy(request, monkeypatch):
    if request.param == "tiles":
        monkeypatch.setattr(search, "MAX_BROADCAST_QUESTIONS", 2)
        monkeypatch.setattr(search, "TILE_PASSAGES", 40)


def recall(approx_hits: list[tuple], exact_hits: list[tuple]) -> float:
    assert [row[:2] for row in approx_hits] == [row[:2] for row in exact_hits]
    assert len({(row[0], row[2]) for row in approx_hits}) == len(approx_hits)
    cutoff_scores = {query_id: score for query_id, _, _, score in exact_hits}
    return np.mean(
        [score >= cutoff_scores[query_id] for query_id, _, _, score in approx_hits]
        or [1]
    )


def test_exact_search_matches_brute_force_with_duplicate_passages(spark, strategy):
    vectors = make_clustered_vectors(200, seed=1)
    passages = {
        f"c{n * 7 % 300}": v for n, v in enumerate(vectors + [vectors[0]] * 100)
    }
    questions = [
        (n, n + 1, v)
        for n, v in enumerate([*make_clustered_vectors(8, seed=2), vectors[0]])
    ]
    expected = [
        (n, *hit)
        for n, k, v in questions
        for hit in brute_force.nearest_neighbours(v, passages, k)
    ]
    chunks_df = frame(spark, PASSAGES_SCHEMA, passages.items()).repartition(3)
    with session_settings(spark, SMALL_BATCH_CONF):
        assert_rows_equal(
            search.cosine_top_k(frame(spark, QUESTIONS_SCHEMA, questions), chunks_df),
            expected,
        )


def test_search_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        vector(),
        vector(math.nan),
        vector(math.inf),
        vector(1.0, None),
    ]
    vectors = [vector(3e38, 3e38), *invalid_vectors]
    questions_df = frame(
        spark, QUESTIONS_SCHEMA, [(n, 15, v) for n, v in enumerate(vectors)]
    )
    chunks_df = frame(
        spark, PASSAGES_SCHEMA, [(f"c{n}", v) for n, v in enumerate(vectors)]
    )
    assert rows(search.cosine_top_k(questions_df, chunks_df)) == [(0, 1, "c0", 1.0)]


def test_text_search_matches_brute_force_over_embeddings(spark, data_dir):
    embeddings = [row for row in rows(embed_text(spark, data_dir)) if row[2] > 0]
    passages = {
        key: np.array(vector)
        for task, key, _, vector in embeddings
        if task == "document"
    }
    top_k = dict(
        sql_rows(data_dir, "SELECT query_id, coalesce(top_k, 1) FROM questions")
    )
    questions = [
        (int(key), np.array(v)) for task, key, _, v in embeddings if task == "query"
    ]
    expected = [
        (n, *hit)
        for n, v in questions
        for hit in brute_force.nearest_neighbours(v, passages, top_k[n])
    ]
    assert_rows_equal(plans.text_search(spark, data_dir), expected)


@pytest.mark.parametrize("size", ["empty", "odd", "small", "medium", "large"])
def test_approximate_search_reaches_90_percent_recall_with_exact_scores(
    spark, request, size
):
    folder = request.getfixturevalue(f"{size}_dir")
    questions_df = search.filter_questions(
        read_table(spark, folder, "questions"), "search"
    )
    chunks_df = read_table(spark, folder, "chunks")
    exact_hits = rows(
        search.cosine_top_k(questions_df.withColumn("top_k", lit(15)), chunks_df)
    )
    approx_hits = rows(plans.cosine_top_k_approx(spark, folder))
    assert recall(approx_hits, exact_hits) >= 0.9
    vectors = dict(sql_rows(folder, "SELECT chunk_id, embedding FROM chunks"))
    vectors |= dict(sql_rows(folder, "SELECT query_id, embedding FROM questions"))
    assert all(
        s == brute_force.cosine_similarity(vectors[q], vectors[c])
        for q, _, c, s in approx_hits
    )


@pytest.mark.parametrize(("noise", "most_probes"), [(0.5, 15), (100.0, 55)])
def test_index_adapts_probe_count_to_data_clustering(
    spark, strategy, noise, most_probes
):
    chunks_df = frame(
        spark,
        PASSAGES_SCHEMA,
        [(f"c{n}", v) for n, v in enumerate(make_clustered_vectors(3000, 1, noise))],
    )
    questions_df = frame(
        spark,
        QUESTIONS_SCHEMA,
        [(n, 15, v) for n, v in enumerate(make_clustered_vectors(20, 2, noise))],
    )
    result = VectorIndex.build(chunks_df).search(questions_df)
    assert result.n_probes <= most_probes and result.n_candidates == 60
    exact_hits = rows(search.cosine_top_k(questions_df, chunks_df))
    assert recall(rows(result.hits), exact_hits) >= 0.9


@pytest.mark.parametrize(
    "vectors",
    [
        [vector(1.0)] * 40,
        [vector(1.0), vector(-1.0)] * 20,
        [None] * 5000 + [vector(1.0)] * 15,
    ],
    ids=["equal", "opposite", "mostly null"],
)
def test_index_handles_degenerate_collections(spark, vectors):
    chunks_df = frame(
        spark, PASSAGES_SCHEMA, [(f"c{n}", v) for n, v in enumerate(vectors)]
    )
    index = VectorIndex.build(chunks_df)
    hits = rows(
        index.search(frame(spark, QUESTIONS_SCHEMA, [(1, None, vector(2.0))])).hits
    )
    assert [hit[3] for hit in hits] == [1.0] * 15


def test_candidate_count_grows_when_quantized_vectors_are_indistinguishable(spark):
    rng = np.random.default_rng(3)
    passages = [
        (f"c{n}", v)
        for n, v in enumerate((1 + rng.normal(0, 2e-3, (300, 16))).tolist())
    ]
    questions = [(n, 15, v) for n, v in enumerate(rng.normal(size=(5, 16)).tolist())]
    chunks_df = frame(spark, PASSAGES_SCHEMA, passages)
    questions_df = frame(spark, QUESTIONS_SCHEMA, questions)
    result = VectorIndex.build(chunks_df, dim=16).search(questions_df)
    assert result.n_candidates > 60
    assert (
        recall(
            rows(result.hits),
            rows(search.cosine_top_k(questions_df, chunks_df, dim=16)),
        )
        >= 0.9
    )


def test_two_stage_top_k_merge_matches_reference_sql(spark, small_dir, large_inputs):
    expected = sql_rows(small_dir, plans.CLOSEST_PASSAGES_SQL)
    assert_rows_equal(plans.cosine_top_k(spark, small_dir), expected)

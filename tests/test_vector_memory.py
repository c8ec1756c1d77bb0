"""Tests that vector indexing and search bound Python memory usage by processing in blocks."""

import numpy as np
import pyarrow as pa

from tests.support import frame, measure_peak_memory, rows
from tickerloom.functions import vectors
from tickerloom.operators import search, vector_index


def test_index_build_respects_block_size(spark, monkeypatch):
    values = np.random.default_rng(0).normal(size=(200, 8)).tolist()
    records = [(f"c{i}", vector) for i, vector in enumerate([*values, None, [0.0] * 8])]
    chunks = frame(spark, "chunk_id string, embedding array<float>", records).coalesce(
        1
    )
    original_unit_vectors = vectors.unit_vectors

    def build_postings() -> list[tuple]:
        codes = vector_index.quantise_vectors(chunks, 8)
        return rows(
            vector_index.with_cells(codes, vector_index.train_codebooks(codes, 8))
        )

    def normalize_with_size_limit(embeddings, dim):
        if len(embeddings) > 16:
            raise MemoryError(f"{len(embeddings)} vectors at once")
        return original_unit_vectors(embeddings, dim)

    expected = build_postings()
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 16 * 8)
    monkeypatch.setattr(vector_index, "unit_vectors", normalize_with_size_limit)
    assert build_postings() == expected


def test_large_batch_search_is_exact_with_bounded_memory():
    rng, results = np.random.default_rng(0), []
    # Each vector occurs ten times. Ties are broken by lowest ID, and those rows come last.
    matrix = np.tile(rng.normal(size=(1000, 768)).astype(np.float32), (10, 1))
    ids = np.arange(len(matrix))[::-1]
    query_vectors = rng.normal(size=(3, 768))
    top_k = [1, 15, 1000]
    passages = pa.record_batch(
        {"cell": ids % 3, "chunk_id": ids, "embedding": vectors.as_list_array(matrix)}
    )
    query_columns = {"query_id": [7, 5, 6], "top_k": top_k, "cells": [[0, 2]] * 3}
    queries = pa.table(
        query_columns | {"embedding": vectors.as_list_array(query_vectors)}
    )
    peak_bytes = measure_peak_memory(
        lambda: results.extend(search._search_batches(queries, [passages], 768))
    )
    assert peak_bytes < matrix.nbytes

    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1)[:, None]
    expected = []
    for query_id, query_vector, k in zip(
        query_columns["query_id"], query_vectors, top_k
    ):
        scores = np.round(unit_vectors @ query_vector / np.linalg.norm(query_vector), 6)
        ranked = [row for row in np.lexsort((ids, -scores)) if ids[row] % 3 != 1]
        expected += [(query_id, ids[row], scores[row]) for row in ranked[:k]]
    hits = pa.Table.from_batches(results).select(["query_id", "chunk_id", "score"])
    assert rows(hits) == rows(expected)

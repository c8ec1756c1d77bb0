"""Approximate search with an inverted file of quantised vectors (Jegou, Douze and Schmid, 2011).

Each posting stores a vector's cell and its int8 `code`, a quarter of the original size. A query is
compared with the codes in its nearest cells. Only the top candidates are fetched from the
collection and reranked by exact score.

A cell's centroid is the sum of a coarse centroid and a fine centroid for the residual. At any
scale, two small codebooks therefore give about sqrt(N) cells of sqrt(N) vectors each: ten billion
vectors need 100,000 cells and 31 MB of centroids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, explode, lit, xxhash64

from tickerloom.functions.batches import limit_arrow_batch_size
from tickerloom.functions.vectors import (
    DIMENSIONS,
    as_list_array,
    as_matrix,
    blockwise_udf,
    is_valid_vector,
    unit_vectors,
    vector_blocks,
)
from tickerloom.operators.embedding import require_dimensions
from tickerloom.operators.rows import matching_rows
from tickerloom.operators.search import MAX_TOP_K, rerank, search_cells
from tickerloom.runtime import materialize

KMEANS_ITERATIONS = 4
MAX_QUANTISED_VALUE = 127
# The initial shortlist size per query, as a multiple of the number of hits requested.
SHORTLIST_FACTOR = 4


class Codebooks(NamedTuple):
    """The coarse and fine centroids, and the number of vectors they were trained on."""

    coarse: np.ndarray
    fine: np.ndarray
    n_trained: int

    @classmethod
    def from_table(cls, table: pa.Table) -> Codebooks:
        table = table.sort_by("number")
        centroids = as_matrix(table["centroid"], len(table["centroid"][0]))
        is_coarse = table["is_coarse"].to_numpy()
        return cls(
            centroids[is_coarse], centroids[~is_coarse], table["n_trained"][0].as_py()
        )

    def as_table(self) -> pa.Table:
        centroid_ids = np.arange(len(self.coarse) + len(self.fine))
        return pa.table(
            {
                "number": centroid_ids,
                "is_coarse": centroid_ids < len(self.coarse),
                "centroid": as_list_array(np.vstack([self.coarse, self.fine])),
                "n_trained": np.full_like(centroid_ids, self.n_trained),
            }
        )

    @property
    def dim(self) -> int:
        return self.coarse.shape[1]

    def assign(
        self, unit_vecs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's coarse centroid ID, fine centroid ID and coarse residual."""
        coarse_ids = _nearest(unit_vecs, self.coarse)
        residuals = unit_vecs - self.coarse[coarse_ids]
        return coarse_ids, _nearest(residuals, self.fine), residuals

    def cells_by_distance(self, unit_vecs: np.ndarray) -> Iterator[np.ndarray]:
        squared_norms = (self.coarse**2).sum(axis=1)[:, None] + (self.fine**2).sum(
            axis=1
        )
        cell_norms = np.sqrt(
            np.maximum(squared_norms + 2 * self.coarse @ self.fine.T, 1e-12)
        )
        for vector in unit_vecs:
            cosines = (
                np.add.outer(self.coarse @ vector, self.fine @ vector) / cell_norms
            )
            yield np.argsort(-cosines.ravel(), kind="stable")


class SearchResult(NamedTuple):
    """Search `hits`, with the number of cells probed and candidates reranked per query."""

    hits: DataFrame
    n_probes: int
    n_candidates: int


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. `postings` has `chunk_id`, `cell` and `code`; `fetch` gets records by ID."""

    books: Codebooks
    postings: DataFrame
    fetch: Callable[[DataFrame], DataFrame]

    @classmethod
    def build(cls, chunks: DataFrame, dim: int = DIMENSIONS) -> VectorIndex:
        """Index a static table for a single job. Use `VectorCollection` for a persistent index."""
        codes = materialize(quantise_vectors(chunks, dim), "codes")
        books = train_codebooks(codes, dim)
        # Range partitioning splits large cells across files and lets scans skip other cells.
        by_cell = with_cells(codes, books).repartitionByRange("cell", "chunk_id")
        postings = materialize(by_cell.sortWithinPartitions("cell"), "postings")
        return cls(books, postings, partial(matching_rows, chunks, keys=["chunk_id"]))

    def search(
        self,
        questions: DataFrame,
        k: int = 15,
        recall: float = 0.97,
        payload: Sequence[str] = (),
    ) -> SearchResult:
        """Return `k` hits per query in the format of `cosine_top_k`, targeting the given `recall`.

        The number of probed cells doubles until the farther half contributes at most 1 - `recall`
        of all hits, since further cells would add even less. The shortlist grows by the same rule.
        A query vector of the wrong dimension is an error; other invalid vectors return no hits.
        """
        books, max_miss_rate = self.books, 1 - recall
        validated = require_dimensions(
            questions, books.dim, "query_id", allow_null=True
        )
        questions = validated.filter(is_valid_vector("embedding", books.dim))
        cell_sizes = np.zeros(len(books.coarse) * len(books.fine), np.int64)
        for cell, size in self.postings.groupBy("cell").count().dropna().collect():
            cell_sizes[cell] = size
        n_nonempty = np.count_nonzero(cell_sizes)
        n_probes = 2 * math.isqrt(len(cell_sizes))
        n_candidates = min(SHORTLIST_FACTOR * k, MAX_TOP_K)
        while True:
            probes = _with_nearest_cells(questions, books, cell_sizes, n_probes, k)
            shortlist = self._shortlist(probes, max(n_candidates, k))
            top_k = shortlist.filter(col("estimated_rank") <= k)
            if (
                n_probes < n_nonempty
                and _fraction_beyond_rank(top_k, "probe_no", n_probes / 2)
                > max_miss_rate
            ):
                n_probes *= 2
                continue
            records = self.fetch(shortlist).select("chunk_id", "embedding", *payload)
            reranked = rerank(
                shortlist, probes.withColumn("top_k", lit(k)), records, books.dim
            )
            hits = materialize(
                reranked.join(shortlist, ["query_id", "chunk_id"], "left"), "hits"
            )
            tail_fraction = _fraction_beyond_rank(
                hits, "estimated_rank", n_candidates / 2
            )
            if n_candidates == MAX_TOP_K or tail_fraction <= max_miss_rate:
                hits = hits.select(
                    "query_id", "hit_rank", "chunk_id", "score", *payload
                )
                return SearchResult(hits, min(n_probes, n_nonempty), n_candidates)
            n_candidates = min(SHORTLIST_FACTOR * n_candidates, MAX_TOP_K)

    def _shortlist(self, probes: DataFrame, length: int) -> DataFrame:
        probed_cells = [
            row[0] for row in probes.select(explode("cells")).distinct().collect()
        ]
        postings = self.postings.filter(col("cell").isin(probed_cells)).selectExpr(
            "chunk_id", "cell", "cell AS home", "code AS embedding"
        )
        queries = probes.withColumn("top_k", lit(length))
        hits = search_cells(queries, postings, ["home"], self.books.dim).join(
            probes, "query_id"
        )
        rank_exprs = [
            "hit_rank AS estimated_rank",
            "array_position(cells, home) AS probe_no",
        ]
        return materialize(
            hits.selectExpr("query_id", "chunk_id", *rank_exprs), "shortlist"
        )


def quantise_vectors(records: DataFrame, dim: int) -> DataFrame:
    """Return each `chunk_id` with the int8 `code` of its normalised vector, or null if invalid."""

    def quantise(embeddings: pa.Array) -> pa.Array:
        valid_indices, unit_vecs = unit_vectors(embeddings, dim)
        quantised = np.rint(
            unit_vecs
            * MAX_QUANTISED_VALUE
            / np.abs(unit_vecs).max(axis=1, keepdims=True)
        )
        codes = dict(zip(valid_indices, map(bytes, quantised.astype(np.int8))))
        return pa.array(map(codes.get, range(len(embeddings))), pa.binary())

    code = blockwise_udf(quantise, "binary", dim)("embedding")
    return limit_arrow_batch_size(records).select("chunk_id", code.alias("code"))


def with_cells(codes: DataFrame, books: Codebooks) -> DataFrame:
    """Add the `cell` assigned to each code. Null codes get a null cell."""

    def assign_cells(code_block: pa.Array) -> pa.Array:
        valid_indices, unit_vecs = unit_vectors(code_block, books.dim)
        coarse_ids, fine_ids, _ = books.assign(unit_vecs)
        cells = np.full(len(code_block), -1, np.int32)
        cells[valid_indices] = coarse_ids * len(books.fine) + fine_ids
        return pa.array(cells, mask=cells < 0)

    cell = blockwise_udf(assign_cells, "int", books.dim)("code")
    return limit_arrow_batch_size(codes).withColumn("cell", cell)


def train_codebooks(codes: DataFrame, dim: int) -> Codebooks:
    """Train both codebooks jointly with Lloyd's k-means, scanning all codes once per iteration."""
    valid_codes = codes.filter(col("code").isNotNull())
    n_vectors = valid_codes.count()
    n_fine = round(max(n_vectors, 1) ** 0.1)
    n_coarse = math.isqrt(max(n_vectors, 1)) // n_fine
    sample = (
        valid_codes.orderBy(xxhash64("chunk_id")).limit(n_coarse + n_fine).toArrow()
    )
    seeds = np.resize(unit_vectors(sample["code"], dim)[1], (n_coarse + n_fine, dim))
    coarse, fine_seeds = np.split(seeds.astype(np.float32), [n_coarse])
    books = Codebooks(
        coarse, fine_seeds - coarse[_nearest(fine_seeds, coarse)], n_vectors
    )
    for _ in range(KMEANS_ITERATIONS if n_vectors else 0):
        books = _update_centroids(valid_codes, books)
    return books


def _update_centroids(codes: DataFrame, books: Codebooks) -> Codebooks:
    centroids = np.vstack([books.coarse, books.fine])
    shape = (len(centroids), books.dim + 1)

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        blocks = (
            block
            for batch in batches
            for block in vector_blocks(batch["code"], books.dim)
        )
        for block in blocks:
            unit_vecs = unit_vectors(block, books.dim)[1]
            coarse_ids, fine_ids, residuals = books.assign(unit_vecs)
            for ids, values in (
                (coarse_ids, unit_vecs),
                (fine_ids + len(books.coarse), residuals),
            ):
                for centroid_id in np.unique(ids):
                    members = values[ids == centroid_id]
                    sums[centroid_id] += np.append(members.sum(axis=0), len(members))
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": flat_indices, "value": sums.ravel()[flat_indices]}
        )

    partial_sums = codes.select("code").mapInArrow(
        sum_by_centroid, "place bigint, value double"
    )
    flat_indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    sums = np.zeros(shape)
    sums.flat[flat_indices.to_numpy()] = values.to_numpy()
    is_nonempty = sums[:, -1] > 0
    centroids[is_nonempty] = sums[is_nonempty, :-1] / sums[is_nonempty, -1:]
    return Codebooks(*np.split(centroids, [len(books.coarse)]), books.n_trained)


def _with_nearest_cells(
    questions: DataFrame,
    books: Codebooks,
    cell_sizes: np.ndarray,
    n_probes: int,
    k: int,
) -> DataFrame:
    """Add `cells`: the nearest `n_probes` non-empty cells, or more if needed for `k` vectors."""

    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        probe_lists = [None] * len(embeddings)
        valid_indices, unit_vecs = unit_vectors(embeddings, books.dim)
        for row_index, ranked_cells in zip(
            valid_indices, books.cells_by_distance(unit_vecs)
        ):
            ranked_cells = ranked_cells[cell_sizes[ranked_cells] > 0]
            min_probes = np.searchsorted(np.cumsum(cell_sizes[ranked_cells]), k) + 1
            probe_lists[row_index] = ranked_cells[: max(n_probes, min_probes)].tolist()
        return pa.array(probe_lists, pa.list_(pa.int32()))

    cells = blockwise_udf(find_nearest_cells, "array<int>", books.dim)(
        "embedding"
    ).alias("cells")
    return materialize(questions.select("query_id", "embedding", cells), "probes")


def _fraction_beyond_rank(hits: DataFrame, place: str, limit: float) -> float:
    return hits.agg(avg((col(place) > limit).cast("int"))).first()[0] or 0


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)

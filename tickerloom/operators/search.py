"""Cosine similarity search for a batch of questions in a single pass over the passages.

Each task scores its passages against the questions by matrix multiplication and keeps only the top
k per question, so the cross join is never materialized. Small question sets are broadcast to avoid
shuffling the passages. Larger sets are cogrouped with the passages in tiles of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    collect_set,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from tickerloom.functions.batches import limit_arrow_batch_size
from tickerloom.functions.columns import nested_literal
from tickerloom.functions.text import has_text
from tickerloom.functions.vectors import (
    DIMENSIONS,
    is_valid_vector,
    unit_vectors,
    vector_blocks,
)
from tickerloom.operators.embedding import DOCUMENT, QUERY, Encoder, with_embedding
from tickerloom.operators.filings import SECTION_KEY, lookup_sections
from tickerloom.operators.rows import drop_nulls, lookup_join, matching_rows
from tickerloom.runtime import is_small, materialize

MAX_TOP_K = 1000
MAX_BROADCAST_QUESTIONS = 8192  # 25 MB of vectors
TILE_PASSAGES = 32_768  # 100 MB of vectors
QUESTIONS_PER_MATMUL = 256
# For large collections, each question's candidates are first merged in this many salted buckets.
MERGE_BUCKETS = 64
SCORE_SCALE = 10**6


def filter_questions(questions: DataFrame, app: str) -> DataFrame:
    """Return the non-blank questions for the given app."""
    return questions.filter((F.col("app") == app) & has_text("question"))


def cosine_top_k(
    questions: DataFrame,
    chunks: DataFrame,
    payload: Sequence[str] = (),
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Return the exact `top_k` nearest chunks for each question. A null `top_k` defaults to 1.

    The result has `query_id`, `hit_rank`, `chunk_id`, `score` and the chunks' `payload` columns.
    Scores are rounded to six decimal places, and ties are broken by ascending `chunk_id`. Rows
    without a valid vector of length `dim` are skipped.
    """
    passages = chunks.withColumn("cell", lit(0))
    return search_cells(questions.withColumn("cells", lit([0])), passages, payload, dim)


def text_search(
    questions: DataFrame,
    chunks: DataFrame,
    encoder: Encoder | None = None,
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Re-embed the questions and chunks with the same encoder, then run `cosine_top_k`."""
    return cosine_top_k(
        with_embedding(questions, "question", QUERY, encoder, dim),
        with_embedding(chunks, "chunk_text", DOCUMENT, encoder, dim),
        dim=dim,
    )


def get_top_hit_documents(
    questions: DataFrame, chunks: DataFrame, sections: DataFrame, universe: DataFrame
) -> DataFrame:
    """Return the full section for each question's top hit, with the company's sectors as `tags`."""
    top_hits = cosine_top_k(questions.withColumn("top_k", lit(1)), chunks, SECTION_KEY)
    # Materialize so Spark knows the hits are small and filters sections by key without a shuffle.
    top_hits = materialize(top_hits, "top-hits")
    tags = (
        matching_rows(drop_nulls(universe, "sector"), top_hits, ["ticker"])
        .groupBy("ticker")
        .agg(array_join(sort_array(collect_set("sector")), ", ").alias("tags"))
    )
    return (
        top_hits.join(lookup_sections(sections, top_hits), SECTION_KEY)
        .join(tags, "ticker", "left")
        .select("query_id", "chunk_id", "section_id", "mda_text", "tags")
    )


def search_cells(
    questions: DataFrame,
    passages: DataFrame,
    payload: Sequence[str] = (),
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Like `cosine_top_k`, but search only passages whose `cell` is in the question's `cells`."""
    top_k = coalesce("top_k", lit(1))
    range_error = raise_error(lit(f"top_k must be from 1 to {MAX_TOP_K}"))
    questions = questions.filter(is_valid_vector("embedding", dim)).select(
        "query_id",
        when(top_k.between(1, MAX_TOP_K), top_k).otherwise(range_error).alias("top_k"),
        "cells",
        "embedding",
    )
    passages = limit_arrow_batch_size(passages).select(
        "cell", "chunk_id", *payload, "embedding"
    )
    schema = StructType([*questions.schema[:2], *passages.schema[:-1]]).add(
        "score", DoubleType()
    )

    local_questions = questions.limit(MAX_BROADCAST_QUESTIONS + 1).toArrow()
    if local_questions.num_rows <= MAX_BROADCAST_QUESTIONS:
        broadcast = passages.sparkSession.sparkContext.broadcast(local_questions)
        candidates = passages.mapInArrow(
            lambda batches: _search_batches(broadcast.value, batches, dim), schema
        )
    else:
        candidates = _search_tiles(
            materialize(questions, "questions"), passages, schema, dim
        )

    if not is_small(passages):
        salted = candidates.withColumn(
            "lane", pmod(xxhash64("chunk_id"), lit(MERGE_BUCKETS))
        )
        candidates = _top_k_per_group(salted, "query_id", "lane")
    top_hits = _top_k_per_group(candidates, "query_id")
    return top_hits.select("query_id", "hit_rank", "chunk_id", "score", *payload)


def rerank(
    candidates: DataFrame,
    questions: DataFrame,
    records: DataFrame,
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Run `cosine_top_k` over the `records` referenced by `candidates` (`query_id`, `chunk_id`).

    Questions are grouped into blocks of bounded size that share their candidates, and each block is
    scored with one matrix multiplication. All other columns of `records` are passed through.
    """
    block_id = pmod(
        F.hash("query_id"), lit(questions.count() // QUESTIONS_PER_MATMUL + 1)
    )
    block_candidates = candidates.select("chunk_id", block_id.alias("cell")).distinct()
    passages = lookup_join(block_candidates, records, ["chunk_id"])
    payload = records.drop("chunk_id", "embedding").columns
    return search_cells(
        questions.withColumn("cells", array(block_id)), passages, payload, dim
    )


def _top_k_per_group(candidates: DataFrame, *group_cols: str) -> DataFrame:
    by_score = Window.partitionBy(*group_cols).orderBy(desc("score"), "chunk_id")
    rank = F.col("hit_rank")
    ranked = candidates.withColumn("hit_rank", row_number().over(by_score))
    return ranked.filter((rank <= MAX_TOP_K) & (rank <= F.col("top_k")))


def _search_tiles(
    questions: DataFrame, passages: DataFrame, schema: StructType, dim: int
) -> DataFrame:
    """Split each cell into question blocks and passage shards, then search every pair of them."""
    probes = questions.withColumn("cell", explode("cells")).withColumn(
        "cells", array("cell")
    )

    def count_splits(df: DataFrame, split_size: int) -> Column:
        """Return the split count for each row's cell. Collecting is safe: cells are bounded in number."""
        split_counts = dict(
            df.groupBy("cell").agg(ceil(count("*") / split_size)).collect()
        )
        by_cell = [
            split_counts.get(cell) for cell in range(max(split_counts, default=0) + 1)
        ]
        return get(nested_literal(by_cell, "array<bigint>"), F.col("cell"))

    grid = {
        "blocks": count_splits(probes, MAX_BROADCAST_QUESTIONS),
        "shards": count_splits(passages, TILE_PASSAGES),
    }

    def group_by_tile(
        df: DataFrame, key: str, hash_axis: str, replica_axis: str
    ) -> GroupedData:
        bucketed = df.withColumns(grid).withColumn(
            hash_axis, pmod(xxhash64(key), F.col(hash_axis))
        )
        replicated = bucketed.withColumn(
            replica_axis, explode(sequence(lit(0), F.col(replica_axis) - 1))
        )
        return replicated.groupBy("cell", *grid)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = shard.drop_columns(["blocks", "shards"]).to_batches(
            max_chunksize=10_000
        )
        hits = list(_search_batches(block, batches, dim))
        return pa.Table.from_batches(hits) if hits else pa.table({})

    tiles = group_by_tile(probes, "query_id", "blocks", "shards")
    return tiles.cogroup(
        group_by_tile(passages, "chunk_id", "shards", "blocks")
    ).applyInArrow(search_tile, schema)


def _search_batches(
    questions: pa.Table, batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield each question's top hits across all `batches`, scoring one block of vectors at a time.

    Only pairs that meet the question's score threshold are buffered. The buffer is pruned whenever
    new rows are at least as many as the retained hits, so memory use is independent of the number
    of passages.
    """
    if questions.num_rows == 0:
        return
    _, query_vectors = unit_vectors(questions["embedding"], dim)
    cells = questions["cells"].combine_chunks()
    probe_queries = pc.list_parent_indices(cells).to_numpy()
    probe_cells = cells.flatten().to_numpy()
    max_k = pc.max(questions["top_k"]).as_py()
    thresholds = np.full(len(questions), -np.inf)
    hit_tables, n_new = [], 0
    for block in _blocks_by_cell(batches, dim):
        valid_idx, vectors = unit_vectors(block["embedding"], dim)
        passages = pa.table(block.drop_columns("embedding").take(valid_idx))
        cell_ids = passages["cell"].to_numpy()
        id_rank = pc.rank(passages["chunk_id"]).to_numpy()
        pairs = []
        for cell in np.unique(cell_ids):
            cell_rows = np.flatnonzero(cell_ids == cell)
            cell_queries = probe_queries[probe_cells == cell]
            matrix = vectors if len(cell_rows) == len(vectors) else vectors[cell_rows]
            for start in range(0, len(cell_queries), QUESTIONS_PER_MATMUL):
                query_batch = cell_queries[start : start + QUESTIONS_PER_MATMUL]
                top_idx, scores = _top_scores(
                    query_vectors[query_batch] @ matrix.T, id_rank[cell_rows], max_k
                )
                row, col = np.nonzero(scores >= thresholds[query_batch, None])
                if len(row):
                    pairs.append(
                        (
                            query_batch[row],
                            cell_rows[top_idx[row, col]],
                            scores[row, col],
                        )
                    )
        if not pairs:
            continue
        query_idx, passage_idx, scores = map(np.concatenate, zip(*pairs))
        queries = questions.select(["query_id", "top_k"]).take(query_idx)
        matches = passages.take(passage_idx)
        names = [*queries.column_names, *matches.column_names, "score"]
        hit_tables.append(pa.table([*queries.columns, *matches.columns, scores], names))
        n_new += len(scores)
        if n_new >= len(hit_tables[0]):
            hit_tables = [_keep_top_k(pa.concat_tables(hit_tables))]
            n_new = 0
            thresholds = _score_thresholds(questions, hit_tables[0])
    if hit_tables:
        yield from _keep_top_k(pa.concat_tables(hit_tables)).to_batches()


def _blocks_by_cell(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch with `vector_blocks`, sorted by cell to reduce matrix multiplications."""
    for batch in batches:
        yield from map(batch.take, vector_blocks(pc.sort_indices(batch["cell"]), dim))


def _score_thresholds(questions: pa.Table, top_hits: pa.Table) -> np.ndarray:
    """Return each question's k-th score from `_keep_top_k`, or -inf if it has fewer than k hits."""
    hit_query_ids = top_hits["query_id"].to_numpy()
    query_ids = questions["query_id"].to_numpy()
    kth_idx = (
        np.searchsorted(hit_query_ids, query_ids) + questions["top_k"].to_numpy() - 1
    )
    has_k_hits = kth_idx < np.searchsorted(hit_query_ids, query_ids, "right")
    return np.where(
        has_k_hits, top_hits["score"].to_numpy().take(kth_idx, mode="clip"), -np.inf
    )


def _top_scores(
    cosines: np.ndarray, id_rank: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top k scores, at most k even with ties."""
    scaled_scores = np.trunc(cosines * SCORE_SCALE + np.copysign(0.5, cosines))
    tie_break = id_rank / (id_rank.max() + 1)
    top_idx = np.argpartition(
        tie_break - scaled_scores, min(k, len(id_rank)) - 1, axis=1
    )[:, :k]
    return (
        top_idx,
        np.take_along_axis(scaled_scores, top_idx, axis=1) / SCORE_SCALE + 0.0,
    )


def _keep_top_k(hits: pa.Table) -> pa.Table:
    order = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("chunk_id", "ascending"),
    ]
    hits = hits.sort_by(order)
    query_ids = hits["query_id"].to_numpy()
    rank = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
    return hits.filter(rank < hits["top_k"].to_numpy())

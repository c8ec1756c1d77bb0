"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

A top-level tree partitions the vectors into regions. Each region is hash-partitioned by id into
shards of bounded size, so duplicate vectors do not cause task skew. Each shard builds its own
forest and calibrates its search depth against brute force. Distinct queries are then routed in
blocks to the shards of nearby regions, and the top-k results of those shards are merged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.functions.columns import nested_literal, is_finite
from tickerloom.llm.forest import Forest, Searcher, to_matrix
from tickerloom.llm.regions import Regions
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import materialize

# Target number of vector components per index shard and per query block.
BLOCK_VALUES = 1 << 20
REGION_SHARDS = 4
N_TREES = 16
RECALL = 0.97

SHARD_KEY = ["dimension", "region", "shard"]
SHARD_SCHEMA = (
    "dimension int, region int, shard bigint, n_vectors bigint, n_leaves bigint, "
    "ids array<bigint>, vectors array<double>, "
    "roots array<int>, planes array<float>, thresholds array<float>, children array<int>, "
    "leaf_ends array<int>, members array<int>"
)
HIT_SCHEMA = pa.schema(
    {"question": pa.binary(), "vec_id": pa.int64(), "score": pa.float64()}
)


class ForestIndex(NamedTuple):
    """A sharded index: one row per shard, the region partitioning and vector counts per region."""

    shards: DataFrame
    regions: Regions
    sizes: list[int]


def build_forests(
    vectors: DataFrame,
    k: int = 5,
    recall: float = RECALL,
    n_trees: int = N_TREES,
    block_values: int = BLOCK_VALUES,
) -> ForestIndex:
    """Build an index from the `vec_id` and `embedding` columns.

    The forests are tuned to the target `recall` at `k`, and region routing to half that miss rate.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a
    null or non-finite component. For duplicate ids, the vector that sorts first is used.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard, key = shard.sort_by("vec_id"), shard.select(SHARD_KEY)[:1]
        dimension, *seed = (column[0].as_py() for column in key.columns)
        ids = shard["vec_id"].to_numpy()
        matrix = to_matrix(shard["vector"], dimension)
        rng = np.random.default_rng(seed)
        forest = Forest.grow(matrix, n_trees, rng)
        n_leaves = Searcher(forest, ids, matrix).leaves_needed(k, recall, rng)
        arrays = {"ids": ids, "vectors": matrix.ravel(), **forest._asdict()}
        return pa.table(
            dict(zip(SHARD_KEY, key.columns))
            | {"n_vectors": [len(ids)], "n_leaves": [n_leaves]}
            | {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    regions = Regions.fit(
        valid_vectors, REGION_SHARDS * block_values, k, (1 + recall) / 2
    )
    region = regions.home("vector")
    n_shards = _count_blocks(
        valid_vectors.withColumn("region", region), regions, block_values
    )
    with_regions = _deduplicate_by_id(valid_vectors).withColumns(
        {"dimension": size("vector"), "region": region}
    )
    sharded = with_regions.withColumn("shard", pmod(xxhash64("vec_id"), n_shards))
    shards = materialize(
        sharded.groupBy(SHARD_KEY).applyInArrow(build_shard_index, SHARD_SCHEMA),
        "forests",
    )
    return ForestIndex(
        shards, regions, _aggregate_by_region(shards, regions, F.sum("n_vectors"))
    )


def search_forests(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` approximate neighbours per query: `query_id`, `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken
    by the smaller id. Queries use the same columns and validation rules as `build_forests`, and
    identical query vectors are searched once. Only vectors of the same dimension are compared. The
    result is empty if the index or the queries are empty.
    """
    query_hash = unhex(sha2(col("vector").cast("string"), 256))
    hashed_queries = _deduplicate_by_id(_filter_valid_vectors(queries)).withColumn(
        "question", query_hash
    )
    distinct_queries = hashed_queries.groupBy("question").agg(
        any_value("vector").alias("vector")
    )
    results = _nearest(index, distinct_queries, k + exclude_self, block_values)

    hits = col("hits")
    if exclude_self:
        hits = F.filter(hits, lambda hit: hit["vec_id"] != col("query_id"))
    query_ids = hashed_queries.select(col("vec_id").alias("query_id"), "question")
    return (
        lookup_join(query_ids, results, ["question"])
        .select("query_id", posexplode(F.slice(hits, 1, k)).alias("place", "hit"))
        .select("query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def _nearest(
    index: ForestIndex, queries: DataFrame, k: int, block_values: int
) -> DataFrame:
    """Return the top `k` `hits` in rank order for each query hash (`question`)."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return HIT_SCHEMA.empty_table()
        dimension, n_leaves = (
            shard[name][0].as_py() for name in ("dimension", "n_leaves")
        )
        ids, *forest_arrays = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("ids", *Forest._fields)
        )
        searcher = Searcher(
            Forest(*forest_arrays), ids, to_matrix(shard["vectors"], dimension)
        )
        hits = searcher.search(to_matrix(block["vector"], dimension), k, n_leaves)
        query_indices, *hit_columns = map(np.concatenate, zip(*hits))
        return pa.table(
            [block["question"].take(query_indices), *hit_columns], schema=HIT_SCHEMA
        )

    routed = queries.withColumn(
        "regions", index.regions.within_reach("vector", index.sizes, k)
    )
    probes = materialize(routed, "questions").select(
        "question", "vector", explode("regions").alias("region")
    )
    n_blocks = _count_blocks(probes, index.regions, block_values)
    n_shards = _lookup_by_region(
        _aggregate_by_region(index.shards, index.regions, F.max("shard") + 1)
    )
    probes = probes.withColumns(
        {
            "dimension": size("vector"),
            "block": pmod(xxhash64("question"), n_blocks),
            "shard": explode(_index_range(n_shards)),
        }
    )
    shard_replicas = index.shards.where(n_blocks > 0).withColumn(
        "block", explode(_index_range(n_blocks))
    )
    tiles = shard_replicas.groupBy(*SHARD_KEY, "block").cogroup(
        probes.groupBy(*SHARD_KEY, "block")
    )

    rank = row_number().over(
        Window.partitionBy("question").orderBy(desc("score"), "vec_id")
    )
    ranked = tiles.applyInArrow(search_shard, from_arrow_schema(HIT_SCHEMA)).withColumn(
        "rank", rank
    )
    sorted_hits = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "hits"
    )
    return ranked.where(col("rank") <= k).groupBy("question").agg(sorted_hits)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, is_finite) & exists(vector, lambda value: value != 0)
    valid_vectors = vectors.where(is_valid & col("vec_id").isNotNull())
    return valid_vectors.select(col("vec_id").cast("long"), vector.alias("vector"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _count_blocks(df: DataFrame, regions: Regions, block_values: int) -> Column:
    """Return a column with the number of blocks needed for the vectors of `df` in each `region`."""
    return _lookup_by_region(
        _aggregate_by_region(df, regions, ceil(F.sum(size("vector")) / block_values))
    )


def _aggregate_by_region(
    df: DataFrame, regions: Regions, agg_expr: Column
) -> list[int]:
    """Collect one aggregate per region. The top-level tree bounds the size of the result."""
    totals = dict(df.groupBy("region").agg(agg_expr).collect())
    return [totals.get(region, 0) for region in range(regions.n_regions)]


def _lookup_by_region(values: list[int]) -> Column:
    return nested_literal(values, "array<bigint>")[col("region")]


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)

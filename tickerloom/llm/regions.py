"""Partition vectors into regions so that a query only searches nearby regions.

Regions are the leaves of a single top-level random-projection tree, fitted on a sample, that routes
queries to the forests. A query pops regions from its priority queue until the crossed margins
exceed the search radius (`reach`). The radius is calibrated against a brute-force search of the
full dataset: it is small for clustered vectors and covers nearly all regions for uniform ones.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, row_number

from tickerloom.llm.forest import Forest, ForestTraverser, to_matrix, l2_normalize
from tickerloom.llm.frames import bounded_sample

# Sampled vectors per region, and the cap on total vector components in the sample. Once the cap is
# reached, regions grow larger and each contains more shards.
LEAF_SAMPLE = 16
SAMPLE_VALUES = 1 << 23
# Number of additional sampled vectors whose exact neighbours calibrate the search radius.
PROBES = 256


class Regions(NamedTuple):
    """One region per `tree` leaf for vectors of length `dimension`, plus a final fallback region."""

    tree: Forest
    dimension: int
    reach: float = 0.0

    @classmethod
    def fit(
        cls, df: DataFrame, values_per_region: int, k: int, recall: float
    ) -> "Regions":
        """Partition (`vec_id`, `vector`) rows into regions of about `values_per_region` components.

        `reach` is calibrated to achieve the target `recall` on the `k` nearest neighbours.
        """
        size = F.size("vector")
        dimensions_df = df.groupBy(size.alias("dimension")).agg(
            F.sum(size).alias("n_values")
        )
        dimension, n_values = dimensions_df.orderBy(
            desc("n_values"), "dimension"
        ).first() or (1, 0)
        n_train = min(
            ceil(n_values / values_per_region) * LEAF_SAMPLE, SAMPLE_VALUES // dimension
        )
        df = df.filter(size == dimension)
        sample = bounded_sample(df, n_train + PROBES, "vec_id", "vector").toArrow()

        train_vectors = to_matrix(sample["vector"][:n_train], dimension)
        regions = cls(
            Forest.grow(train_vectors, 1, np.random.default_rng(0), LEAF_SAMPLE),
            dimension,
        )
        if not len(regions.tree.thresholds):
            return regions
        distances = regions._distances_to_neighbours(sample[-PROBES:], df, k)
        return regions._replace(
            reach=float(np.quantile(distances or [0], recall, method="higher"))
        )

    @property
    def n_regions(self) -> int:
        return len(self.tree.leaf_ends) + 1

    def home(self, vector_col: str) -> Column:
        """Return the region that contains each vector."""

        def assign_region(vectors: pa.Array) -> pa.Array:
            return pa.array(
                [next(traversal)[1] for traversal in self._walks(vectors)], pa.int32()
            )

        return arrow_udf(assign_region, "int")(vector_col)

    def within_reach(
        self, vector_col: str, region_sizes: list[int], min_candidates: int
    ) -> Column:
        """Return non-empty regions within `reach`, plus more as needed to cover `min_candidates`."""

        def iter_regions(traversal: Iterator[tuple[float, int]]) -> Iterator[int]:
            n_candidates = 0
            for distance, region in traversal:
                if distance > self.reach and n_candidates >= min_candidates:
                    return
                if region_sizes[region]:
                    n_candidates += region_sizes[region]
                    yield region

        def select_regions(vectors: pa.Array) -> pa.Array:
            return pa.array(
                [[*iter_regions(t)] for t in self._walks(vectors)], pa.list_(pa.int32())
            )

        return arrow_udf(select_regions, "array<int>")(vector_col)

    def _walks(self, vectors: pa.Array) -> Iterator[Iterator[tuple[float, int]]]:
        """Yield a traversal per vector: (margin distance, region) pairs, nearest first."""
        dimension_mask = pc.equal(pc.list_value_length(vectors), self.dimension)
        unit_vectors = iter(
            l2_normalize(to_matrix(vectors.filter(dimension_mask), self.dimension))
        )
        traverser = ForestTraverser(self.tree, self.dimension)
        for in_tree in dimension_mask.to_pylist():
            yield (
                traverser.walk(next(unit_vectors))
                if in_tree
                else iter([(0.0, self.n_regions - 1)])
            )

    def _distances_to_neighbours(
        self, probes: pa.Table, df: DataFrame, k: int
    ) -> list[float]:
        """Return each probe's margin distances to the regions of its exact `k` nearest neighbours."""
        probe_ids = probes["vec_id"].to_numpy()
        probe_vectors = l2_normalize(to_matrix(probes["vector"], self.dimension))

        def top_k_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                scores = (
                    probe_vectors
                    @ l2_normalize(to_matrix(batch["vector"], self.dimension)).T
                )
                scores[probe_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                top_k = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
                columns = {
                    "probe": np.arange(len(probe_vectors)).repeat(top_k.shape[1]),
                    "region": batch["region"].take(top_k.ravel()),
                    "score": np.take_along_axis(scores, top_k, axis=1).ravel(),
                }
                yield pa.record_batch(columns)

        assigned_df = df.withColumn("region", self.home("vector"))
        candidates_df = assigned_df.mapInArrow(
            top_k_per_batch, "probe bigint, region int, score float"
        )
        rank = row_number().over(
            Window.partitionBy("probe").orderBy(desc("score"), "region")
        )
        neighbours_df = candidates_df.withColumn("rank", rank).filter(col("rank") <= k)
        regions_by_probe = dict(
            neighbours_df.groupBy("probe").agg(collect_list("region")).collect()
        )

        distances = []
        for probe, traversal in enumerate(self._walks(probes["vector"])):
            distance_by_region = {region: distance for distance, region in traversal}
            distances += [
                distance_by_region[region] for region in regions_by_probe[probe]
            ]
        return distances

"""Connected components over integer node ids, each labeled with its minimum node id."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import materialize

MEMBERSHIP_SCHEMA = "node bigint, leader bigint"
EDGES_PER_TASK = 1 << 20


def merge_components(
    members: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Merge overlapping groups, returning each `node` with its component's minimum id as `leader`.

    `members` maps every node of a group, including the smallest, to that smallest node as `leader`.
    A node in several groups creates edges between their leaders. Edges are partitioned by their
    lower endpoint hash, and each partition's components form the next, smaller set of groups.
    Re-salting the hash on each iteration shrinks even a path graph by a constant factor.
    """
    levels = []
    while True:
        nodes = members.groupBy("node").agg(collect_set("leader").alias("leaders"))
        nodes = materialize(nodes.withColumn("leader", array_min("leaders")), "groups")
        levels.append(nodes.select("node", "leader"))
        edges = nodes.select("leader", explode("leaders").alias("other")).filter(
            "leader != other"
        )
        if not (n_edges := edges.count()):
            break
        partition_key = least(
            *(xxhash64(endpoint, lit(len(levels))) for endpoint in edges.columns)
        )
        n_partitions = ceil(n_edges / edges_per_task)
        partitioned_edges = edges.repartitionById(
            n_partitions, pmod(partition_key, lit(n_partitions)).cast("int")
        )
        members = partitioned_edges.mapInArrow(_connect_partition, MEMBERSHIP_SCHEMA)

    merged = levels.pop()
    for level in reversed(levels):
        merged = follow(level, "leader", merged)
    return merged


def follow(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node id in `column` with its leader, leaving unmatched ids unchanged."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("onward")
    )
    joined = lookup_join(df, leader_lookup, [column], "left")
    return joined.withColumn(column, coalesce("onward", column)).drop("onward")


def _connect_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find a partition's connected components, in chunks if a high-degree node causes skew."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= 2 * EDGES_PER_TASK:
            yield _find_local_components(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _find_local_components(np.hstack(buffer))


def _find_local_components(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    parent = np.arange(len(nodes))
    while np.diff(roots := parent[endpoints].reshape(2, -1), axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "leader": nodes[parent]})

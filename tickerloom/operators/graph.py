"""Build edges and connected components from the knowledge graphs an LLM extracted from sections."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from tickerloom.functions.columns import ColumnOrName
from tickerloom.functions.json import parse_json_array, json_string
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import materialize

# JSON keys in the model's reply.
GRAPH_FIELD = "knowledge_graph"
TRIPLE_FIELDS = ("entity1", "relationship", "entity2")


def parse_triples(reply: ColumnOrName) -> Column:
    """Parse the triples whose three fields are all strings. Return null for a malformed reply."""
    triples = transform(
        parse_json_array(reply, TRIPLE_FIELDS, GRAPH_FIELD),
        lambda item: struct(
            *(json_string(item, field).alias(field) for field in TRIPLE_FIELDS)
        ),
    )
    return F.filter(
        triples, lambda item: concat(*(item[f] for f in TRIPLE_FIELDS)).isNotNull()
    )


def explode_triples(sections: DataFrame) -> DataFrame:
    """Explode each `graph_reply` into one `src` to `dst` edge per triple, with its `position`."""
    triples = posexplode(parse_triples("graph_reply")).alias("position", "triple")
    exploded = sections.select("section_id", triples).select(
        "section_id", "position", "triple.*"
    )
    return exploded.withColumnsRenamed(
        dict(zip(TRIPLE_FIELDS, ("src", "label", "dst")))
    )


def triples_to_edges(sections: DataFrame) -> DataFrame:
    """Return one edge per section, `src` and `dst`, keeping the last `label` in the reply."""
    edges = explode_triples(sections).groupBy("section_id", "src", "dst")
    return edges.agg(max_by("label", "position").alias("label"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each entity with the minimum name and the size of its weakly connected component.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node merges into its
    leader, the lowest-hash node in its neighborhood, and edges are relabeled until none remain.
    Each iteration removes a constant fraction of the nodes on average, so even a long chain takes
    O(log n) iterations. Each task first merges the components within its own batch of edges, which
    extends the neighborhood and reduces a high-degree node to one row per batch.
    """
    leader_maps = []
    remaining = materialize(edges.select("src", "dst"), "edges")
    while not leader_maps or not remaining.isEmpty():
        leaders = materialize(
            _choose_leaders(remaining, salt=len(leader_maps)), "leaders"
        )
        leader_maps.append(leaders)
        remaining = materialize(_contract(remaining, leaders), "edges")

    members = leader_maps.pop()
    for leaders in reversed(leader_maps):
        roots = members.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        members = lookup_join(leaders, roots, ["leader"], "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    components = members.groupBy("leader").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(members, components, ["leader"]).select(
        col("node").alias("entity"), "group_name", "group_size"
    )


def _choose_leaders(edges: DataFrame, salt: int) -> DataFrame:
    hashes = {
        f"{endpoint}_hash": xxhash64(endpoint, lit(salt)) for endpoint in ("src", "dst")
    }
    hashed = edges.withColumns(hashes)
    candidates = hashed.mapInArrow(
        _merge_batches, "node string, leader string, leader_hash bigint"
    )
    return candidates.groupBy("node").agg(
        min_by("leader", "leader_hash").alias("leader")
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.filter(col("src") != col("dst")).select(endpoints).distinct()


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node of its connected component within the batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["src"], batch["dst"]]).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate(
            [batch["src_hash"], batch["dst_hash"]]
        )
        hash_order = np.argsort(hashes, kind="stable")
        src, dst = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)

        leader = np.arange(len(hashes))
        while (leader[src] != leader[dst]).any():
            pairs = np.stack([leader[src], leader[dst]])
            np.minimum.at(leader, pairs.max(axis=0), pairs.min(axis=0))
            while (leader != leader[leader]).any():
                leader = leader[leader]

        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(leader),
                "leader_hash": hashes[hash_order][leader],
            }
        )

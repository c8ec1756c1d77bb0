"""Random-projection trees over one shard's vectors, searched with a shared priority queue."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF_VECTORS = 64
# Number of vectors sampled from a shard to measure its recall against brute-force search.
PROBES = 128
# Float32 scores only select candidates; any within this margin of the k-th best are rescored.
ROUNDING_MARGIN = 1e-4
# Number of elements in the largest intermediate array for a batch of queries.
BATCH_VALUES = 1 << 23


class Forest(NamedTuple):
    """Node n >= 0 splits at `planes[n] . x = thresholds[n]`; node ~n is leaf n of `members`."""

    roots: np.ndarray
    planes: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_ends: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(
        cls,
        vectors: np.ndarray,
        n_trees: int,
        rng: np.random.Generator,
        leaf_size: int = LEAF_VECTORS,
    ) -> "Forest":
        unit_vectors = l2_normalize(vectors)
        planes = []
        thresholds = []
        children = []
        leaves = []

        def build_subtree(rows: np.ndarray) -> int:
            split = (
                _choose_split(unit_vectors[rows], rng)
                if len(rows) > leaf_size
                else None
            )
            if split is None:
                leaves.append(rows)
                return -len(leaves)
            plane, threshold, above = split
            children.append((build_subtree(rows[~above]), build_subtree(rows[above])))
            planes.append(plane)
            thresholds.append(threshold)
            return len(children) - 1

        roots = [
            build_subtree(np.arange(len(unit_vectors), dtype=np.int32))
            for _ in range(n_trees)
        ]
        return cls(
            np.array(roots, np.int32),
            np.array(planes, np.float32).ravel(),
            np.array(thresholds, np.float32),
            np.array(children, np.int32).ravel(),
            np.cumsum([len(leaf) for leaf in leaves], dtype=np.int32),
            np.concatenate(leaves),
        )

    def first_leaves(
        self, unit_queries: np.ndarray, n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) pairs for each query's first `n_leaves` in `ForestTraverser.walk`.

        The batch's priority queues are stored contiguously and advance in lockstep. Every entry
        leads to a leaf of the same priority, so entries beyond the first `n_leaves` can be pruned.
        """
        planes = self.planes.reshape(-1, unit_queries.shape[1])
        children = self.children.reshape(-1, 2)
        query = np.arange(len(unit_queries)).repeat(len(self.roots))
        node = np.tile(self.roots, len(unit_queries))
        cost = np.zeros(len(query), np.float32)
        while True:
            # Non-negative floats sort in the same order as their bit patterns.
            order = np.argsort(query << 32 | cost.view(np.int32), kind="stable")
            frontier = order[_index_within_group(query[order]) < n_leaves]
            query = query[frontier]
            node = node[frontier]
            cost = cost[frontier]
            if not len(internal := np.flatnonzero(node >= 0)):
                return query, ~node
            queues = [(query, node, cost)]
            while len(internal):
                node_idx = node[internal]
                query_idx = query[internal]
                margin = (
                    np.einsum("ij,ij->i", planes[node_idx], unit_queries[query_idx])
                    - self.thresholds[node_idx]
                )
                side = (margin > 0).astype(int)
                node[internal] = children[node_idx, side]
                queues.append(
                    (
                        query_idx,
                        children[node_idx, 1 - side],
                        cost[internal] + margin * margin,
                    )
                )
                internal = internal[node[internal] >= 0]
            query, node, cost = map(np.concatenate, zip(*queues))


class ForestTraverser:
    """Best-first traversal of all trees in a forest, using a single priority queue."""

    def __init__(self, forest: Forest, dimension: int):
        self._roots = forest.roots.tolist()
        self._splits = list(
            zip(
                forest.planes.reshape(-1, dimension),
                forest.thresholds.tolist(),
                *forest.children.reshape(-1, 2).T.tolist(),
            )
        )

    def walk(self, unit: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield (cost, leaf index) by increasing cost: the sum of the squared margins crossed."""
        queue = sorted((0.0, root) for root in self._roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                plane, threshold, below, above = self._splits[node]
                margin = float(plane.dot(unit)) - threshold
                node, far_child = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield cost, ~node


class Hits(NamedTuple):
    """Search results as parallel arrays of query index, vector id and cosine similarity."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class Searcher:
    """Retrieves candidates from a shard's forest and reranks them by exact cosine similarity."""

    def __init__(self, forest: Forest, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = _rescale_rows(vectors)
        self._units = l2_normalize(vectors)
        self._walker = ForestTraverser(forest, vectors.shape[1])
        self._n_trees = len(forest.roots)
        self._forest = forest
        self._leaves = np.split(forest.members, forest.leaf_ends[:-1])

    def search(self, queries: np.ndarray, k: int, n_leaves: int) -> Iterator[Hits]:
        """Yield batches of each query's top `k` hits from its closest leaves; smaller ids win ties.

        A query whose leaves hold fewer than `k` vectors falls back to scanning the whole shard.
        """
        k = min(k, len(self._ids))
        values_per_query = max(len(self._ids), n_leaves * queries.shape[1])
        for batch in _batch_slices(len(queries), BATCH_VALUES // values_per_query):
            approx_scores = self.leaf_scores(l2_normalize(queries[batch]), n_leaves)
            cutoff = (
                np.partition(approx_scores, -k, axis=1)[:, -k, None] - ROUNDING_MARGIN
            )
            query, row = np.divmod(
                np.flatnonzero(approx_scores >= cutoff), len(self._ids)
            )
            scores = self._cosines(_rescale_rows(queries[batch]), query, row)
            top_k = np.lexsort((self._ids[row], -scores, query))[
                _index_within_group(query) < k
            ]
            yield Hits(query[top_k] + batch.start, self._ids[row[top_k]], scores[top_k])

    def leaf_scores(self, unit_queries: np.ndarray, n_leaves: int) -> np.ndarray:
        """Return float32 cosine similarities by query and vector, -inf outside the query's leaves.

        Each leaf is scored against all queries that reach it in one matrix multiplication.
        """
        query, leaf = self._forest.first_leaves(unit_queries, n_leaves)
        order = np.argsort(leaf)
        visited_leaves, starts = np.unique(leaf[order], return_index=True)
        scores = np.full((len(unit_queries), len(self._ids)), -np.inf, np.float32)
        for leaf_idx, query_idx in zip(
            visited_leaves.tolist(), np.split(query[order], starts[1:])
        ):
            rows = self._leaves[leaf_idx]
            flat_idx = query_idx[:, None] * len(self._ids) + rows
            scores.put(
                flat_idx,
                unit_queries.take(query_idx, axis=0) @ self._units.take(rows, axis=0).T,
            )
        return scores

    def leaves_needed(self, k: int, recall: float, rng: np.random.Generator) -> int:
        """Estimate from sampled probes how many leaves to search for the given `recall` at `k`."""
        depths = []
        for probe in rng.permutation(len(self._ids))[:PROBES]:
            order = np.argsort(self._units @ -self._units[probe])
            missing = np.zeros(len(order), bool)
            missing[order[order != probe][:k]] = True
            target_count = len(depths) + np.count_nonzero(missing)
            for depth, leaf in enumerate(self._walk(self._units[probe]), 1):
                depths += [depth] * np.count_nonzero(missing[leaf])
                missing[leaf] = False
                if len(depths) == target_count:
                    break
        return max(
            self._n_trees, int(np.quantile(depths or [0], recall, method="higher"))
        )

    def _cosines(
        self, queries: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(row))
        for batch in _batch_slices(len(row), len(self._ids)):
            vectors = self._vectors[row[batch]]
            query_vectors = queries[query[batch]]
            scores[batch] = (vectors * query_vectors).sum(axis=1) / (
                _l2_norms(vectors) * _l2_norms(query_vectors)
            )
        return scores

    def _walk(self, unit: np.ndarray) -> Iterator[np.ndarray]:
        return (self._leaves[leaf] for _, leaf in self._walker.walk(unit))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _choose_split(
    unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Split at the median along the line through two random vectors; None if all coincide."""
    first, second = unit_vectors[rng.integers(len(unit_vectors), size=2)]
    direction = (
        first - second if (first != second).any() else rng.normal(size=len(first))
    )
    plane = l2_normalize(direction[None].astype(float))[0]
    projections = np.einsum("ij,j->i", unit_vectors, plane)
    median = np.partition(projections, len(projections) // 2)[len(projections) // 2]
    above = min(
        projections > median,
        projections >= median,
        key=lambda mask: abs(mask.mean() - 0.5),
    )
    if above.all() or not above.any():
        return None
    return plane, (projections[above].min() + projections[~above].max()) / 2, above


def _index_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group. `groups` must be sorted."""
    sizes = np.bincount(groups)
    return np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, count, size))


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two so norms don't overflow or underflow; cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))

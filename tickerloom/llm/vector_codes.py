"""Product quantisation of vectors to one byte per subvector (Jegou, Douze and Schmid, 2011).

Codebooks are trained on all vectors with Lloyd's algorithm in integer arithmetic, so the result
doesn't depend on partitioning. Training never shuffles the vectors. Each iteration materializes
them with their `norm_bounds` in shared storage, and Spark aggregates one partial sum per task and
centroid.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, forall, mode, size, struct
from pyspark.sql.types import StructType

from tickerloom.functions.columns import is_finite
from tickerloom.functions.vectors import as_list_array, as_matrix
from tickerloom.llm.norm_bounds import (
    BOUNDS_DTYPE,
    History,
    update_assignments,
    squared_norm,
    init_bounds,
)
from tickerloom.runtime import materialize, repartition_if_small

# Centroid indices and iteration numbers are each stored in one byte.
MAX_ENTRIES, MAX_ROUNDS = 256, 255
VECTORS_PER_BLOCK = 4096

Batches = Iterator[pa.RecordBatch]


class CodeShape(NamedTuple):
    """Quantiser settings: `n_parts` subvectors, each component x stored as floor(`scale` * x)."""

    n_parts: int = 16
    n_entries: int = 64
    rounds: int = 2
    scale: int = 256


class CompressedVectors(NamedTuple):
    """Encoded vectors and their integer `codebooks`, indexed by subvector, centroid and component.

    `codes` has one row per vector: `vec_id`, the passthrough columns, `code` (one byte per
    subvector), `error` (squared reconstruction error) and `n_rescans` (the number of times a
    subvector was compared against all centroids).
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def codebooks_sha256(self) -> str:
        """Return a codebook fingerprint: the SHA-256 of all components joined by commas."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()

    def decode(self, code_col: str = "code") -> Column:
        """Reconstruct approximate vectors from the codes in `code_col`."""
        centroids = ((self.codebooks + 0.5) / self.scale).astype(np.float32)

        def reconstruct(codes: pa.Array) -> pa.Array:
            indices = _from_bytes(codes, np.uint8)
            return as_list_array(
                centroids[np.arange(len(centroids)), indices].reshape(len(codes), -1)
            )

        return arrow_udf(reconstruct, "array<float>")(code_col)


def compress_vectors(
    vectors: DataFrame, config: CodeShape = CodeShape(), carry: Sequence[str] = ()
) -> CompressedVectors:
    """Train codebooks on (`vec_id`, `embedding`) rows and encode every row.

    Codebooks are initialised from the `n_entries` vectors with the smallest ids, or from all
    vectors if there are fewer. Null ids sort last, and duplicate ids are ordered by embedding. Each
    iteration sets a centroid to the floored mean of its assigned subvectors; empty clusters keep
    their centroid. Ties go to the lowest centroid index. Duplicate rows each count in training and
    each appear in the output.

    Vectors are dropped if they are null or empty, contain a null or non-finite component, or don't
    have the most common dimension. If none remain, the codes and codebooks are empty. Raises an
    error if the dimension isn't divisible by `n_parts`, or if squared distances at this `scale`
    would overflow 64 bits.
    """
    if not (1 <= config.n_entries <= MAX_ENTRIES and 0 <= config.rounds <= MAX_ROUNDS):
        raise ValueError(
            f"take 1 to {MAX_ENTRIES} entries and at most {MAX_ROUNDS} rounds"
        )
    valid_df = vectors.filter((size("embedding") > 0) & forall("embedding", is_finite))
    dim = (
        valid_df.agg(mode(size("embedding"), deterministic=True)).first()[0]
        or config.n_parts
    )
    if dim % config.n_parts:
        raise ValueError(f"{dim} components don't make {config.n_parts} equal parts")
    valid_df = valid_df.filter(size("embedding") == dim)

    seed_df = valid_df.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
        config.n_entries
    )
    seeds = _split_subvectors(
        seed_df.select("embedding").toArrow()["embedding"], dim, config
    )
    codebook_history = [seeds.transpose(1, 0, 2)]
    state = repartition_if_small(valid_df).select(
        struct("vec_id", *carry).alias("row"), "embedding"
    )
    if not len(seeds):
        return CompressedVectors(
            _encode(state, None, config), codebook_history[0], config.scale
        )
    for _ in range(config.rounds):
        state = materialize(
            _assign_centroids(state, History.of(codebook_history), config), "bounds"
        )
        codebook_history.append(_update_centroids(state, codebook_history[-1]))
    codes = materialize(_encode(state, History.of(codebook_history), config), "codes")
    return CompressedVectors(codes, codebook_history[-1], config.scale)


class _Block(NamedTuple):
    rows: pa.Array
    parts: np.ndarray
    bounds: np.ndarray
    n_rescans: np.ndarray


def _reassign_blocks(
    batches: Batches, history: History, config: CodeShape
) -> Iterator[_Block]:
    """Assign subvectors to the latest centroids, from raw embeddings or the previous state."""
    for batch in _split_into_blocks(batches):
        if "embedding" in batch.column_names:
            subvectors = _split_subvectors(
                batch["embedding"], config.n_parts * history.codebooks.shape[2], config
            )
            bounds = init_bounds(*subvectors.shape[:2])
            prev_rescans = 0
        else:
            (subvectors, bounds), prev_rescans = (
                _decode_state(batch),
                batch["n_rescans"].to_numpy(),
            )
        yield _Block(
            batch["row"],
            subvectors,
            bounds,
            prev_rescans + update_assignments(subvectors, bounds, history).sum(1),
        )


def _assign_centroids(
    state: DataFrame, history: History, config: CodeShape
) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        for rows, subvectors, bounds, n_rescans in _reassign_blocks(
            batches, history, config
        ):
            values = as_list_array(subvectors.reshape(len(rows), -1).astype(np.int32))
            yield pa.record_batch(
                [rows, values, _to_bytes(bounds), n_rescans], schema.names
            )

    schema = _schema_with_row(
        state, "parts array<int>, bounds binary, n_rescans bigint"
    )
    return state.mapInArrow(assign, schema)


def _encode(state: DataFrame, history: History | None, config: CodeShape) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for rows, subvectors, bounds, n_rescans in _reassign_blocks(
            batches, history, config
        ):
            centroids = history.codebooks[np.arange(config.n_parts), bounds["entry"]]
            code = _to_bytes(bounds["entry"])
            error = squared_norm(subvectors - centroids).sum(axis=1)
            yield pa.record_batch([rows, code, error, n_rescans], schema.names)

    schema = _schema_with_row(state, "code binary, error bigint, n_rescans bigint")
    return state.mapInArrow(encode, schema).select("row.*", *schema.names[1:])


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    n_subvectors, n_centroids, sub_dim = codebooks.shape
    # One row per centroid: the component sums, followed by the count of assigned subvectors.
    sums_shape = (n_subvectors * n_centroids, sub_dim + 1)

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(sums_shape, np.int64)
        for subvectors, bounds in map(_decode_state, _split_into_blocks(batches)):
            centroid_indices = (
                np.arange(n_subvectors) * n_centroids + bounds["entry"]
            ).ravel()
            for component, values in enumerate([*subvectors.reshape(-1, sub_dim).T, 1]):
                np.add.at(sums[:, component], centroid_indices, values)
        flat_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": flat_indices, "value": sums.ravel()[flat_indices]}
        )

    partial_sums = state.select("parts", "bounds").mapInArrow(
        compute_partial_sums, "place bigint, value bigint"
    )
    flat_indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    totals = np.zeros((n_subvectors, n_centroids, sub_dim + 1), np.int64)
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), codebooks)


def _split_subvectors(embeddings: pa.Array, dim: int, config: CodeShape) -> np.ndarray:
    scaled = np.floor(as_matrix(embeddings, dim).astype(float) * config.scale)
    if np.abs(scaled).max(initial=0) >= math.isqrt(2**61 // dim):
        raise ValueError(
            f"squared distances exceed 64 bits at scale {config.scale}; lower it"
        )
    return scaled.astype(np.int64).reshape(-1, config.n_parts, dim // config.n_parts)


def _decode_state(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    bounds = _from_bytes(batch["bounds"], BOUNDS_DTYPE).copy()
    return (
        batch["parts"].flatten().to_numpy().astype(np.int64).reshape(*bounds.shape, -1),
        bounds,
    )


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(i, VECTORS_PER_BLOCK)
            for i in range(0, len(batch), VECTORS_PER_BLOCK)
        )


def _schema_with_row(state: DataFrame, fields_ddl: str) -> StructType:
    return StructType([state.schema["row"], *StructType.fromDDL(fields_ddl)])


def _to_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix[0].nbytes)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def _from_bytes(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)

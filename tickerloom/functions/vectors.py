"""Embedding vectors as columns, and as the matrices that tasks compute with."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exists, forall, size

from tickerloom.functions.columns import ColumnOrName, is_finite

DIMENSIONS = 768
BLOCK_VALUES = 1 << 19  # 4 MB in double precision


def is_valid_vector(column: ColumnOrName, dim: int = DIMENSIONS) -> Column:
    """Whether a vector has `dim` values, all of them finite and not all of them zero."""
    return (
        (size(column) == dim)
        & forall(column, is_finite)
        & exists(column, lambda value: value != 0)
    )


def unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the usable vectors, and those vectors at length 1 in double precision.

    They may be lists of numbers, or quantised to one signed byte per value.
    """
    if vectors.type in (pa.binary(), pa.large_binary()):
        sized = pc.equal(pc.binary_length(vectors), dim).fill_null(False)
        codes = b"".join(vectors.filter(sized).to_pylist())
        matrix = np.frombuffer(codes, np.int8).reshape(-1, dim)
    else:
        sized = pc.equal(pc.list_value_length(vectors), dim).fill_null(False)
        matrix = as_matrix(vectors.filter(sized), dim)
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
    usable = np.isfinite(lengths) & (lengths > 0)
    return np.flatnonzero(sized)[usable], matrix[usable] / lengths[usable, None]


def vector_blocks(rows: pa.Array, dim: int) -> Iterator[pa.Array]:
    """Consecutive slices, of so few rows that their vectors have at most `BLOCK_VALUES` values."""
    length = max(BLOCK_VALUES // dim, 1)
    return (rows.slice(start, length) for start in range(0, len(rows), length))


def blockwise_udf(
    convert: Callable[[pa.Array], pa.Array], kind: str, dim: int
) -> Callable[[ColumnOrName], Column]:
    """A column function of the type `kind` that converts `vector_blocks` one after another."""

    @arrow_udf(kind)
    def convert_blocks(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [*map(convert, vector_blocks(vectors, dim))] or [convert(vectors)]
        )

    return convert_blocks


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

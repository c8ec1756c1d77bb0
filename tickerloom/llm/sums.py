"""Sum fixed-size arrays element-wise across all rows of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_VALUES = 1024
BLOCK_SCHEMA = "block bigint, sums binary"

Batches = Iterator[pa.RecordBatch]


def sum_arrays(
    df: DataFrame, map_fn: Callable[[Batches], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """Return the element-wise sum of the flat arrays that `map_fn` yields for each partition.

    Partial sums are split into blocks and reduced by block on the executors, so the driver collects
    a single array regardless of the partition count. Integer sums below 2**53 are exact.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = sum(map_fn(batches), np.zeros(size))
        yield from _blocks_to_batches(
            {i: total[i : i + BLOCK_VALUES] for i in range(0, size, BLOCK_VALUES)}
        )

    partial_sums_df = df.mapInArrow(sum_partition, BLOCK_SCHEMA).repartition("block")
    block_sums_df = partial_sums_df.mapInArrow(
        lambda batches: _blocks_to_batches(_sum_blocks(batches)), BLOCK_SCHEMA
    )
    total = np.zeros(size)
    for start, sums in _sum_blocks(block_sums_df.toArrow().to_batches()).items():
        total[start : start + len(sums)] = sums
    return total


def _sum_blocks(batches: Batches) -> dict[int, np.ndarray]:
    blocks = defaultdict(float)
    for batch in batches:
        for start, sums in zip(*batch.columns):
            blocks[start.as_py()] += np.frombuffer(sums.as_py())
    return blocks


def _blocks_to_batches(blocks: dict[int, np.ndarray]) -> Batches:
    if nonzero_blocks := {
        start: sums.tobytes() for start, sums in blocks.items() if sums.any()
    }:
        yield pa.record_batch(
            {"block": list(nonzero_blocks), "sums": list(nonzero_blocks.values())}
        )

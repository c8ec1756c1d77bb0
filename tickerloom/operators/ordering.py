"""Row numbering, pagination and surrogate ids that avoid single-task sorts, even on skewed keys."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickerloom.functions.columns import nested_literal
from tickerloom.runtime import materialize

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
INDEX_BITS = 33
ID_BUCKETS = 1 << 16
# Each pass of find_value_range splits the remaining range into about 2**HISTOGRAM_BITS buckets.
HISTOGRAM_BITS = 12


def ascending(order: Sequence[str]) -> list[Column]:
    """Return ascending sort keys with nulls last (Spark defaults to nulls first)."""
    return [asc_nulls_last(column) for column in order]


class ValueRange(NamedTuple):
    """An inclusive value range and the number of rows with a value below `lowest`."""

    lowest: int
    highest: int
    n_before: int


def find_value_range(
    df: DataFrame, column: str, start: int, stop: int
) -> ValueRange | None:
    """Find the value range of the rows at offsets [start, stop) when ordered by an integer column.

    Avoids sorting the data. Each pass builds a histogram of the ranges containing the two
    endpoints and narrows each to one bucket. The range filters are pushed down to the scan, so
    later passes read little. Nulls come last; returns None if the slice has no non-null values.
    """
    value = col(column)
    n_values, lowest, highest = df.agg(count(value), F.min(value), F.max(value)).first()
    if start >= min(stop, n_values):
        return None
    first = ValueRange(lowest, highest if start else lowest, 0)
    last = ValueRange(lowest if stop < n_values else highest, highest, 0)
    while width := max(bounds.highest - bounds.lowest for bounds in (first, last)):
        candidates = df.filter(value.between(*first[:2]) | value.between(*last[:2]))
        bucket = shiftright(
            value.cast("long"), max(width.bit_length() - HISTOGRAM_BITS, 0)
        )
        histogram = (
            candidates.groupBy(bucket)
            .agg(F.min(value), F.max(value), count("*"))
            .collect()
        )
        buckets = sorted(row[1:] for row in histogram)
        first, last = _narrow_range(first, start, buckets), _narrow_range(
            last, stop - 1, buckets
        )
    return ValueRange(first.lowest, last.highest, first.n_before)


def _narrow_range(
    bounds: ValueRange, offset: int, buckets: list[tuple[int, int, int]]
) -> ValueRange:
    n_before = bounds.n_before
    for lowest, highest, n_rows in buckets if bounds.lowest < bounds.highest else ():
        if lowest >= bounds.lowest:
            if n_before + n_rows > offset:
                return ValueRange(lowest, highest, n_before)
            n_before += n_rows
    return bounds


class SortedRows:
    """A range-partitioned table, sorted and materialized once, for assigning global row numbers.

    `order` must uniquely identify a row, so that Spark's range partitioner balances the partitions
    regardless of skew. A row's position is its index within its partition plus the row count of
    all earlier partitions.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]):
        keys = ascending(order)
        indexed = (
            df.repartitionByRange(*keys)
            .sortWithinPartitions(*keys)
            .withColumns(
                {
                    "_block": spark_partition_id(),
                    "_index": monotonically_increasing_id() % (1 << INDEX_BITS),
                }
            )
        )
        self._rows = materialize(indexed, "sorted")
        sizes = dict(
            self._rows.groupBy("_block").count().collect()
        )  # one row per partition
        partitions = range(max(sizes, default=0) + 1)
        self._offsets = list(
            accumulate((sizes.get(partition, 0) for partition in partitions), initial=0)
        )

    @property
    def total(self) -> int:
        return self._offsets[-1]

    def numbered(self, output_column: str) -> DataFrame:
        """Return the rows with a 1-based global row number in `output_column`."""
        return self._rows.withColumn(output_column, self._position()).drop(
            "_block", "_index"
        )

    def numbered_by_group(
        self, output_column: str, group_key: str, group_output_column: str
    ) -> DataFrame:
        """Return the rows with global and per-group row numbers. Null keys form one group."""
        group_partition = struct(group_key, "_block")
        running_count = F.sum("count").over(
            Window.partitionBy(group_key).orderBy("_block")
        )
        offsets = (
            self._rows.groupBy(group_key, "_block")
            .count()
            .select(
                group_partition.alias("_piece"),
                (running_count - col("count")).alias("_before"),
            )
        )
        local_rank = row_number().over(Window.partitionBy("_piece").orderBy("_index"))
        return (
            self._rows.withColumn("_piece", group_partition)
            .join(offsets, "_piece")
            .withColumns(
                {
                    output_column: self._position(),
                    group_output_column: col("_before") + local_rank,
                }
            )
            .drop("_piece", "_before", "_block", "_index")
        )

    def _position(self) -> Column:
        return (
            nested_literal(self._offsets, "array<bigint>")[col("_block")]
            + col("_index")
            + 1
        )


def with_surrogate_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Assign unique, non-contiguous ids greater than `above` to rows with distinct keys.

    Keys are hashed into buckets whose ids interleave. The ids depend only on the set of keys, so
    they are deterministic across task retries and job restarts.
    """
    bucket = pmod(xxhash64(*keys), lit(ID_BUCKETS))
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    return df.withColumn(id_column, index_in_bucket * ID_BUCKETS + bucket + (above + 1))

"""Detect the few new keys in a large history table without shuffling the whole table.

Ids, which increase in arrival order, are grouped into blocks. Both sides are aggregated map-side to
a count and a digest per block, and only mismatched blocks are compared key by key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    xxhash64,
)

from tickerloom.operators.rows import lookup_join, find_new_rows
from tickerloom.runtime import materialize

# Each block spans 2**BLOCK_BITS ids.
BLOCK_BITS = 10


def find_mismatched_blocks(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return each `_block` that has incoming rows and whose keys differ between the two sides.

    A mismatch goes undetected only if the row counts are equal and the 64-bit digests collide.
    """

    def hash_keys(df: DataFrame, is_incoming: bool) -> DataFrame:
        # Cast first: equal values must have the same type to produce the same hash.
        cast_keys = (col(key).cast(stored.schema[key].dataType) for key in keys)
        columns = (_block(id_column), xxhash64(*cast_keys), lit(is_incoming))
        return df.select(*columns).toDF("_block", "digest", "is_incoming")

    blocks = hash_keys(incoming, True).union(hash_keys(stored, False)).groupBy("_block")
    block_stats = blocks.agg(
        count_if("is_incoming").alias("n_incoming"),
        count_if(~col("is_incoming")).alias("n_stored"),
        bit_xor("digest").alias("digest"),
    )
    is_mismatched = "n_incoming > 0 AND (n_incoming != n_stored OR digest != 0)"
    return block_stats.filter(is_mismatched).select("_block")


def find_new_rows_by_digest(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Like `find_new_rows`, for large, mostly identical inputs where `stored` has unique keys.

    `id_column` must be an integer column in `keys`. Late-arriving ids of any age are found, at the
    cost of comparing their block. An incoming row with a null in its key is always new, provided
    that no such row is stored.
    """
    blocks = materialize(
        find_mismatched_blocks(incoming, stored, keys, id_column), "blocks"
    )

    def filter_to_blocks(df: DataFrame) -> DataFrame:
        with_block = df.withColumn("_block", _block(id_column))
        return lookup_join(with_block, blocks, ["_block"], "left_semi").drop("_block")

    return find_new_rows(filter_to_blocks(incoming), filter_to_blocks(stored), keys)


def _block(id_column: str) -> Column:
    return shiftright(coalesce(col(id_column).cast("long"), lit(0)), BLOCK_BITS)

"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tickerloom.runtime import repartition_if_small

REPEAT_BATCH_SIZE = 1 << 16


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def row_key(*extra_cols: str) -> Column:
    """Build `key` from the id and a hash of text and `extra_cols`, as ids may repeat or be null."""
    key = struct("doc_id", xxhash64("text", to_json(struct("doc_id", *extra_cols))))
    return key.cast("struct<doc_id: bigint, version: bigint>").alias("key")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select id and text. Repartition first, as Spark underestimates size after a projection."""
    return repartition_if_small(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample up to `size` rows with the lowest hashes of `keys`, independent of partitioning."""
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
    return (
        df.filter(hash_fraction < 2 * size / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(size)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, exploding in batches to keep arrays small."""
    count = col(count_col)
    remaining = explode(sequence(count, lit(1), lit(-REPEAT_BATCH_SIZE)))
    repeat_idx = explode(sequence(lit(1), least(count, lit(REPEAT_BATCH_SIZE))))
    return (
        df.filter(count > 0)
        .withColumn(count_col, remaining)
        .withColumn(count_col, repeat_idx)
        .drop(count_col)
    )

"""Sort-based exact deduplication, using only built-in Spark expressions.

Sampled splitters partition the normalised texts into equal-sized ranges. Spark's external sort
makes equal texts adjacent within each range, and every row is compared in full with the previous
row, so equality never depends on a hash.

A splitter may fall inside a duplicate group, which spreads a heavily skewed group over many tasks.
The first rows of these split runs, about two per range, are sorted and compared in a second pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    char_length,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lag,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from tickerloom.functions.columns import bind, nested_literal, evaluate_once
from tickerloom.llm.frames import shuffle_partitions, text_or_empty, row_as_struct
from tickerloom.runtime import materialize

TextNormalizer = Callable[[Column], Column]

# Length of the text prefix in a splitter. Texts that share a prefix are distributed by hash.
PREFIX_BYTES = 48
SAMPLES_PER_RANGE = 32


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def all_alike(text: Column) -> Column:
    """Rank all duplicates equally, so the one with the smallest id is kept."""
    return lit(0)


def longest_first(text: Column) -> Column:
    """Rank duplicates by length in code points, longest first."""
    return -char_length(text)


def mark_duplicates(
    docs: DataFrame,
    normalizer: TextNormalizer = without_white_space,
    rank: TextNormalizer = all_alike,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised `text_sha256` per row.

    Among rows with equal normalised text, the one with the lowest `rank` is kept, with ties broken
    by smallest id. Null text is treated as empty and null ids sort last. Repeated rows all count
    towards the group size, and exactly one row per group is `kept`. Texts are compared in full,
    regardless of length. Empty input produces empty output.
    """
    content = evaluate_once(normalizer(text_or_empty()).cast("binary")).alias("content")
    ranked = docs.select("doc_id", rank(text_or_empty()).alias("rank"), content)
    partitioned = _range_partition(
        ranked, col("content"), _sample_splitters(docs, normalizer)
    )
    runs = _mark_run_starts(partitioned, "range").select(
        *("doc_id", "rank", "range", "head", "run", "first"),
        sha2("content", 256).alias("text_sha256"),
        when(col("cut"), struct("range", "head", "run")).alias("piece"),
        when(col("cut") & col("first"), col("content")).alias("content"),
    )
    runs = materialize(
        _aggregate_runs(runs, lit(1), "range").drop("head", "run"), "runs"
    )

    boundary_runs = _mark_run_starts(runs.filter(col("content").isNotNull()))
    merged_runs = _aggregate_runs(boundary_runs, col("size")).select(
        "piece", struct("keep_id", "size", "first").alias("whole")
    )
    group = coalesce("whole", struct("keep_id", "size", "first"))
    return runs.join(broadcast(merged_runs), "piece", "left").select(
        "doc_id",
        group["keep_id"].alias("keep_id"),
        group["size"].alias("group_size"),
        (col("first") & group["first"]).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalizer: TextNormalizer = without_white_space,
    rank: TextNormalizer = all_alike,
) -> DataFrame:
    """Return the rows `mark_duplicates` keeps, with all columns, shuffling the texts once."""
    ranked = docs.select(row_as_struct(), "doc_id", rank(text_or_empty()).alias("rank"))
    content = normalizer(text_or_empty("row.text")).cast("binary")
    partitioned = _range_partition(ranked, content, _sample_splitters(docs, normalizer))
    partitioned = partitioned.withColumn("content", evaluate_once(content))
    run_starts = _mark_run_starts(partitioned, "range").filter("first")
    merged_starts = _mark_run_starts(run_starts.filter("cut")).filter("first")
    return (
        run_starts.filter("NOT cut")
        .select("row.*")
        .union(merged_starts.select("row.*"))
    )


def _range_key(content: Column) -> Column:
    """Build a range key from the content prefix, the content hash and a per-row salt for skew."""
    content_key = bind(
        content,
        lambda value: concat_ws(
            " ", F.hex(substring(value, 1, PREFIX_BYTES)), F.hex(xxhash64(value))
        ),
    )
    return concat_ws(" ", content_key, F.hex(xxhash64("doc_id", spark_partition_id())))


def _sample_splitters(docs: DataFrame, normalizer: TextNormalizer) -> list[str]:
    n_ranges = shuffle_partitions(docs)
    sample = docs.sample(
        min(1.0, n_ranges * SAMPLES_PER_RANGE / max(docs.count(), 1)), seed=0
    )
    keys = sorted(
        sample.select(_range_key(normalizer(text_or_empty()).cast("binary"))).collect()
    )
    return sorted(
        {keys[len(keys) * n // n_ranges][0] for n in range(1, n_ranges) if keys}
    )


def _range_partition(df: DataFrame, content: Column, splitters: list[str]) -> DataFrame:
    """Repartition by `range`, setting `cut` on rows whose duplicates may span a range boundary."""
    boundary_keys = {splitter.rpartition(" ")[0] for splitter in splitters}
    with_ranges = df.withColumn("key", _range_key(content)).withColumns(
        {
            "range": _bisect_splitters(splitters, col("key")),
            "cut": substring_index("key", " ", 2).isin(sorted(boundary_keys)),
        }
    )
    return with_ranges.drop("key").repartitionById(len(splitters) + 1, col("range"))


def _bisect_splitters(splitters: list[str], key: Column) -> Column:
    """Count the splitters less than or equal to `key`, using binary search."""
    splitter_array = nested_literal(splitters, "array<string>")
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return aggregate(
        nested_literal(steps, "array<int>"),
        lit(0),
        lambda n, step: when(
            get(splitter_array, n + step - 1) <= key, n + step
        ).otherwise(n),
    )


def _mark_run_starts(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Sort by content, flag each row that differs from the previous one, and number the runs.

    Partitioning the window by content prefix preserves the sort order and keeps its buffer small.
    """
    window = Window.partitionBy("head", *partition_cols).orderBy(
        "content", "rank", asc_nulls_last("doc_id")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("head", substring("content", 1, PREFIX_BYTES))
        .withColumn("first", ~col("content").eqNullSafe(lag("content").over(window)))
        .withColumn("run", count_if("first").over(cumulative_window))
    )


def _aggregate_runs(df: DataFrame, size: Column, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("head", *partition_cols, "run")
    first_id = when(col("first"), col("doc_id"))
    return df.withColumns(
        {"keep_id": F.max(first_id).over(window), "size": F.sum(size).over(window)}
    )

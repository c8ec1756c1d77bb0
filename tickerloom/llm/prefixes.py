"""An exact prefix filter with length and position bounds (Xiao, Wang, Lin and Yu, 2008).

Shingles are globally ordered by ascending document frequency. The overlap of two sets is bounded by
the suffix of either that starts at their first common shingle, so similar sets must both have that
shingle in their prefix. Shingles with identical posting lists are merged into one weighted shingle.
A whole template then takes a single entry per page, as does each value substituted into it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, explode

from tickerloom.llm.minhash import SimilarityConfig, hash_shingles
from tickerloom.llm.words import slice_batches
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import materialize

POSTING_SCHEMA = "shingle long, owners array<long>, fingerprint long"


def build_prefix_groups(
    df: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Emit each row of `df` once per `shingle` that could be its first match with a similar text.

    Both inputs have one row per `owner`, a 64-bit hash; `df` provides `n_shingles` and `texts`
    provides `text`. Every similar pair shares a group in which the smaller has `can_be_smaller` set.
    """
    postings = texts.mapInArrow(
        partial(_build_posting_lists, width=config.shingle_words), POSTING_SCHEMA
    )
    weighted_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.sum(F.size("owners")).alias("n"),
            bit_xor("fingerprint").alias("fingerprint"),
        )
        .filter("n > 1")
        .groupBy("n", "fingerprint")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
    )
    weighted_postings = lookup_join(
        postings.drop("fingerprint"),
        materialize(weighted_shingles, "shingles"),
        ["shingle"],
    )
    suffix_window = Window.partitionBy("owner").orderBy(desc("n"), desc("shingle"))
    suffix_sizes = weighted_postings.withColumn("owner", explode("owners")).select(
        "owner", "shingle", F.sum("weight").over(suffix_window).alias("n_left")
    )

    threshold_pct = config.percent
    size = col("n_shingles")
    suffix_size = col("n_left")
    prefix_rows = suffix_sizes.join(df, "owner").filter(
        100 * suffix_size >= threshold_pct * size
    )
    prefixes = materialize(prefix_rows, "prefixes")
    min_sizes = prefixes.groupBy("shingle").agg(F.min(size).alias("smallest"))
    # Similar sets overlap by at least threshold_pct / (100 + threshold_pct) of their summed sizes.
    overlap_slack = (100 + threshold_pct) * suffix_size - threshold_pct * size
    return (
        lookup_join(prefixes, min_sizes, ["shingle"])
        .filter(overlap_slack >= threshold_pct * col("smallest"))
        .select(
            *df.columns,
            "shingle",
            (overlap_slack >= threshold_pct * size).alias("can_be_smaller")
        )
    )


def _build_posting_lists(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the posting list and its XOR fingerprint for each distinct shingle in a batch slice."""
    for batch in slice_batches(batches):
        shingles, counts = hash_shingles(batch["text"], width)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        owners = np.repeat(batch["owner"].to_numpy(), counts)[order]
        is_new = np.append(
            True, (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
        )
        shingles = shingles[is_new]
        owners = owners[is_new]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        yield pa.record_batch(
            {
                "shingle": shingles[starts].view(np.int64),
                "owners": pa.ListArray.from_arrays(
                    np.append(starts, len(owners)), owners
                ),
                "fingerprint": np.bitwise_xor.reduceat(owners, starts),
            }
        )

"""Exact substring deduplication: remove long byte strings repeated in a corpus (Lee et al., 2022).

The suffixes of all texts are radix-sorted, most significant digit first, up to the length
threshold. Groups that are still tied at that depth are exactly the repeated windows.

Spark runs the leading passes, using each window's anchor (minimizer hash) as the digit. Adjacent
windows usually share an anchor, so a whole run of suffixes is shuffled as one row. Identical runs
are deduplicated by 128 bits of their SHA-256 and shuffled once with a count. A suffix with a unique
digit needs no further sorting, so its bytes are never sent to a bucket. Tasks sort the remaining
buckets bytewise.

A skewed anchor with too many suffixes for one task is salted across several, which resolves the
most frequent windows locally. Each task forwards only its distinct windows to the next pass, which
computes a new anchor from longer seeds. This repeats until the seed covers the whole window.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickerloom.functions.columns import bind
from tickerloom.llm.frames import select_id_and_text, shuffle_partitions
from tickerloom.llm.suffix_radix import split_into_runs, sort_suffixes
from tickerloom.llm.words import concat_ranges, slice_batches, start_offsets
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import materialize

MIN_BYTES = 400
# Average number of suffixes per sort bucket, and the per-anchor limit above which salting applies.
BUCKET_SUFFIXES = 1 << 17
CROWDED_SUFFIXES = 1 << 15
# Each additional pass reduces the number of seeds by this factor.
NARROWING = 16
# Texts are hashed in overlapping pieces of this many suffixes, sized to fit in the CPU cache.
PIECE_SUFFIXES = 1 << 16
KEY_BYTES = 16

# A piece holds the `data` starting at `offset` in text `key` and represents `copies` occurrences.
PIECE_KEY = ["key", "offset"]
RUN_SCHEMA = (
    "key binary, offset int, start int, size int, copies bigint, "
    "anchor bigint, periodic boolean, run binary"
)
SUFFIX_RANGE_SCHEMA = "key binary, offset int, size int, copies bigint, data binary"
# Window status after sorting. Values 1 and 2 forward it to the next pass with that copy count.
UNIQUE, REPEATED = 0, 3
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones
    within a text, and matches never cross text boundaries. Each output row has `doc_id`, `n_bytes`,
    `n_removed`, the maximal removed `spans` (zero-based `start`, exclusive `end`), `kept` (the
    remaining bytes) and `text` (`kept` decoded, with partially removed characters dropped).

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Rows with
    null or duplicate ids are processed normally, so duplicate rows count as repeats of each other.
    Very long texts are processed in pieces without affecting the result. Other columns are ignored
    regardless of name. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key = unhex(sha2(concat_ws(":", expr("coalesce(string(doc_id), '')"), "text"), 256))
    texts = select_id_and_text(docs).select(
        "doc_id",
        substring(key, 1, KEY_BYTES).alias("key"),
        col("text").cast("binary").alias("data"),
    )
    ranges_df = _find_repeated_windows(
        _split_into_pieces(texts, min_bytes), min_bytes, min_bytes // 2 + 1
    )
    repeats_df = ranges_df.groupBy("key").agg(
        collect_set(struct("offset", "size")).alias("repeats")
    )
    spans_df = materialize(
        repeats_df.select("key", _merge_repeat_spans(min_bytes).alias("spans")), "spans"
    )

    cleaned = arrow_udf(_remove_spans, "kept binary, text string")(
        when(col("spans").isNotNull(), col("data")), "spans"
    )
    remaining_bytes = coalesce(cleaned["kept"], "data")
    return lookup_join(texts, spans_df, ["key"], "left").select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        (length("data") - length(remaining_bytes)).cast("long").alias("n_removed"),
        coalesce("spans", array().cast(SPANS_TYPE)).alias("spans"),
        remaining_bytes.alias("kept"),
        coalesce(cleaned["text"], col("data").cast("string")).alias("text"),
    )


def _split_into_pieces(texts: DataFrame, depth: int) -> DataFrame:
    def split_text(data: Column) -> Column:
        def extract_piece(offset: Column) -> Column:
            piece_bytes = substring(data, offset + 1, PIECE_SUFFIXES + depth - 1)
            return struct(offset.alias("offset"), piece_bytes.alias("data"))

        offsets = sequence(lit(0), length(data) - depth, lit(PIECE_SUFFIXES))
        return when(length(data) >= depth, transform(offsets, extract_piece))

    copies = lit(1).cast("long").alias("copies")
    return texts.select("key", inline(bind(col("data"), split_text)), copies)


def _find_repeated_windows(pieces: DataFrame, depth: int, n_seeds: int) -> DataFrame:
    """Return disjoint suffix ranges (`key`, `offset`, `size`) whose windows are repeated."""
    find_runs = partial(_find_runs, depth=depth, n_seeds=n_seeds)
    runs = materialize(pieces.mapInArrow(find_runs, RUN_SCHEMA), "runs")
    candidates_df = materialize(_find_candidate_runs(runs), "tied")
    n_suffixes, max_anchor_size = (
        value or 0 for value in candidates_df.agg(F.sum("size"), F.max("crowd")).first()
    )
    # With a single seed the anchor hashes the whole window, so its runs are nearly identical.
    needs_salting = n_seeds > 1 and max_anchor_size > CROWDED_SUFFIXES
    n_salts = ceil(col("crowd") / CROWDED_SUFFIXES) if needs_salting else lit(1)
    salted_key = xxhash64("anchor", pmod(xxhash64("run"), n_salts))
    n_buckets = max(math.ceil(n_suffixes / BUCKET_SUFFIXES), shuffle_partitions(pieces))
    bucketed_df = _with_run_bytes(candidates_df, pieces, depth).select(
        *("run", "copies", "data"),
        (n_salts > 1).alias("divided"),
        pmod(salted_key, lit(n_buckets)).alias("bucket"),
    )
    classified_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda b: _sort_bucket(b, depth), SUFFIX_RANGE_SCHEMA
    )
    ranges_df = materialize(classified_df, "stretches")

    repeated_df = ranges_df.filter(col("copies") == REPEATED).select(
        "key", "offset", "size"
    )
    if needs_salting:
        unresolved_df = ranges_df.filter(col("copies") < REPEATED)
        repeated_df = repeated_df.union(
            _find_repeated_windows(unresolved_df, depth, math.ceil(n_seeds / NARROWING))
        )
    occurrences_df = lookup_join(
        runs, repeated_df.toDF("run", "skipped", "length"), ["run"]
    )
    return occurrences_df.selectExpr(
        "key", "offset + start + skipped AS offset", "length AS size"
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], depth: int, n_seeds: int
) -> Iterator[pa.RecordBatch]:
    def extract_runs(pieces: pa.RecordBatch) -> pa.RecordBatch:
        data, lengths = _concat_bytes(pieces["data"])
        runs = split_into_runs(np.frombuffer(data, np.uint8), lengths, depth, n_seeds)
        run_starts = start_offsets(lengths)[runs.text] + runs.start
        bounds = zip(run_starts.tolist(), (run_starts + runs.size + depth - 1).tolist())
        return pa.record_batch(
            {
                "key": pieces["key"].take(runs.text),
                "offset": pieces["offset"].take(runs.text),
                "start": runs.start.astype(np.int32),
                "size": runs.size.astype(np.int32),
                "copies": pieces["copies"].take(runs.text),
                "anchor": runs.anchor,
                "periodic": runs.periodic,
                "run": [
                    hashlib.sha256(data[a:b]).digest()[:KEY_BYTES] for a, b in bounds
                ],
            }
        )

    for batch in slice_batches(batches, "data"):
        yield pa.concat_batches(
            list(map(extract_runs, slice_batches([batch], "data", PIECE_SUFFIXES)))
        )


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    """Return one location per distinct run that may contain a repeat, with its anchor's suffix count."""
    distinct_df = runs.groupBy("run", "anchor", "size", "periodic").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*PIECE_KEY, "start")).alias("place"),
    )
    is_candidate = (F.sum("copies") > 1) | bool_or("periodic")
    anchors_df = distinct_df.groupBy("anchor").agg(
        F.sum("size").alias("crowd"), is_candidate.alias("tied")
    )
    return lookup_join(distinct_df, anchors_df.filter("tied"), ["anchor"]).select(
        "place.*", "size", "run", "copies", "anchor", "crowd"
    )


def _with_run_bytes(
    candidates_df: DataFrame, pieces: DataFrame, depth: int
) -> DataFrame:
    """Add each candidate run's bytes as `data`, extracted from its representative location."""

    def attach_bytes_to_runs(data: Column) -> Column:
        def attach_bytes(run: Column) -> Column:
            run_bytes = substring(data, run["start"] + 1, run["size"] + depth - 1)
            return run.withField("data", run_bytes)

        return transform("wanted", attach_bytes)

    run_struct = struct("start", "size", "run", "copies", "anchor", "crowd")
    piece_runs_df = candidates_df.groupBy(PIECE_KEY).agg(
        collect_list(run_struct).alias("wanted")
    )
    joined_df = (
        pieces.select(*PIECE_KEY, "data")
        .dropDuplicates(PIECE_KEY)
        .join(piece_runs_df, PIECE_KEY)
    )
    return joined_df.select(inline(bind(col("data"), attach_bytes_to_runs)))


def _sort_bucket(runs: pa.Table, depth: int) -> pa.Table:
    """Return each run's `REPEATED` ranges, plus unresolved ranges as pieces for the next pass."""
    data, lengths = _concat_bytes(runs["data"])
    run_sizes = lengths - depth + 1
    run_starts = start_offsets(lengths)
    starts = concat_ranges(run_starts, run_sizes)
    run_ids = np.repeat(np.arange(len(run_sizes)), run_sizes)
    order, is_group_start = sort_suffixes(data, starts, depth)
    group_ids = np.cumsum(is_group_start) - 1
    occurrences = np.bincount(group_ids, runs["copies"].to_numpy()[run_ids[order]])[
        group_ids
    ]
    is_representative = is_group_start & runs["divided"].to_numpy()[run_ids[order]]
    statuses = np.empty(len(starts), np.int64)
    statuses[order] = np.select(
        [is_representative, occurrences > 1],
        [np.minimum(occurrences, 2), REPEATED],
        UNIQUE,
    )

    range_starts = np.flatnonzero(
        np.diff(statuses, prepend=-1) | np.diff(run_ids, prepend=-1)
    )
    range_sizes = np.diff(range_starts, append=len(starts))
    should_emit = statuses[range_starts] != UNIQUE
    range_starts = range_starts[should_emit]
    range_sizes = range_sizes[should_emit]
    ranges = zip(
        statuses[range_starts],
        starts[range_starts],
        starts[range_starts] + range_sizes + depth - 1,
    )
    unresolved_bytes = (
        data[start:end] if status < REPEATED else None for status, start, end in ranges
    )
    return pa.table(
        {
            "key": runs["run"].take(run_ids[range_starts]),
            "offset": (starts[range_starts] - run_starts[run_ids[range_starts]]).astype(
                np.int32
            ),
            "size": range_sizes.astype(np.int32),
            "copies": statuses[range_starts],
            "data": pa.array(unresolved_bytes, pa.binary()),
        }
    )


def _merge_repeat_spans(depth: int) -> Column:
    """Merge `repeats` into maximal byte spans. Assumes that sorting by start also sorts by end."""

    def merge_spans(spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left["end"] < right["start"], lit(True))

        first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
        last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
        return arrays_zip(first_spans["start"], last_spans["end"]).cast(SPANS_TYPE)

    def to_byte_span(suffix_range: Column) -> Column:
        end = suffix_range["offset"] + suffix_range["size"] + depth - 1
        return struct(suffix_range["offset"].alias("start"), end.alias("end"))

    return bind(transform(sort_array("repeats"), to_byte_span), merge_spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def drop_spans(data: bytes, text_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in text_spans for bound in span.values()),
            len(data),
        ]
        return b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    remaining = [
        text_spans and drop_spans(data.as_py(), text_spans)
        for data, text_spans in zip(texts, spans.to_pylist())
    ]
    decoded = pa.array(
        (data and data.decode(errors="ignore") for data in remaining), pa.string()
    )
    return pa.StructArray.from_arrays(
        [pa.array(remaining, pa.binary()), decoded], ["kept", "text"]
    )


def _concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    chunks = values.to_pylist()
    return b"".join(chunks), np.fromiter(map(len, chunks), np.int64, len(chunks))

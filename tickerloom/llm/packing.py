"""Sequence packing for tokenized documents, splitting only those longer than a sequence.

Pieces are hash-partitioned into groups of similar size and length distribution, and each group is
packed by bin completion. Pieces from underfilled sequences are repacked in a second pass.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickerloom.llm.bin_completion import BinCompletion
from tickerloom.llm.frames import select_id_and_text
from tickerloom.llm.tokens import Encoder
from tickerloom.llm.words import (
    WIDE_SLICE_BYTES,
    concat_ranges,
    slice_batches,
    start_offsets,
)
from tickerloom.runtime import materialize

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_BYTES = 4

PIECES_PER_GROUP = 4096
STEPS_PER_PIECE = 2
# Sequences with more than this fraction of their capacity unused are repacked.
UNDERFILL_RATIO = 0.002


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result every `capacity` tokens.

    Returns one row per piece: `doc_id`, the zero-based `piece` index, its `start` in the document,
    its `length`, and its token `ids` as little-endian uint32. A null or empty text yields only
    `end_id`. Each input row is a separate document, even with a null or duplicate ID.
    `tokenizer_file` only needs to exist on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    tokenize = partial(
        _tokenize_batches, definition=definition_bc, capacity=capacity, end_id=end_id
    )
    return select_id_and_text(docs).mapInArrow(tokenize, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` within it.

    No group uses more sequences than best-fit decreasing would. Existing columns with these two
    names are overwritten; all others pass through. Duplicate rows are preserved. A length that is
    null or outside 1 to `capacity` raises an error. Empty input produces empty output.
    """
    length = col("length")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error(lit(f"a piece's length must be from 1 to {capacity}"))
    )
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = input_df.select(
        struct("*").alias("row"),
        validated_length.cast("long").alias("length"),
        monotonically_increasing_id().alias("number"),
    )
    first_pass = materialize(
        _pack_groups(materialize(indexed_df, "pieces"), capacity, group_size, 0),
        "packed",
    )
    is_underfilled = col("free") > UNDERFILL_RATIO * capacity
    second_pass = _pack_groups(
        first_pass.filter(is_underfilled).select(indexed_df.columns),
        capacity,
        group_size,
        1,
    )
    return (
        first_pass.filter(~is_underfilled)
        .union(second_pass)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, collecting the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches, limit=WIDE_SLICE_BYTES):
        encoder = encoder or Encoder(definition.value)
        encoded = encoder.encode(batch["text"])
        doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(doc_lengths), end_id
        ).astype("<u4")

        piece_counts = doc_lengths // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(doc_lengths[doc_idx] + 1 - piece_idx * capacity, capacity)
        byte_offsets = (np.append(0, np.cumsum(lengths)) * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
            }
        )


def _pack_groups(
    df: DataFrame, capacity: int, group_size: int, pass_idx: int
) -> DataFrame:
    n_groups = max(ceil(df.count() / group_size), 1)
    group_id = (
        pmod(xxhash64("number", lit(pass_idx)), lit(n_groups)) * 2 + pass_idx
    ).alias("lot")
    placement_schema = StructType.fromDDL(
        "sequence_id bigint, offset bigint, free bigint"
    )

    def pack(pieces: pa.Table) -> pa.Table:
        return _pack_group(
            pieces.drop_columns("lot"), pieces["lot"][0].as_py(), capacity
        )

    schema = StructType([*df.schema, *placement_schema]).toNullable()
    return df.select("*", group_id).groupBy("lot").applyInArrow(pack, schema)


def _pack_group(pieces: pa.Table, group_id: int, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "ascending"), ("number", "ascending")])
    max_steps = STEPS_PER_PIECE * max(len(pieces), PIECES_PER_GROUP // 4)
    bins = BinCompletion(pieces["length"].to_pylist(), capacity, max_steps).solve()

    sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_ids = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    bin_loads = np.array([sum(items) for items in bins])
    placement = {
        "sequence_id": group_id << 32 | bin_ids,
        "offset": start_offsets(sizes) - start_offsets(bin_loads)[bin_ids],
        "free": capacity - bin_loads[bin_ids],
    }
    size_order = np.argsort(sizes, kind="stable")
    for name, values in placement.items():
        pieces = pieces.append_column(name, pa.array(values[size_order]))
    return pieces

"""Store texts as independent Zstandard frames, with a seek table by line or character.

Each frame decompresses independently, so slicing and reordering a text only requires decompressing
the frames at the split points. Any concatenation of frames is a valid Zstandard file.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tickerloom.llm.frames import select_id_and_text
from tickerloom.llm.words import slice_batches

LINE, CHARACTER = "line", "character"
FRAME_BYTES = 1 << 14
MAX_CHAR_BYTES = 4
COMPRESSION_LEVEL = 1
FRAMED_DOC_SCHEMA = (
    "doc_id bigint, reserved array<string>, "
    "frames array<binary>, units array<bigint>, chars array<bigint>"
)


def compress_to_frames(
    docs: DataFrame,
    unit: str = LINE,
    frame_bytes: int = FRAME_BYTES,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Compress each text into `frames`, returned with its `doc_id` and the indexing `unit`.

    `units` and `chars` are cumulative counts of complete units and code points at the end of each
    frame. A line ends after a line feed or at the end of the text and may span multiple frames;
    code points are never split. The `reserved` column lists the given strings that are absent from
    the text and thus safe to use as sentinels. Null and empty texts have no frames.
    """
    if unit not in (LINE, CHARACTER) or frame_bytes < MAX_CHAR_BYTES:
        raise ValueError(
            f"count in {LINE}s or {CHARACTER}s, in frames that hold any character"
        )
    sentinels = lit(list(reserved)).cast("array<string>")
    unused_sentinels = F.filter(
        sentinels, lambda sentinel: ~col("text").contains(sentinel)
    )
    texts = select_id_and_text(docs).withColumn("reserved", unused_sentinels)
    compressed_df = texts.mapInArrow(
        partial(_compress_batches, unit=unit, frame_bytes=frame_bytes),
        FRAMED_DOC_SCHEMA,
    )
    return compressed_df.withColumn("unit", lit(unit))


def decompress_frames(frames: Column) -> Column:
    """Decompress an array of frames into a single string."""
    return _stream_frames(frames, b"".join)


def frames_sha256(frames: Column) -> Column:
    """Return the SHA-256 hex digest of the text, decompressing one frame at a time."""

    def hash_chunks(chunks: Iterator[bytes]) -> str:
        hasher = hashlib.sha256()
        for chunk in chunks:
            hasher.update(chunk)
        return hasher.hexdigest()

    return _stream_frames(frames, hash_chunks)


def make_compressor() -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress


def find_unit_ends(chunk: bytes, unit: str) -> np.ndarray:
    """Return the exclusive end offset of each unit in a frame, skipping an unterminated last line."""
    byte_values = np.frombuffer(chunk, np.uint8)
    is_unit_end = (
        byte_values == ord("\n")
        if unit == LINE
        else np.append(~_is_continuation_byte(byte_values[1:]), True)
    )
    return np.flatnonzero(is_unit_end) + 1


def _compress_batches(
    batches: Iterator[pa.RecordBatch], unit: str, frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    compress = make_compressor()
    counts_type = pa.list_(pa.int64())
    for batch in slice_batches(batches):
        frames, unit_counts, char_counts = [], [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            chunks = list(_split_into_frames(text, frame_bytes))
            frames.append(list(map(compress, chunks)))
            char_counts.append(
                list(accumulate(len(chunk.decode()) for chunk in chunks))
            )
            unit_counts.append(
                _cumulative_line_counts(chunks) if unit == LINE else char_counts[-1]
            )
        new_columns = [
            pa.array(frames, pa.list_(pa.binary())),
            pa.array(unit_counts, counts_type),
        ]
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["reserved"],
                *new_columns,
                pa.array(char_counts, counts_type),
            ],
            ["doc_id", "reserved", "frames", "units", "chars"],
        )


def _split_into_frames(text: bytes, frame_bytes: int) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = start + frame_bytes
        while end < len(text) and _is_continuation_byte(text[end]):
            end -= 1
        yield text[start:end]
        start = end


def _cumulative_line_counts(chunks: list[bytes]) -> list[int]:
    counts = list(accumulate(chunk.count(b"\n") for chunk in chunks))
    if chunks and not chunks[-1].endswith(b"\n"):
        counts[-1] += 1
    return counts


def _is_continuation_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    """Return whether a UTF-8 byte continues a code point rather than starting one."""
    return byte & 0xC0 == 0x80


def _stream_frames(
    frames: Column, consume: Callable[[Iterator[bytes]], str | bytes]
) -> Column:
    def process_batch(frame_lists: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        return pa.array(
            (consume(map(decompress, row.as_py() or ())) for row in frame_lists),
            pa.string(),
        )

    return arrow_udf(process_batch, "string")(frames)

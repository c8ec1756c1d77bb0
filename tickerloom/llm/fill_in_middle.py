"""Fill-in-the-middle (FIM) transformation for left-to-right models (Bavarian et al., 2022).

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end. The
transformation works on `seekable` frames: only the one or two frames containing a split point are
decompressed, and the rest are just reordered. A corpus compressed once can therefore cheaply
produce a new epoch for each seed.
"""

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    least,
    lit,
    sha2,
    size,
    struct,
    substring,
    when,
)

from tickerloom.llm.seekable import make_compressor, find_unit_ends

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Segments of the first and second split frames, and each split's code point offset in its frame.
SEGMENTS_SCHEMA = (
    "a binary, b binary, c binary, d binary, first_chars bigint, second_chars bigint"
)


class SentinelTokens(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def as_frames(self) -> list[Column]:
        return [lit(make_compressor()(token.encode())) for token in self]


DEFAULT_SENTINELS = SentinelTokens()


class FimConfig(NamedTuple):
    """FIM settings: transform `percent` of the texts, `spm_percent` of those suffix-first (SPM)."""

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    markers: SentinelTokens = DEFAULT_SENTINELS


def fill_in_middle(
    compressed_docs: DataFrame, config: FimConfig = FimConfig()
) -> DataFrame:
    """Apply FIM to the output of `compress_to_frames`, which must have reserved the sentinels.

    Returns, per row, `doc_id`, the unit count `n`, the `form`, `prefix_chars` and `middle_chars` in
    code points, and the output `frames`. Form psm is prefix, suffix, middle, each preceded by its
    sentinel; spm is suffix, prefix, middle. Any of the three may be empty.

    Split points and form are derived from the SHA-256 of `<seed>:<doc_id>`, so retries and
    duplicate rows produce the same output; a null id is treated as an empty string. A text that is
    null or empty, contains a sentinel or isn't sampled passes through unchanged, with form plain
    and both lengths null. Texts are never truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    if len(set(config.markers) - {""}) < len(config.markers):
        raise ValueError("the markers must differ and must not be empty")
    with_splits = _locate_split_points(_sample_split_points(compressed_docs, config))
    frames, form, first, second = map(col, ("frames", "form", "first", "second"))
    is_fim = form != PLAIN
    is_same_frame = first["frame"] == second["frame"]
    segments = arrow_udf(_split_frames, SEGMENTS_SCHEMA)(
        when(is_fim, get(frames, first["frame"])),
        when(is_fim & ~is_same_frame, get(frames, second["frame"])),
        *(first["units"], second["units"], "unit"),
    )

    def get_segment(name: str) -> Column:
        return array_compact(array(segments[name]))

    prefix_token, suffix_token, middle_token = map(array, config.markers.as_frames())
    inner_frames = _between(frames, first["frame"] + 1, second["frame"])
    prefix = concat(
        prefix_token, _between(frames, lit(0), first["frame"]), get_segment("a")
    )
    middle = concat(middle_token, get_segment("b"), inner_frames, get_segment("c"))
    suffix = concat(
        suffix_token,
        get_segment("d"),
        _between(frames, second["frame"] + 1, size(frames)),
    )
    context = when(form == PSM, concat(prefix, suffix)).otherwise(
        concat(suffix, prefix)
    )
    prefix_chars = first["chars"] + segments["first_chars"]
    return with_splits.select(
        *("doc_id", "n", "form"),
        prefix_chars.alias("prefix_chars"),
        (second["chars"] + segments["second_chars"] - prefix_chars).alias(
            "middle_chars"
        ),
        when(is_fim, concat(context, middle)).otherwise(frames).alias("frames"),
    )


def restore_original(
    frames: Column, form: Column, sentinels: SentinelTokens = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text's frames using only the FIM output's `frames` and `form`."""
    prefix_pos, suffix_pos, middle_pos = (
        array_position(frames, token).cast("int") for token in sentinels.as_frames()
    )
    prefix = _between(
        frames, prefix_pos, when(form == PSM, suffix_pos).otherwise(middle_pos) - 1
    )
    suffix = _between(
        frames, suffix_pos, when(form == PSM, middle_pos).otherwise(prefix_pos) - 1
    )
    middle = _between(frames, middle_pos, size(frames))
    return when(form == PLAIN, frames).otherwise(concat(prefix, middle, suffix))


def _sample_split_points(compressed_docs: DataFrame, config: FimConfig) -> DataFrame:
    """Add the unit count `n`, the `form`, and split points `first` and `second` as unit offsets."""
    hash_input = concat_ws("", lit(f"{config.seed}:"), col("doc_id").cast("string"))
    h1, h2, h3, h4 = (
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )
    sentinel_free = reduce(
        Column.__and__, (array_contains("reserved", m) for m in config.markers)
    )
    n = col("n")
    form = when((n == 0) | ~sentinel_free | (h3 % 100 >= config.percent), PLAIN)
    hashed = compressed_docs.select(
        *("doc_id", "reserved", "frames", "units", "chars", "unit"),
        coalesce(array_max("units"), lit(0)).alias("n"),
        sha2(hash_input, 256).alias("digest"),
    )
    return hashed.withColumns(
        {
            "form": form.when(h4 % 100 < config.spm_percent, SPM).otherwise(PSM),
            "first": least(h1 % (n + 1), h2 % (n + 1)),
            "second": greatest(h1 % (n + 1), h2 % (n + 1)),
        }
    )


def _locate_split_points(df: DataFrame) -> DataFrame:
    """Resolve each split to its `frame`, in-frame offset `units` and preceding frames' `chars`."""

    def locate(split_point: Column) -> Column:
        frame = size(F.filter("units", lambda frame_end: frame_end < split_point))
        units, chars = (
            coalesce(get(name, frame - 1), lit(0)) for name in ("units", "chars")
        )
        return struct(
            frame.alias("frame"),
            (split_point - units).alias("units"),
            chars.alias("chars"),
        )

    return df.withColumns({name: locate(col(name)) for name in ("first", "second")})


def _between(frames: Column, start: Column, end: Column) -> Column:
    """Slice `frames` from `start` (inclusive) to `end` (exclusive), using zero-based indices."""
    return F.slice(frames, start + 1, greatest(end - start, lit(0)))


def _split_frames(*columns: pa.Array) -> pa.Array:
    """Split frames into `SEGMENTS_SCHEMA` structs, with null for empty segments.

    If the second frame is null, both split points are in the first.
    """
    compress = make_compressor()
    decompress = zstandard.ZstdDecompressor().decompress

    def to_byte_offset(content: bytes, n_units: int, unit: str) -> int:
        ends = find_unit_ends(content, unit)
        return n_units and (
            int(ends[n_units - 1]) if n_units <= len(ends) else len(content)
        )

    def split(
        first: bytes, second: bytes | None, n_first: int, n_second: int, unit: str
    ) -> tuple:
        left = decompress(first)
        right = decompress(second) if second else left
        start = to_byte_offset(left, n_first, unit)
        end = to_byte_offset(right, n_second, unit)
        middle = (left[start:], right[:end]) if second else (left[start:end], b"")
        segments = (
            compress(raw) if raw else None
            for raw in (left[:start], *middle, right[end:])
        )
        return *segments, len(left[:start].decode()), len(right[:end].decode())

    rows = zip(*(column.to_pylist() for column in columns))
    fields = [(name, pa.binary()) for name in "abcd"]
    fields += [(name, pa.int64()) for name in ("first_chars", "second_chars")]
    return pa.array([row[0] and split(*row) for row in rows], pa.struct(fields))

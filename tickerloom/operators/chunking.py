"""Split sections into overlapping chunks at paragraph, line or word boundaries."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from tickerloom.functions.batches import limit_arrow_batch_size, map_texts
from tickerloom.functions.text import WHITE_SPACE, chunk_id, replace_nbsp

CHUNK_SIZE = 350
CHUNK_OVERLAP = 75
# Separators in priority order: paragraph, line, word.
SEPARATORS = ("\n\n", "\n", " ")


def chunk_sections(
    sections: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split each `mda_text` into one row per chunk. Expects one section per ticker and year.

    Each chunk has at most `size` characters and shares at most `overlap` with the previous chunk.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"overlap must be at least 0 and less than size, got {overlap} and {size}"
        )

    @arrow_udf("array<string>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = partial(split_text, size=size, overlap=overlap)
        return map_texts(splitter, batches, pa.list_(pa.string()))

    chunks = posexplode(split(replace_nbsp("mda_text"))).alias(
        "chunk_index", "chunk_text"
    )
    return (
        limit_arrow_batch_size(sections)
        .select("ticker", "filing_year", chunks)
        .select(chunk_id("ticker", "filing_year", "chunk_index").alias("chunk_id"), "*")
    )


def split_text(
    text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> list[str]:
    """Split `text` into chunks, stripping surrounding whitespace and dropping blank chunks."""
    stripped = (
        window.strip(WHITE_SPACE)
        for window in _split_text(text, SEPARATORS, size, overlap)
    )
    return [chunk for chunk in stripped if chunk]


def _split_text(
    text: str, separators: Sequence[str], size: int, overlap: int
) -> Iterator[str]:
    """Yield sliding windows aligned to the highest-priority separator found in `text`."""
    matched = [separator for separator in separators if separator in text]
    if matched:
        offsets = sorted(
            {0, len(text), *(match.start() for match in re.finditer(matched[0], text))}
        )
    else:
        offsets = range(len(text) + 1)

    def is_oversized(index: int) -> bool:
        return bool(matched) and offsets[index + 1] - offsets[index] >= size

    start, last = 0, len(offsets) - 1
    while start < last:
        if is_oversized(start):
            yield from _split_text(
                text[offsets[start] : offsets[start + 1]], matched[1:], size, overlap
            )
            start += 1
            continue
        stop = bisect_right(offsets, offsets[start] + size) - 1
        yield text[offsets[start] : offsets[stop]]
        if stop == last or is_oversized(stop):
            start = stop
        else:
            start = bisect_left(
                offsets, max(offsets[stop] - overlap, offsets[stop + 1] - size)
            )

"""Split Arrow batches of text into words without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time, to bound memory use. Documents are never split.
SLICE_BYTES = 2 << 20
# Larger slices for operations that benefit from processing each distinct word fewer times.
WIDE_SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index `distinct`; `lengths` are word counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace (space and 0x09 to 0x0D). Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, then apply `split_words`."""
    return split_words(pc.ascii_lower(texts))


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of roughly `limit` bytes; an oversized value ends its slice."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    yield from (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))
    # Spark keeps idle workers alive, and Arrow's pool would otherwise retain their freed memory.
    pa.default_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch[column], limit)
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Word shingling, b-bit MinHash signatures (Li and König, 2010) and exact Jaccard checks."""

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa

from tickerloom.llm.words import (
    TokenizedTexts,
    split_lowercase_words,
    concat_ranges,
    splitmix64,
    start_offsets,
)

N_HASHES = 256
BITS_PER_HASH = 2
# Probability that two different MinHash values collide in their low bits.
COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
# Probability that two sets exactly at the threshold share no LSH band. It drops quickly above it.
FALSE_NEGATIVE_RATE = 3e-6
# Estimates up to this many standard deviations below the threshold still get an exact check.
MARGIN_STDDEVS = 5.5
SHINGLE_BATCH_SIZE = 512
# Shingles in at least this many of the compared texts are stored in bitsets, not sparse lists.
FREQUENT_SHINGLE_CUTOFF = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle sets must have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 10 to 100"
            )

    def bands(self) -> tuple[int, int]:
        """Return the LSH band count and the largest band size that meet `FALSE_NEGATIVE_RATE`."""
        similarity = min(self.percent / 100, 0.999)
        shapes = (
            (ceil(log(FALSE_NEGATIVE_RATE) / log(1 - similarity**n)), n)
            for n in range(12, 0, -1)
        )
        return next(shape for shape in shapes if shape[0] * shape[1] <= N_HASHES)

    def least_estimate(self) -> float:
        match_rate = (
            COLLISION_PROBABILITY + (1 - COLLISION_PROBABILITY) * self.percent / 100
        )
        stddev = sqrt(match_rate * (1 - match_rate) / N_HASHES) / (
            1 - COLLISION_PROBABILITY
        )
        return self.percent / 100 - MARGIN_STDDEVS * stddev


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes in text order and the shingle count per text."""
    words = split_lowercase_words(texts)
    columns, counts = _shingle_words(words, width)
    word_hashes = np.append(words.hashes(), np.uint64(0))
    shingles = np.zeros(counts.sum(), np.uint64)
    for position, column in enumerate(columns, 1):
        shingles += splitmix64(word_hashes + np.uint64(position))[column]
    return splitmix64(shingles), counts


def compute_sketches(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle count, packed signature and LSH band keys for each text."""
    shingles, counts = hash_shingles(texts, config.shingle_words)
    multipliers = splitmix64(np.arange(1, N_HASHES + 1)) | np.uint64(1)
    permutations = multipliers.astype(np.uint32)
    distinct_counts = np.zeros(len(texts), np.int64)
    min_hashes = np.full((len(texts), N_HASHES), np.iinfo(np.uint32).max, np.uint32)
    for row, row_shingles in enumerate(np.split(shingles, np.cumsum(counts)[:-1])):
        row_shingles.sort()
        distinct_counts[row] = len(row_shingles) - np.count_nonzero(
            row_shingles[1:] == row_shingles[:-1]
        )
        for start in range(0, len(row_shingles), SHINGLE_BATCH_SIZE):
            batch = row_shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(
                np.uint32
            )
            np.minimum(
                min_hashes[row], (batch * permutations).min(axis=0), out=min_hashes[row]
            )

    # Rehash before truncating, since a product's low bits depend only on its factors' low bits.
    rehashed = splitmix64(min_hashes * multipliers)
    bit_planes = [
        np.packbits((rehashed >> bit & 1).astype(bool), axis=1)
        for bit in range(BITS_PER_HASH)
    ]
    n_bands, band_size = config.bands()
    band_keys = (
        rehashed[:, : n_bands * band_size].reshape(-1, n_bands, band_size).sum(axis=2)
    )
    return distinct_counts, np.hstack(bit_planes), band_keys.view(np.int64)


class Signatures:
    """Packed MinHash signatures, each with one plane of `N_HASHES` bits per retained hash bit."""

    def __init__(self, packed: list[bytes]):
        bit_planes = np.frombuffer(b"".join(packed), np.uint64).reshape(
            len(packed), BITS_PER_HASH, -1
        )
        self._planes = bit_planes.transpose(1, 2, 0).copy()

    def estimates(self, row: int) -> np.ndarray:
        """Estimate the Jaccard similarity of `row` to every text, correcting for collisions."""
        mismatches = np.bitwise_or.reduce(self._planes ^ self._planes[:, :, row, None])
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=0) / N_HASHES
        return (match_rate - COLLISION_PROBABILITY) / (1 - COLLISION_PROBABILITY)


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are dictionary-encoded rather than hashed.

    Frequent shingles are stored as bitsets, so large near-duplicate clusters are cheap to compare.
    """

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        words = split_lowercase_words(texts)
        columns, counts = _shingle_words(words, config.shingle_words)
        shingle_ids = columns[0].astype(np.int64)
        for column in columns[1:]:
            encoded = pa.array(shingle_ids << 32 | column).dictionary_encode()
            shingle_ids = encoded.indices.to_numpy().astype(np.int64)
        entries = np.sort(np.repeat(np.arange(len(texts)), counts) << 32 | shingle_ids)
        entries = entries[np.diff(entries, prepend=-1) != 0]
        row_ids = entries >> 32
        shingles = entries & 0xFFFFFFFF
        self._percent = config.percent
        self._sizes = np.bincount(row_ids, minlength=len(texts))

        doc_freq = np.bincount(shingles)
        is_frequent = (doc_freq >= FREQUENT_SHINGLE_CUTOFF)[shingles]
        bit_positions = (np.cumsum(doc_freq >= FREQUENT_SHINGLE_CUTOFF) - 1)[
            shingles[is_frequent]
        ]
        self._bits = np.zeros(
            (len(texts), bit_positions.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            self._bits,
            (row_ids[is_frequent], bit_positions // 64),
            1 << (bit_positions % 64).astype(np.uint64),
        )

        is_sparse = ~is_frequent & (doc_freq > 1)[shingles]
        self._listed = shingles[is_sparse]
        self._n_listed = np.bincount(row_ids[is_sparse], minlength=len(texts))
        self._starts = start_offsets(self._n_listed)
        self._marks = np.full(len(doc_freq), -1, np.int32)

    def alike(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidates` whose similarity to `row` meets the threshold.

        All compared shingle sets must be non-empty.
        """
        row_size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        sparse_counts = self._n_listed[candidates]
        self._marks[self._listed[self._starts[row] :][: self._n_listed[row]]] = row
        is_shared = (
            self._marks[
                self._listed[concat_ranges(self._starts[candidates], sparse_counts)]
            ]
            == row
        )
        n_shared = np.bitwise_count(self._bits[candidates] & self._bits[row]).sum(
            axis=1, dtype=np.int64
        )
        n_shared += np.bincount(
            np.arange(len(candidates)).repeat(sparse_counts)[is_shared],
            None,
            len(candidates),
        )
        return 100 * n_shared >= self._percent * (row_size + candidate_sizes - n_shared)


def _shingle_words(
    words: TokenizedTexts, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the shingle count per text.

    Non-empty texts shorter than `width` are padded with a sentinel code to form a single shingle.
    """
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    codes = np.insert(
        words.codes,
        np.repeat(np.cumsum(words.lengths), pad_lengths),
        len(words.distinct),
    )
    lengths = words.lengths + pad_lengths
    counts = np.maximum(lengths - width + 1, 0)
    shingle_starts = concat_ranges(start_offsets(lengths), counts)
    return [codes[position:][shingle_starts] for position in range(width)], counts

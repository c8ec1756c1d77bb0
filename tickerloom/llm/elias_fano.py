"""Elias-Fano encoding of non-decreasing integers, with vectorized queries on the encoded data.

Each value's low bits are stored verbatim. Its high bits plus its index give the position of a set
bit in a bit vector, so n values below u take about n * (2 + log2(u / n)) bits (Vigna, 2013).
"""

import numpy as np

HEADER_WORDS = 3
# Low bits up to this width fit in a single eight-byte read at any bit offset.
MAX_WIDTH = 57
# Use a single full scan when a query requests at least this fraction of the sequence.
SCAN_FRACTION = 1 / 6
EVERY_BYTE = np.uint64(0x0101010101010101)
BYTE_TOPS = np.uint64(0x8080808080808080)
# Entry 8 * b + r is the position of the r-th set bit in byte b.
SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a sorted sequence of values in [0, 2**63 - 1] as 64-bit words."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), MAX_WIDTH)
    n_buckets = (max_value >> width) + 1

    bit_offsets = np.arange(count) * width
    shift = (bit_offsets & 63).view(np.uint64)
    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    low_words = np.zeros(_low_word_count(count, width), np.uint64)
    np.add.at(low_words, bit_offsets >> 6, low_bits << shift)
    np.add.at(low_words, (bit_offsets >> 6) + 1, low_bits >> 1 >> (63 - shift))

    high_bits = np.zeros(((count + n_buckets + 2) // 64 + 1) * 64, bool)
    high_bits[(values >> width) + np.arange(1, count + 1)] = True
    header = np.array([count, width, n_buckets], np.uint64)
    return np.concatenate(
        [header, low_words, np.packbits(high_bits, bitorder="little").view(np.uint64)]
    )


class EliasFanoSequence:
    """A zero-copy view of encoded words. The only extra storage is rank counts per 64 high bits."""

    def __init__(self, words: np.ndarray):
        self._count, self._width, self._n_buckets = words[:HEADER_WORDS].tolist()
        n_low_words = _low_word_count(self._count, self._width)
        low_words, self._high = np.split(words[HEADER_WORDS:], [n_low_words])
        self._from_byte = np.ndarray(
            low_words.nbytes - 7, "<i8", low_words, strides=(1,)
        )
        self._ones = np.append(
            0, np.cumsum(np.bitwise_count(self._high), dtype=np.int64)
        )
        self._zeros = 64 * np.arange(len(self._ones)) - self._ones

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        if self._is_dense(positions):
            return self._scan().take(positions)
        buckets = self._select(positions, one=True) - positions - 1
        return buckets << self._width | self._low_bits(positions)

    def successor(
        self, targets: np.ndarray, above: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match.

        If `above` is given, each target is an offset from the value at that position.
        """
        if self._is_dense(targets):
            values = self._scan()
            targets = targets if above is None else targets + values.take(above)
            first = np.searchsorted(values, targets)
            return first, values.take(first, mode="clip") == targets
        targets = targets if above is None else targets + self[above]
        buckets = np.minimum(targets >> self._width, self._n_buckets)
        is_run_start = np.diff(buckets, prepend=-1) != 0
        run_buckets = buckets[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        first, end = (
            (self._select(b, one=False) - b)[run_ids]
            for b in (run_buckets, run_buckets + 1)
        )

        target_low_bits = targets & ((1 << self._width) - 1)
        pending = np.flatnonzero(first < end)
        left, search_keys = first[pending], target_low_bits[pending]
        size = end[pending] - left
        while len(pending):
            half = size >> 1
            is_below = self._low_bits(left + half) < search_keys
            left += is_below * (size - half)
            first[pending] = left
            active = np.flatnonzero(half > 0)
            pending, left, size, search_keys = (
                a[active] for a in (pending, left, half, search_keys)
            )
        return first, (first < end) & (self._low_bits(first) == target_low_bits)

    def _is_dense(self, queries: np.ndarray) -> bool:
        return 0 < SCAN_FRACTION * self._count <= len(queries)

    def _scan(self) -> np.ndarray:
        """Decode all values in order. Every eighth value's low bits share an in-byte offset."""
        bits = np.unpackbits(self._high.view(np.uint8), bitorder="little")
        values = np.flatnonzero(bits.view(bool))
        values -= np.arange(1, self._count + 1)
        if width := self._width:
            values <<= width
            for lane in range(8):
                lane_values, (byte, bit) = values[lane::8], divmod(lane * width, 8)
                lane_values |= self._from_byte[byte::width][
                    : len(lane_values)
                ] >> bit & ((1 << width) - 1)
        return values

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._from_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, one: bool) -> np.ndarray:
        """Return the positions of the set bits (unset if `one` is false) with the given ranks."""
        prefix_counts = self._ones if one else self._zeros
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = self._high[word_index] if one else ~self._high[word_index]
        rank = (ranks - prefix_counts[word_index]).view(np.uint64)
        byte_prefix_counts = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * EVERY_BYTE
        )
        skip_mask = ((rank * EVERY_BYTE | BYTE_TOPS) - byte_prefix_counts) & BYTE_TOPS
        shift = np.bitwise_count(skip_mask).astype(np.uint64) << 3
        lookup_index = (word >> shift & 255) << 3 | rank - (
            byte_prefix_counts << 8 >> shift & 255
        )
        return (
            (word_index << 6)
            + shift.view(np.int64)
            + SELECT_IN_BYTE[lookup_index.view(np.int64)]
        )


def _low_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2

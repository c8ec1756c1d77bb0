"""Task-local steps of the suffix radix sort: compute leading digits and sort a bucket.

Only the first `depth` bytes of a suffix (its window) are compared. Shorter suffixes are ignored.
"""

from typing import NamedTuple

import numpy as np

from tickerloom.llm.sorting import sort_rows
from tickerloom.llm.words import concat_ranges

DIGIT_BYTES = 8
# Any odd multiplier with well-mixed bits works; this is 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes within a text that share the same `anchor`.

    A run can contain duplicate windows only if it is `periodic`.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def split_into_runs(
    data: np.ndarray, lengths: np.ndarray, depth: int, n_seeds: int
) -> SuffixRuns:
    """Split the concatenated texts in `data` into runs of at most `depth` suffixes.

    Every text must be at least `depth` bytes long. A window has `n_seeds` overlapping seeds of
    equal length, and its anchor is their minimum hash (winnowing; Schleimer, Wilkerson and Aiken,
    2003). Equal windows thus share an anchor at any position, and adjacent windows usually do too.
    """
    hashes = _seed_hashes(data, depth - n_seeds + 1)
    anchors = _sliding_minimum(hashes, n_seeds)
    text_ends = np.cumsum(lengths)
    text_starts = text_ends - lengths
    last_window_starts = text_ends - depth

    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[text_starts] = is_boundary[last_window_starts + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    n_splits = (np.diff(boundaries) - 1) // depth
    is_boundary[
        np.repeat(boundaries[:-1], n_splits)
        + concat_ranges(np.ones_like(n_splits), n_splits) * depth
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]

    # If a run continues after its anchor seed leaves the window, another seed has the same hash.
    expired_seeds = np.flatnonzero(
        (hashes[: len(anchors)] == anchors) & ~is_boundary[1:]
    )
    periodic = np.zeros(len(starts), bool)
    periodic[np.searchsorted(starts, expired_seeds, "right") - 1] = True

    text_ids = np.searchsorted(text_starts, starts, "right") - 1
    runs = (
        text_ids,
        starts - text_starts[text_ids],
        np.diff(boundaries),
        anchors[starts],
        periodic,
    )
    return SuffixRuns(
        *(column[starts <= last_window_starts[text_ids]] for column in runs)
    )


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the windows at `starts` and a mask of where each equal group begins.

    Each pass reads the next digit of the suffixes that are still tied and reorders only the groups
    in which it varies. Suffixes in singleton groups are in their final position and are skipped.
    """
    digits = np.ndarray(
        len(data), "<u8", data + bytes(DIGIT_BYTES), strides=(1,)
    ).byteswap()
    order = np.arange(len(starts))
    is_group_start = np.arange(len(starts)) == 0
    ranks = order.copy()
    active_starts = starts.copy()
    is_boundary = is_group_start.copy()
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[offset:].take(active_starts)
        if (excess_bytes := offset + DIGIT_BYTES - depth) > 0:
            digit >>= 8 * excess_bytes
        if not len(
            changes := np.flatnonzero((digit[1:] != digit[:-1]) & ~is_boundary[1:])
        ):
            continue
        boundaries = np.flatnonzero(np.append(is_boundary, True))
        groups_to_split = np.unique(np.searchsorted(boundaries, changes, "right") - 1)
        sizes = boundaries[groups_to_split + 1] - boundaries[groups_to_split]
        members = concat_ranges(boundaries[groups_to_split], sizes)
        halves = digit[members].view("<u4").astype(np.int64)
        permutation, splits = sort_rows(
            [np.repeat(groups_to_split, sizes), halves[1::2], halves[::2]]
        )
        active_starts[members], order[ranks[members]] = (
            active_starts[members[permutation]],
            order[ranks[members[permutation]]],
        )
        is_boundary[members] = is_group_start[ranks[members]] = splits
        is_tied = ~(is_boundary & np.append(is_boundary[1:], True))
        ranks = ranks[is_tied]
        active_starts = active_starts[is_tied]
        is_boundary = is_boundary[is_tied]
    return order, is_group_start


def _seed_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every `width`-byte substring by repeatedly doubling the width."""
    hashes = data.astype(np.uint64) + 1
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(HASH_BASE, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + data[current_width:]
            current_width += 1
    return (hashes * np.uint64(HASH_BASE)).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

"""Sort rows of small integers several times faster than `argsort`.

NumPy uses SIMD instructions to sort plain values, so each row index is packed into the low bits of
its sort key.
"""

from collections.abc import Iterator, Sequence

import numpy as np


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort the rows in lexicographic order.

    Values must be in [0, 2**32 - 1], and there must be fewer than 2**31 rows.
    """
    return _radix_sort(columns)[0]


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the `argsort_rows` order and a mask of sorted rows that differ from the previous row."""
    order, leading_digit, lower_digits = _radix_sort(columns)
    is_group_start = np.arange(len(order)) == 0
    for digit in (leading_digit, *(digit[order] for digit in lower_digits)):
        is_group_start[1:] |= digit[1:] != digit[:-1]
    return order, is_group_start


def factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in sorted order, and each row's group code."""
    order, is_group_start = sort_rows(columns)
    codes = np.empty(len(order), np.int32)
    codes[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order[is_group_start], codes


def sum_counts_by_row(
    columns: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row, in sorted order, and the sum of its counts."""
    order, is_group_start = sort_rows(columns)
    starts = np.flatnonzero(is_group_start)
    return order[starts], np.add.reduceat(counts[order], starts)


def _radix_sort(
    columns: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sort order, the sorted leading digit, and the lower digits in input order."""
    index_bits = len(columns[0]).bit_length()
    row_indices = np.arange(len(columns[0]))
    digits = list(_pack_radix_digits(columns, 63 - index_bits))
    order = None
    for digit in digits:
        packed = (digit if order is None else digit[order]) << index_bits | row_indices
        packed.sort()
        permutation = packed & ((1 << index_bits) - 1)
        order = permutation if order is None else order[permutation]
    return order, packed >> index_bits, digits[:-1]


def _pack_radix_digits(
    columns: Sequence[np.ndarray], max_bits: int
) -> Iterator[np.ndarray]:
    """Pack the columns into radix digits of at most `max_bits` bits, least significant first."""
    digit = np.zeros(len(columns[0]), np.int64)
    used_bits = 0
    for column in reversed(columns):
        column_bits = int(column.max(initial=0)).bit_length()
        if used_bits + column_bits > max_bits:
            yield digit
            digit, used_bits = np.zeros_like(digit), 0
        digit |= np.left_shift(column, used_bits, dtype=np.int64)
        used_bits += column_bits
    yield digit

"""Test that bulk Elias-Fano lookups use a single scan and match the results of point lookups."""

import numpy as np
import pytest

from tests.support import fail
from tickerloom.llm import elias_fano


@pytest.mark.parametrize("limit", [5, 3000, 10**6, 2**40, 2**62])
def test_scan_matches_point_lookups(monkeypatch, limit):
    rng = np.random.default_rng(0)
    values = np.sort(rng.integers(limit, size=1003))
    sequence = elias_fano.EliasFanoSequence(elias_fano.encode(values))
    base_indices = rng.integers(len(values), size=2000)
    targets = rng.choice(values, 2000) + rng.integers(2, size=2000)
    targets[0] = values[-1] + 1

    def assert_lookups_match(batch: slice) -> None:
        assert np.array_equal(
            sequence[base_indices[batch]], values[base_indices[batch]]
        )
        positions, found = sequence.successor(
            (targets - values[base_indices])[batch], base_indices[batch]
        )
        assert np.array_equal(positions, np.searchsorted(values, targets[batch]))
        assert np.array_equal(found, np.isin(targets[batch], values))

    with monkeypatch.context() as patch:
        patch.setattr(sequence, "_scan", fail)
        assert_lookups_match(slice(100))
    monkeypatch.setattr(sequence, "_select", fail)
    assert_lookups_match(slice(None))

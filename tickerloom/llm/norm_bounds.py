"""Nearest-centroid assignment using norm-of-sum bounds (Newling and Fleuret, 2016).

Each subvector keeps an upper bound on the distance to its assigned centroid and a lower bound on
the distance to all others, each tagged with the iteration in which it was exact. All earlier
codebooks are retained, so a bound is loosened by the centroids' net displacement since then. This
never exceeds the sum of their per-iteration shifts, and is much smaller when centroids oscillate.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Per-subvector state carried between iterations.
BOUNDS_DTYPE = np.dtype(
    [
        ("entry", "u1"),
        ("upper", "<f4"),
        ("upper_at", "u1"),
        ("lower", "<f4"),
        ("lower_at", "u1"),
    ]
)
# Bounds are widened by more than their rounding error, so a tie always leads to an exact rescan.
MARGIN = 1e-6


class History(NamedTuple):
    """The latest codebooks and centroid displacements, indexed by iteration, subspace and centroid.

    `own_shift` is a centroid's net displacement, and `rival_shift` is the maximum over the others.
    """

    codebooks: np.ndarray
    own_shift: np.ndarray
    rival_shift: np.ndarray

    @classmethod
    def of(cls, snapshots: Sequence[np.ndarray]) -> "History":
        """Build from each iteration's integer codebooks, indexed by subspace and centroid."""
        shift = np.linalg.norm(np.stack(snapshots) - snapshots[-1], axis=-1) * (
            1 + MARGIN
        )
        sorted_shifts = np.sort(np.pad(shift, ((0, 0), (0, 0), (0, 1))), axis=-1)
        second_largest = sorted_shifts[..., -2:-1]
        largest = sorted_shifts[..., -1:]
        return cls(
            snapshots[-1], shift, np.where(shift == largest, second_largest, largest)
        )

    @property
    def round_no(self) -> int:
        return len(self.own_shift) - 1


def init_bounds(n_vectors: int, n_subspaces: int) -> np.ndarray:
    """Return trivial bounds that force a full scan for unassigned subvectors."""
    bounds = np.zeros((n_vectors, n_subspaces), BOUNDS_DTYPE)
    bounds["upper"] = np.inf
    return bounds


def update_assignments(
    subvectors: np.ndarray, bounds: np.ndarray, history: History
) -> np.ndarray:
    """Assign each subvector to its nearest centroid, updating `bounds` in place.

    `subvectors` is an integer array indexed by vector, subspace and component. Ties go to the
    lowest centroid index. Returns a mask of the subvectors that were rescanned.
    """
    subspace_ids = np.arange(subvectors.shape[1])
    assignments = bounds["entry"]
    lower_bounds = (
        bounds["lower"]
        - history.rival_shift[bounds["lower_at"], subspace_ids, assignments]
    )
    needs_rescan = (
        bounds["upper"]
        + history.own_shift[bounds["upper_at"], subspace_ids, assignments]
        >= lower_bounds
    )

    residuals = (
        subvectors[needs_rescan]
        - history.codebooks[needs_rescan.nonzero()[1], assignments[needs_rescan]]
    )
    bounds["upper"][needs_rescan] = np.sqrt(squared_norm(residuals)) * (1 + MARGIN)
    bounds["upper_at"][needs_rescan] = history.round_no
    needs_rescan &= bounds["upper"] >= lower_bounds

    for subspace, codebook in enumerate(history.codebooks):
        rows = np.flatnonzero(needs_rescan[:, subspace])
        bounds[rows, subspace] = _rescan(
            subvectors[rows, subspace], codebook, history.round_no
        )
    return needs_rescan


def squared_norm(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _rescan(points: np.ndarray, codebook: np.ndarray, iteration: int) -> np.ndarray:
    sq_distances = (
        squared_norm(points)[:, None] - 2 * points @ codebook.T + squared_norm(codebook)
    )
    nearest = np.arange(len(points)), sq_distances.argmin(axis=1)
    sq_distances = sq_distances.astype(float)
    bounds = np.empty(len(points), BOUNDS_DTYPE)
    bounds["entry"], bounds["upper"] = nearest[1], np.sqrt(sq_distances[nearest]) * (
        1 + MARGIN
    )
    sq_distances[nearest] = np.inf
    bounds["lower"] = np.sqrt(sq_distances.min(axis=1)) * (1 - MARGIN)
    bounds["upper_at"] = bounds["lower_at"] = iteration
    return bounds

"""Vectorized Shallot nearest-centroid search (Borgelt, 2020) for integer vectors.

Each vector caches its nearest and second-nearest centroids, an upper bound on the distance to the nearest, and a
lower bound on the distance to any other. While the upper bound stays below the lower, no distances are computed.
Otherwise the search starts at the closer of the two and visits that centroid's neighbours in order of distance,
within a radius that shrinks whenever a closer second-nearest centroid is found. The floating-point bounds are
only used for pruning; the nearest centroid is selected with exact integer arithmetic.
"""

from dataclasses import dataclass

import numpy as np

# Pruning bounds are loosened by this factor, which far exceeds any floating-point rounding error.
_SAFETY_FACTOR = 1 + 1e-9

_MAX_DISTANCE_SENTINEL = np.iinfo(np.int64).max


@dataclass
class Bounds:
    """The two nearest centroids and the distance bounds of each vector, cached between searches."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int, n_centroids: int) -> "Bounds":
        """Return initial bounds that prune nothing."""
        zeros = np.zeros(n_vectors, np.int32)
        return cls(
            zeros,
            zeros + (n_centroids > 1),
            np.full(n_vectors, np.inf),
            np.zeros(n_vectors),
        )


class ShallotSearch:
    """Nearest-centroid search over ``centroids``. ``before`` holds their positions when the bounds were last set."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray):
        self.centroids, self.n_distances = centroids, 0
        self._moves = np.sqrt(squared_distances(centroids, before)) * _SAFETY_FACTOR
        centroid_distances = (
            np.sqrt([squared_distances(centroids, centroid) for centroid in centroids])
            / _SAFETY_FACTOR
        )
        np.fill_diagonal(centroid_distances, np.inf)
        self._neighbours = np.argsort(centroid_distances, axis=1).astype(np.int32)
        self._gaps = np.sort(centroid_distances, axis=1)

    def assign(self, vectors: np.ndarray, bounds: Bounds) -> Bounds:
        """Return updated bounds with each vector's nearest centroid. Ties go to the lowest centroid index."""
        max_shift, second_max_shift = np.sort(np.append(self._moves, 0.0))[:-3:-1]
        assigned_shifts = self._moves[bounds.nearest]
        lower = bounds.lower - np.where(
            assigned_shifts == max_shift, second_max_shift, max_shift
        )
        updated = Bounds(
            bounds.nearest.copy(),
            bounds.second.copy(),
            bounds.upper + assigned_shifts,
            lower,
        )

        prune_threshold = np.maximum(lower, self._gaps[updated.nearest, 0] / 2)
        recheck_rows = np.flatnonzero(updated.upper >= prune_threshold)
        assigned_distances = self._distances(
            vectors[recheck_rows], updated.nearest[recheck_rows]
        )
        updated.upper[recheck_rows] = np.sqrt(assigned_distances) * _SAFETY_FACTOR
        needs_search = updated.upper[recheck_rows] >= prune_threshold[recheck_rows]
        rows = recheck_rows[needs_search]

        nearest_pair, distances = self._two_nearest(
            vectors[rows],
            np.stack([updated.nearest[rows], updated.second[rows]]),
            assigned_distances[needs_search],
        )
        updated.nearest[rows], updated.second[rows] = nearest_pair
        updated.upper[rows], updated.lower[rows] = (
            np.sqrt(distances[0]) * _SAFETY_FACTOR,
            np.sqrt(distances[1]) / _SAFETY_FACTOR,
        )
        return updated

    def _two_nearest(
        self,
        vectors: np.ndarray,
        nearest_pair: np.ndarray,
        assigned_distances: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the two nearest centroids and their squared distances.

        The search starts from the cached ``nearest_pair`` and the squared distances to its first centroid.
        """
        distances = np.stack(
            [
                assigned_distances,
                np.where(
                    nearest_pair[0] == nearest_pair[1],
                    _MAX_DISTANCE_SENTINEL,
                    self._distances(vectors, nearest_pair[1]),
                ),
            ]
        )
        active_rows = np.arange(len(vectors))
        _sort_nearest_pair(nearest_pair, distances, active_rows)
        (centres, initial_second), centre_distances = nearest_pair.copy(), np.sqrt(
            distances[0]
        )
        for rank in range(len(self.centroids) - 1):
            radius = (
                centre_distances[active_rows] + np.sqrt(distances[1, active_rows])
            ) * _SAFETY_FACTOR
            active_rows = active_rows[self._gaps[centres[active_rows], rank] <= radius]
            if not len(active_rows):
                break
            rows = active_rows[
                self._neighbours[centres[active_rows], rank]
                != initial_second[active_rows]
            ]
            candidates = self._neighbours[centres[rows], rank]
            candidate_distances = self._distances(vectors[rows], candidates)
            is_closer = _is_closer(
                candidate_distances,
                candidates,
                distances[1, rows],
                nearest_pair[1, rows],
            )
            nearest_pair[1, rows[is_closer]], distances[1, rows[is_closer]] = (
                candidates[is_closer],
                candidate_distances[is_closer],
            )
            _sort_nearest_pair(nearest_pair, distances, rows[is_closer])
        return nearest_pair, distances

    def _distances(self, vectors: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        self.n_distances += len(centroid_ids)
        return squared_distances(vectors, self.centroids[centroid_ids])


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the exact row-wise squared Euclidean distances between integer vectors."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)


def _is_closer(
    distance: np.ndarray,
    centroid_id: np.ndarray,
    other_distance: np.ndarray,
    other_id: np.ndarray,
) -> np.ndarray:
    return (distance < other_distance) | (distance == other_distance) & (
        centroid_id < other_id
    )


def _sort_nearest_pair(
    nearest_pair: np.ndarray, distances: np.ndarray, rows: np.ndarray
) -> None:
    swap_rows = rows[
        _is_closer(
            distances[1, rows],
            nearest_pair[1, rows],
            distances[0, rows],
            nearest_pair[0, rows],
        )
    ]
    nearest_pair[:, swap_rows], distances[:, swap_rows] = (
        nearest_pair[::-1, swap_rows],
        distances[::-1, swap_rows],
    )

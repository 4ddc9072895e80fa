"""Equal-average equal-variance search for the nearest centroid (Lee and Chen, 1994).

A vector decomposes into its projection onto the diagonal, determined by its mean, and an orthogonal
residual, whose norm is its deviation. These give a lower bound on the distance between vectors::

    distance² >= dimensions * (mean - other mean)² + (deviation - other deviation)²

Centroids are sorted by mean and scanned outward from the query vector's mean. The first term
increases monotonically, so it serves as the stopping condition; the full bound prunes individual
centroids. Distances to the remaining candidates are computed in exact integer arithmetic.
"""

import numpy as np

#: Tolerance for the floating-point bounds, relative to the vector norms. It far exceeds their
#: rounding error, so a centroid that ties for nearest is never pruned.
_TOLERANCE = 1e-9


class CentroidSearch:
    """Nearest-neighbour index over integer centroids. Requires at least one centroid."""

    def __init__(self, centroids: np.ndarray):
        projections, deviations = _project_onto_diagonal(centroids)
        self._numbers = np.argsort(projections, kind="stable")
        self._centroids, self._deviations = (
            centroids[self._numbers],
            deviations[self._numbers],
        )
        # The last entry is a sentinel for scans that run past either end.
        self._levels = np.append(projections[self._numbers], np.inf)
        self._longest = np.hypot(projections, deviations).max()

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return nearest centroid ids, squared distances and the number of distances computed.

        Ties go to the lowest centroid id. Each search step is vectorised across all active points.
        """
        projections, deviations = _project_onto_diagonal(points)
        tolerance = _TOLERANCE * (np.hypot(projections, deviations) + self._longest)
        upper = np.searchsorted(self._levels, projections)
        lower = upper - 1
        best_ids, min_distances = np.full((2, len(points)), np.iinfo(np.int64).max)
        active, n_distances = np.arange(len(points)), 0

        while len(active):
            neighbours = np.stack((lower[active], upper[active]))
            gaps = np.abs(self._levels[neighbours] - projections[active])
            use_upper = gaps[1] < gaps[0]
            upper[active] += use_upper
            lower[active] -= ~use_upper
            candidates = np.where(use_upper, neighbours[1], neighbours[0])
            min_gap = gaps.min(axis=0)

            radius = np.sqrt(min_distances[active]) + tolerance[active]
            deviation_gap = (
                self._deviations.take(candidates, mode="clip") - deviations[active]
            )
            within_bound = np.hypot(min_gap, deviation_gap) <= radius
            rows = active[within_bound]
            candidates = candidates[within_bound]
            active = active[min_gap <= radius]

            differences = points[rows] - self._centroids[candidates]
            distances = np.einsum("ij,ij->i", differences, differences)
            ids = self._numbers[candidates]
            is_tie = distances == min_distances[rows]
            is_better = np.where(
                is_tie, ids < best_ids[rows], distances < min_distances[rows]
            )
            best_ids[rows[is_better]], min_distances[rows[is_better]] = (
                ids[is_better],
                distances[is_better],
            )
            n_distances += len(rows)
        return best_ids, min_distances, n_distances


def _project_onto_diagonal(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's scalar projection onto the diagonal and the norm of its residual."""
    means = vectors.mean(axis=1)
    return means * np.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means[:, None], axis=1
    )

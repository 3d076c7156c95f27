"""Balanced clustering and a graph index for approximate nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

_SPLIT_PASSES = 8
_NEIGHBOURS_PER_NODE = 16
_NUM_ENTRY_POINTS = 16
# Limits the size of the visited mask and of the coordinates gathered per step in a search batch.
_MAX_MATRIX_CELLS = 2**21


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of equal-sized clusters, using balanced bisecting k-means."""
    if num_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_PASSES):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = ((low, num_clusters // 2), (high, num_clusters - num_clusters // 2))
    return np.vstack([fit_balanced_centroids(half, k, rng) for half, k in halves])


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest neighbours and those at offsets 1, 2, 4, ...

    The long-range links cross the clustering splits, so every centroid is reachable.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        count = len(centroids)
        squared_norms = (centroids**2).sum(axis=1)
        neighbour_links = [
            np.argsort(squared_norms - 2 * block @ centroids.T, axis=1)[
                :, 1 : _NEIGHBOURS_PER_NODE + 1
            ].copy()
            for block in np.array_split(centroids, count // 256 + 1)
        ]
        long_range_links = (
            np.arange(count)[:, None] + 2 ** np.arange(count.bit_length())
        ) % count
        return cls(
            centroids,
            np.hstack((np.vstack(neighbour_links), long_range_links)).astype(np.int32),
        )

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest centroids found per point, with squared distances."""
        beam_width = min(beam_width, len(self.centroids))
        coords_per_point = (
            _expansion_width(beam_width) * self.links.shape[1] * points.shape[1]
        )
        num_batches = (
            len(points)
            * max(len(self.centroids), coords_per_point)
            // _MAX_MATRIX_CELLS
            + 1
        )
        results = [
            self._search(batch, beam_width)
            for batch in np.array_split(points, num_batches)
        ]
        return tuple(map(np.vstack, zip(*results)))

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised best-first search until every node in each point's beam is expanded."""
        beam = np.zeros((len(points), beam_width), np.int32)
        distances = np.full(beam.shape, np.inf)
        unexpanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        active = np.arange(len(points))
        entry_points = np.linspace(
            0, len(self.centroids) - 1, _NUM_ENTRY_POINTS
        ).astype(np.int32)
        candidates = np.tile(entry_points, (len(points), 1))
        while len(active):
            candidates = np.sort(candidates.reshape(len(active), -1), axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            point_indices = active[np.nonzero(is_new)[0]]
            node_indices = candidates[is_new]
            visited[point_indices, node_indices] = True
            deltas = self.centroids.take(node_indices, axis=0)
            deltas -= points.take(point_indices, axis=0)
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.einsum("ij,ij->i", deltas, deltas)
            top_indices = np.argsort(
                np.hstack((distances[active], candidate_distances)), 1, "stable"
            )[:, :beam_width]
            for current, new in (
                (beam, candidates),
                (distances, candidate_distances),
                (unexpanded, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack((current[active], new)), top_indices, 1
                )
            active = active[unexpanded[active].any(axis=1)]
            to_expand = np.argsort(~unexpanded[active], 1, "stable")[
                :, : _expansion_width(beam_width)
            ]
            unexpanded[active[:, None], to_expand] = False
            candidates = self.links[beam[active[:, None], to_expand]]
        return beam, distances


def _expansion_width(beam_width: int) -> int:
    return beam_width // 8 + 1

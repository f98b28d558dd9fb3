"""Balanced spatial partitioning with a k-d tree, and k-nearest-neighbor distances."""

from typing import NamedTuple

import numpy as np

from tallyspan.kernels.distances import squared_distances

_PAIRS_PER_BATCH = 1 << 17


class Boxes(NamedTuple):
    """A complete k-d tree in heap order. Points above a node's split value go to the right."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Boxes":
        """Build ``depth`` levels of median splits on the axis with the widest interquartile range."""
        axes = np.zeros(1 << depth, np.int64)
        cuts = np.full(1 << depth, np.inf)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            if len(points := points_by_node.pop(node, ())):
                q1, median, q3 = np.sort(points, axis=0)[
                    np.arange(1, 4) * (len(points) - 1) // 4
                ]
                axes[node] = np.argmax(q3 - q1)
                cuts[node] = median[axes[node]]
                right_mask = points[:, axes[node]] > cuts[node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~right_mask],
                    points[right_mask],
                )
        return cls(axes, cuts)

    def within(
        self, vecs: np.ndarray, max_d2: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, leaf) pairs as parallel arrays.

        Each row's own leaf comes first, in row order, followed by any other leaves at a squared
        distance below that row's ``max_d2``.
        """
        rows = np.arange(len(vecs))
        nodes = np.ones(len(vecs), np.int64)
        offsets = 0 * vecs
        while len(nodes) and nodes[0] < len(self.axes):
            split_offset = vecs[rows, self.axes[nodes]] - self.cuts[nodes]
            sibling_offsets = offsets.copy()
            sibling_offsets[np.arange(len(rows)), self.axes[nodes]] = split_offset
            in_range = squared_distances(sibling_offsets, 0 * vecs[0]) < max_d2[rows]
            nodes = 2 * nodes + (split_offset > 0)
            rows = np.append(rows, rows[in_range])
            nodes = np.append(nodes, nodes[in_range] ^ 1)
            offsets = np.vstack([offsets, sibling_offsets[in_range]])
        return rows, nodes


def knn_squared_distances(
    vecs: np.ndarray, ref_vecs: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return each row's ``k`` smallest squared distances, sorted and padded with infinity.

    ``weights`` gives the multiplicity of each reference vector.
    """
    ref_vecs = np.asfortranarray(ref_vecs.repeat(np.minimum(weights, k), axis=0))
    nearest_d2 = np.full((len(vecs), k), np.inf)
    n_neighbors = min(k, len(ref_vecs))
    for start in range(
        0, len(vecs), batch_size := 1 + _PAIRS_PER_BATCH // len(ref_vecs)
    ):
        d2 = squared_distances(vecs[start : start + batch_size, None], ref_vecs)
        nearest_d2[start : start + batch_size, :n_neighbors] = np.partition(
            d2, n_neighbors - 1
        )[:, :n_neighbors]
    return np.sort(nearest_d2)

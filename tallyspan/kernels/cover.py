"""Weighted k-center clustering with outliers, using a greedy disk cover."""

import numpy as np
import pyarrow.compute as pc

from tallyspan.kernels.block import Block
from tallyspan.kernels.distances import iter_approx_squared_distances

_CANDIDATE_RADIUS_FACTORS = 0.85 ** np.arange(16)
# Points within this multiple of the radius from a selected center count as covered. A factor of 3
# bounds the worst case, while 1 often does better in practice.
_REMOVAL_RADIUS_FACTORS = (1, 3)


def best_cover(block: Block, k: int, z: int) -> np.ndarray:
    """Return the row indices of ``k`` centers that tightly cover all but ``z`` of the total weight.

    Each point represents other points, with counts in ``weights`` and distances in ``gaps``.
    """
    parent_idx = pc.list_parent_indices(block.field("gaps")).to_numpy()
    parent_dist, weights = (
        block.field(name).flatten().to_numpy() for name in ("gaps", "weights")
    )
    dist = np.sqrt(
        np.vstack(
            [d2 for _, d2 in iter_approx_squared_distances(block.vecs, block.vecs)]
        )
    )

    def estimate_radius(centers: list[int]) -> float:
        center_dist = np.hypot(dist[centers].min(axis=0)[parent_idx], parent_dist)
        order = np.argsort(-center_dist)
        return center_dist[order][np.cumsum(weights[order]) > z].max(initial=0)

    def select_greedy_centers(radius: float, removal_factor: float) -> list[int]:
        in_radius = dist <= radius
        uncovered = np.ones(len(block), bool)
        centers = []
        point_weights = np.bincount(
            parent_idx, weights * (parent_dist <= radius), len(block)
        )
        gain = np.einsum("i,ij->j", point_weights, in_radius)
        for _ in range(k):
            centers.append(gain.argmax())
            covered = uncovered & (dist[centers[-1]] <= removal_factor * radius)
            gain -= point_weights[covered] @ in_radius[covered]
            gain[centers], uncovered[covered] = -1, False
        return centers

    best_centers = select_greedy_centers(0, 1)
    while (radius := estimate_radius(best_centers)) > 0:
        candidates = [
            select_greedy_centers(r, factor)
            for r in radius * _CANDIDATE_RADIUS_FACTORS
            for factor in _REMOVAL_RADIUS_FACTORS
        ]
        best_centers = min([best_centers, *candidates], key=estimate_radius)
        if not estimate_radius(best_centers) < radius / 2:
            break
    return block.rows[best_centers]

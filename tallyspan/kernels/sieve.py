"""Triangle-inequality pruning of candidates for a greedy matching of ``k`` points.

A few outlying landmarks are compared with every point. All other points are bounded by a ball
around the center and by the Voronoi cells of a set of pivots. The ball bound suits a single cluster
and the cell bound suits several; a point is kept if both allow a sufficiently distant partner.
"""

import numpy as np

from tallyspan.kernels.block import Block, approx_top_indices
from tallyspan.kernels.distances import (
    HUGE_DISTANCE,
    MARGIN,
    TINY_DISTANCE,
    iter_approx_squared_distances,
    find_nearest_or_farthest,
    squared_distances,
)
from tallyspan.kernels.matching import (
    farthest_neighbors,
    matching_lower_bound,
    greedy_pairs,
)
from tallyspan.kernels.traversal import farthest_first_indices

_NUM_PIVOTS = 32


def outline(block: Block, k: int, budget: int) -> np.ndarray:
    """Return a block's summary rows: pivots, their farthest neighbors, outliers and lowest ids."""
    pivots = block[farthest_first_indices(block, min(_NUM_PIVOTS, 2 + budget))]
    farthest = [
        approx_top_indices(row, k)
        for _, d2 in iter_approx_squared_distances(pivots.vecs, block.vecs)
        for row in d2
    ]
    outermost = approx_top_indices(
        _radii(block, _estimate_center(block, pivots)), 2 * k + budget // 8
    )
    indices = np.concatenate([*farthest, outermost])
    return np.unique([*pivots.rows, *block.rows[indices], *block.rows[: k + 1]])


def frame(outlines: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Compute landmarks, pivots, center and squared-distance lower bound from block summaries."""
    sample = outlines[farthest_first_indices(outlines, 8 * _NUM_PIVOTS)]
    center = _estimate_center(outlines, sample)
    distinct = outlines.first_copies(2 * k)
    min_d2 = matching_lower_bound(greedy_pairs(distinct, distinct, k - 1), k)
    outliers = distinct[2 * _radii(distinct, center) >= np.sqrt(min_d2)]
    landmark_rows = np.union1d(outliers.rows, outlines.rows[: k + 1])
    return landmark_rows, sample.rows[:_NUM_PIVOTS], center, min_d2


def extents(
    block: Block, marks: Block, pivots: Block, middle: list[float]
) -> np.ndarray:
    """Return maximum non-landmark distances: to the center, then from each cell to each pivot."""
    non_landmarks = block[~np.isin(block.ids, marks.ids)]
    cell_extents = np.full((len(pivots), len(pivots)), -np.inf)
    if non_landmarks:
        cells, _ = find_nearest_or_farthest(non_landmarks.vecs, pivots.vecs)
        for cell in np.unique(cells):
            _, d2 = find_nearest_or_farthest(
                pivots.vecs, non_landmarks.vecs[cells == cell], farthest=True
            )
            cell_extents[cell] = np.sqrt(d2)
    return np.append(_radii(non_landmarks, middle).max(initial=0), cell_extents)


def survivors(
    block: Block,
    marks: Block,
    pivots: Block,
    middle: list[float],
    reach: list[float],
    floor: float,
    k: int,
) -> np.ndarray:
    """Return the rows that remain after pruning.

    These are the landmarks, their farthest neighbors, and points whose squared distance to a
    non-landmark could be at least ``floor``.
    """

    def may_meet_threshold(upper_bound: np.ndarray) -> np.ndarray:
        # Negate the comparison so that a point is kept if its bound overflowed to NaN.
        return ~(
            upper_bound * MARGIN + TINY_DISTANCE < min(np.sqrt(floor), HUGE_DISTANCE)
        )

    ball_radius = reach[0]
    cell_extents = np.reshape(reach[1:], (len(pivots), -1))
    radii = _radii(block, middle)
    landmark_radii = _radii(marks, middle)
    candidate_rows = [block.rows[np.isin(block.ids, marks.ids)]]

    outer_points = block[may_meet_threshold(radii + ball_radius)].first_copies(k)
    for rows, d2 in iter_approx_squared_distances(outer_points.vecs, pivots.vecs):
        candidate_rows.append(
            outer_points.rows[rows][
                may_meet_threshold(_cell_upper_bounds(d2, pivots, cell_extents))
            ]
        )

    is_pending = may_meet_threshold(radii + landmark_radii.max()) & ~np.isin(
        block.rows, np.concatenate(candidate_rows)
    )
    far_landmarks = marks[
        may_meet_threshold(landmark_radii + radii[is_pending].max(initial=0))
    ]
    candidate_rows += farthest_neighbors(far_landmarks, block[is_pending], k, floor)
    return np.unique(np.concatenate(candidate_rows))


def _cell_upper_bounds(d2: np.ndarray, pivots: Block, reach: np.ndarray) -> np.ndarray:
    """Return upper bounds on the distance to any non-landmark, given squared pivot distances.

    For p near pivot a and q in the cell of pivot b,
    |p - q|^2 <= |p - b|^2 + |q - a|^2 - |a - b|^2 + 2 |p - a| |q - b|.
    """
    a = d2.argmin(axis=1)
    b = np.flatnonzero(reach.diagonal() >= 0)
    cross_term = 2 * np.outer(np.sqrt(d2.min(axis=1)), reach[b, b])
    inter_pivot_d2 = np.minimum(
        squared_distances(pivots.vecs[:, None], pivots.vecs[b]), HUGE_DISTANCE**2
    )
    upper_bounds = (
        d2[:, b] + np.square(reach[b].T[a]) + cross_term
    ) * MARGIN - inter_pivot_d2[a]
    return np.sqrt(upper_bounds.max(axis=1, initial=0))


def _estimate_center(block: Block, sample: Block) -> np.ndarray:
    """Return the trimmed mean, median or sphere-fit center with the smallest p90 radius."""

    def p90_radius(center: np.ndarray) -> float:
        return np.quantile(_radii(block, center), 0.9, method="higher")

    median = np.quantile(sample.vecs, 0.5, axis=0, method="lower")
    mean = block.vecs[_radii(block, median) <= 2 * p90_radius(median)].mean(axis=0)
    centers = [np.nan_to_num(mean), median]
    for _ in range(3):
        outer_vecs = (
            sample.vecs[
                approx_top_indices(_radii(sample, centers[-1]), 1 + len(sample) // 2)
            ]
            - centers[-1]
        )
        squared_norms = np.square(outer_vecs).sum(axis=1)
        if not squared_norms.max() < HUGE_DISTANCE**2:
            break
        shift = np.linalg.lstsq(
            2 * (outer_vecs - outer_vecs.mean(axis=0)),
            squared_norms - squared_norms.mean(),
        )[0]
        centers.append(centers[-1] + shift)
    return min(centers, key=p90_radius)


def _radii(block: Block, middle: np.ndarray | list[float]) -> np.ndarray:
    return np.sqrt(squared_distances(block.vecs, np.asarray(middle)))

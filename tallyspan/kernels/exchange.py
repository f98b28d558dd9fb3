"""Local search that increases a subset's mean pairwise distance through single-point swaps."""

import numpy as np

from tallyspan.kernels.block import Block, approx_top_indices
from tallyspan.kernels.distances import squared_distances
from tallyspan.kernels.traversal import farthest_first_indices


def improve_by_swaps(
    block: Block, k: int, initial_subset: Block | None, tolerance: float
) -> Block:
    """Select ``k`` points, swapping while the relative mean distance gain exceeds ``tolerance``."""
    if initial_subset and len(initial_subset) == k:
        selected = np.flatnonzero(np.isin(block.ids, initial_subset.ids))
    else:
        selected = farthest_first_indices(block, k)
    dist = _distances_to_subset(block, block[selected])
    while True:
        subset_dist = dist[:, selected]
        gains = _swap_gains(dist, subset_dist, selected)
        subset_idx, point_idx = np.unravel_index(gains.argmax(), gains.shape)
        if not gains[subset_idx, point_idx] > tolerance * subset_dist.sum() / 2:
            return block[np.sort(selected)]
        selected[subset_idx], dist[subset_idx] = (
            point_idx,
            _distances_to_subset(block, block[[point_idx]])[0],
        )


def exchange_rivals(
    block: Block, k: int, guess: Block | None, tolerance: float, budget: int
) -> np.ndarray:
    """Return about ``budget`` row indices: points in ``guess`` and their best swap candidates."""
    guess = guess or improve_by_swaps(block, k, None, tolerance)
    keep_mask = np.isin(block.ids, guess.ids)
    for gains in _swap_gains(
        _distances_to_subset(block, guess),
        _distances_to_subset(guess, guess),
        keep_mask,
    ):
        keep_mask[approx_top_indices(gains, 1 + budget // k)] = True
    return block.rows[keep_mask]


def _distances_to_subset(block: Block, subset: Block) -> np.ndarray:
    vecs = np.asfortranarray(block.vecs)
    return np.sqrt([squared_distances(vecs, vec) for vec in subset.vecs])


def _swap_gains(
    dist: np.ndarray, subset_dist: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    """Return the change in total pairwise distance for each possible swap.

    Entry ``[i, j]`` is the gain from replacing the ``i``-th selected point with point ``j``.
    """
    gains = np.nan_to_num(dist.sum(axis=0) - dist - subset_dist.sum(axis=0)[:, None])
    gains[:, selected] = -np.inf
    return gains

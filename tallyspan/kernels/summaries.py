"""Merge a batch summary into the running summary of a stream.

Each merge takes the pool of existing and new points. It returns the rows to retain (at most
``size``), the ``k`` selected rows in id order, and the updated spacing of the retained points.
"""

import numpy as np

from tallyspan.kernels.block import Block
from tallyspan.kernels.exchange import improve_by_swaps
from tallyspan.kernels.traversal import farthest_first_indices, iter_farthest_first

MergedSummary = tuple[np.ndarray, np.ndarray, float]


def well_spread(block: Block, size: int) -> np.ndarray:
    """Return up to ``size`` rows selected by farthest-first traversal."""
    return block.rows[farthest_first_indices(block, size)]


def merge_for_cover(
    pool: Block, old: Block | None, spacing: float, k: int, size: int
) -> MergedSummary:
    """Add points over ``spacing`` from the summary; rebuild with wider spacing on overflow."""
    indices, _ = _extend_epsilon_net(pool, old, spacing, k, size)
    if len(indices) > size:
        indices, last_distance = _extend_epsilon_net(pool, None, 2 * spacing, k, size)
        spacing = max(2 * spacing, last_distance)
    summary = pool[np.sort(indices[:size])]
    return (
        summary.rows,
        summary.rows[np.sort(farthest_first_indices(summary, k))],
        spacing,
    )


def merge_for_diversity(
    pool: Block, chosen: Block | None, k: int, size: int
) -> MergedSummary:
    """Improve the selection by swaps within the pool, and also retain a farthest-first sample."""
    improved = improve_by_swaps(pool, k, chosen, tolerance=1e-4)
    return np.union1d(well_spread(pool, size - k), improved.rows), improved.rows, 0.0


def _extend_epsilon_net(
    pool: Block, initial_net: Block | None, spacing: float, min_size: int, max_size: int
) -> tuple[list[int], float]:
    """Extend ``initial_net`` with points farther than ``spacing`` from all selected points.

    Return the selected indices and the last distance checked. There are at least ``min_size``
    indices if the pool is large enough; ``max_size + 1`` indices signal an overflow.
    """
    indices = (
        list(np.flatnonzero(np.isin(pool.ids, initial_net.ids))) if initial_net else []
    )
    distance = 0.0
    for step, (next_index, d2) in enumerate(
        iter_farthest_first(pool, max_size, guess=initial_net)
    ):
        distance = np.sqrt(d2[next_index])
        if step >= max(min_size, len(indices)) and distance <= spacing:
            break
        if step >= len(indices):
            indices.append(next_index)
    return indices, distance

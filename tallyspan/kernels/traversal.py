"""Farthest-first traversal of one block."""

from collections.abc import Iterator

import numpy as np

from tallyspan.kernels.block import Block, approx_top_indices
from tallyspan.kernels.distances import squared_distances

_PICKED = -1.0


def iter_farthest_first(
    block: Block, k: int, first_id: int | None = None, guess: Block | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(next_index, min_d2)`` before each of ``k`` selections and after the last.

    ``min_d2`` holds each point's squared distance to the nearest selected point, initialized from
    the ``start_d2`` field if present. If ``guess`` is given, its points are selected first,
    regardless of the index yielded.
    """
    vecs = np.asfortranarray(block.vecs)
    min_d2 = np.full(len(block), np.inf)
    if block.has_field("start_d2"):
        min_d2[:] = block.field("start_d2")
    for step in range(k + 1):
        next_index = min_d2.argmax()
        if step == 0 and first_id is not None:
            next_index = np.argmax(block.ids == first_id)
        if min_d2[next_index] == _PICKED:
            return
        yield next_index, min_d2
        source, index = (
            (guess, step) if guess and step < len(guess) else (block, next_index)
        )
        np.minimum(min_d2, squared_distances(vecs, source.vecs[index]), out=min_d2)
        min_d2[block.ids == source.ids[index]] = _PICKED


def farthest_first_indices(block: Block, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` points of a traversal starting at the lowest id."""
    return np.array([next_index for next_index, _ in iter_farthest_first(block, k - 1)])


def traverse(
    block: Block, k: int, first_id: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``k`` selected rows and each one's distance to the nearest earlier one.

    The covering radius is appended to the distances.
    """
    indices, d2 = [], []
    for next_index, min_d2 in iter_farthest_first(block, k, first_id):
        indices.append(next_index)
        d2.append(min_d2[next_index])
    if len(block) <= k:
        d2.append(0.0)
    return block.rows[indices[:k]], np.sqrt(d2)


def traversal_rivals(
    block: Block, k: int, first_id: int | None, guess: Block | None, budget: int
) -> np.ndarray:
    """Return about ``budget`` candidate rows: those in ``guess`` and the farthest at each step.

    If the first j points of ``guess`` are correct, the true next point is among its block's
    candidates. Each verification pass therefore confirms at least one more point, and including
    the runners-up usually confirms many.
    """
    is_candidate = np.zeros(len(block), bool)
    if guess:
        is_candidate = np.isin(block.ids, guess.ids)
        guess = guess.as_given()
    for next_index, min_d2 in iter_farthest_first(block, k, first_id, guess):
        is_candidate[next_index] = True
        is_candidate[approx_top_indices(min_d2, 1 + budget // (k + 1))] = True
    return block.rows[is_candidate]

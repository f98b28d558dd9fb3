"""Greedy farthest-pair matching within a block or between two blocks."""

import numpy as np

from tallyspan.kernels.block import Block, approx_top_indices
from tallyspan.kernels.distances import (
    MARGIN,
    TINY_DISTANCE,
    find_nearest_or_farthest,
    squared_distances,
)

Pair = tuple[int, int, float]
_NO_MATCH = -1.0


def greedy_pairs(a: Block, b: Block, max_pairs: int) -> list[Pair]:
    """Return up to ``max_pairs`` disjoint pairs ``(index in a, index in b, d2)``, farthest first.

    ``b`` may be ``a`` itself. Ties are broken by the pair's smaller id, then its larger id, both
    ascending. A point's partner is computed lazily, only if its upper bound could win the round.
    """
    # Upper bound on the squared distance from each point of a to its partner; exact if `is_exact`.
    upper_bounds = _pair_upper_bounds(a, b)
    is_exact = np.zeros(len(a), bool)
    partners = np.zeros(len(a), np.int64)
    is_unmatched = np.ones(len(b), bool)
    pairs = []
    while len(pairs) < max_pairs and is_unmatched.any():
        candidates = np.flatnonzero(is_unmatched)
        batch_size = 32
        while len(
            pending := np.flatnonzero(
                ~is_exact & (upper_bounds >= upper_bounds[is_exact].max(initial=0))
            )
        ):
            batch = pending[approx_top_indices(upper_bounds[pending], batch_size)]
            farthest_indices, d2 = find_nearest_or_farthest(
                a.vecs[batch], b.vecs[candidates], farthest=True
            )
            partners[batch] = candidates[farthest_indices]
            upper_bounds[batch] = np.where(
                a.ids[batch] == b.ids[partners[batch]], _NO_MATCH, d2
            )
            is_exact[batch] = True
            batch_size *= 4
        if (max_d2 := upper_bounds.max()) == _NO_MATCH:
            break

        tied = np.flatnonzero(upper_bounds == max_d2)
        lower_ids, higher_ids = np.sort([a.ids[tied], b.ids[partners[tied]]], axis=0)
        best = np.lexsort([higher_ids, lower_ids])[0]
        pairs.append((tied[best], partners[tied[best]], max_d2))
        for matched_id in (lower_ids[best], higher_ids[best]):
            upper_bounds[a.ids == matched_id] = _NO_MATCH
            is_unmatched[b.ids == matched_id] = False
        is_exact &= is_unmatched[partners]
    return pairs


def match(block: Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` rows selected by greedy matching and each paired row's partner distance."""
    if len(block) <= k:
        return block.rows, np.empty(0)
    block = block.first_copies(k)
    pairs = greedy_pairs(block, block, k // 2)
    indices = [index for i, j, _ in pairs for index in sorted((i, j))]
    if k % 2:
        indices.append(min(set(range(k)) - set(indices)))
    return block.rows[indices], np.sqrt([d2 for _, _, d2 in pairs]).repeat(2)


def contenders(k: int, block: Block, other: Block | None = None) -> np.ndarray:
    """Return candidate rows for the global matching, from pairs within a block or between two.

    At most ``k - 2`` points are already matched when a pair is selected. That pair is therefore no
    worse than the last of ``k - 1`` disjoint pairs, and each endpoint is among the other's ``k``
    farthest neighbors. The ``k + 1`` lowest ids are also kept to handle an odd ``k``. Rows of
    ``other`` are numbered after those of ``block``.
    """
    a = block.first_copies(k)
    b, offset = (other.first_copies(k), len(block.structs)) if other else (a, 0)
    pairs = greedy_pairs(a, b, k - 1)
    matched_a = a[[i for i, _, _ in pairs]]
    matched_b = b[[j for _, j, _ in pairs]]
    rows_a = [
        block.rows[: k + 1],
        matched_a.rows,
        *farthest_neighbors(matched_b, a, k, matching_lower_bound(pairs, k)),
    ]
    rows_b = [
        matched_b.rows,
        *farthest_neighbors(matched_a, b, k, matching_lower_bound(pairs, k)),
    ]
    return np.union1d(np.concatenate(rows_a), np.concatenate(rows_b) + offset)


def matching_lower_bound(pairs: list[Pair], k: int) -> float:
    """Derive from ``pairs`` a lower bound on squared pair distances in a ``k``-point matching."""
    return (
        min([d2 for _, _, d2 in pairs], default=np.inf) if len(pairs) == k - 1 else 0.0
    )


def farthest_neighbors(
    queries: Block, candidates: Block, n_neighbors: int, min_d2: float
) -> list[np.ndarray]:
    """Return the rows of each query point's ``n_neighbors`` farthest candidates.

    Only candidates at a squared distance of at least ``min_d2`` qualify. Queries with no such
    candidate are omitted.
    """
    if not queries or not candidates:
        return []
    vecs = np.asfortranarray(candidates.vecs)
    neighbor_rows = []
    for vec in queries.vecs[
        find_nearest_or_farthest(queries.vecs, candidates.vecs, farthest=True)[1]
        >= min_d2
    ]:
        d2 = squared_distances(vecs, vec)
        eligible = np.flatnonzero(
            d2 >= max(min_d2, d2[approx_top_indices(d2, n_neighbors)].min())
        )
        neighbor_rows.append(
            candidates.rows[
                eligible[np.argsort(-d2[eligible], kind="stable")[:n_neighbors]]
            ]
        )
    return neighbor_rows


def _pair_upper_bounds(a: Block, b: Block) -> np.ndarray:
    """Return squared-distance upper bounds for the pairs searched from each point of ``a``."""
    centroid = b.vecs.mean(axis=0)
    radii = np.sqrt(squared_distances(a.vecs, centroid))
    # Within one block, each pair only needs to be found from the endpoint with the larger radius.
    partner_radius = (
        radii if b is a else np.sqrt(squared_distances(b.vecs, centroid).max())
    )
    upper_bounds = np.square(radii + partner_radius + TINY_DISTANCE) * MARGIN
    return np.where(np.isnan(upper_bounds), np.inf, upper_bounds)

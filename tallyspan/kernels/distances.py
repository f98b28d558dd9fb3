"""Pairwise distances between two matrices of points.

Matrix multiplication finds candidate pairs quickly. Distances that decide a comparison are then
recomputed coordinate by coordinate, so results do not depend on how points are split into blocks.
"""

from collections.abc import Iterator

import numpy as np

# Maximum relative error of an approximate squared distance.
TOLERANCE = 1e-9
# Factor used to relax a bound before comparing it with an estimate.
MARGIN = 1 + 4 * TOLERANCE
# Bounds are unreliable outside this range, where squares may underflow or their sums overflow.
TINY_DISTANCE = 1e-145
HUGE_DISTANCE = 1e150
# Pairs per matrix multiplication, sized to fit in the CPU cache.
_CHUNK_PAIRS = 1 << 17


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum squared differences from left to right along the last axis. Other axes broadcast."""
    if max(a.size, b.size) <= 64 * a.shape[-1]:
        return np.add.accumulate(np.square(a - b), axis=-1)[..., -1]
    total = np.square(a[..., 0] - b[..., 0])
    diff = np.empty_like(total)
    for axis in range(1, a.shape[-1]):
        total += np.square(np.subtract(a[..., axis], b[..., axis], out=diff), out=diff)
    return total


def iter_approx_squared_distances(
    a: np.ndarray, b: np.ndarray, triangle: bool = False
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``a`` with their squared distances to ``b``, each within ``TOLERANCE``.

    If ``triangle`` is set, a slice starting at row ``i`` is compared only with ``b[i:]``.
    """
    if len(a) * len(b) <= 1024:
        yield slice(0, len(a)), squared_distances(a[:, None], b)
        return
    origin = np.median(b[:: 1 + len(b) // 64], axis=0)
    left, right = a - origin, b - origin
    left_norms = np.einsum("ij,ij->i", left, left)
    right_norms = np.einsum("ij,ij->i", right, right)
    left = np.column_stack([left, left_norms, np.ones(len(a))])
    right = np.vstack([-2 * right.T, np.ones(len(b)), right_norms])
    # Recompute values below this threshold, where cancellation or underflow error may exceed the
    # tolerance. If overflow is possible, recompute everything.
    threshold = np.maximum(1e-6 * (a.shape[1] + 4) * left_norms, TINY_DISTANCE**2)
    if not left_norms.max() + right_norms.max() < HUGE_DISTANCE**2:
        threshold[:] = np.inf
    chunk_size = max(16, _CHUNK_PAIRS // len(b))
    for start in range(0, len(a), chunk_size):
        rows = slice(start, start + chunk_size)
        first_col = start if triangle else 0
        d2 = left[rows] @ right[:, first_col:]
        yield rows, _recompute_exact(
            d2, ~(d2 > threshold[rows, None]), a[rows], b[first_col:]
        )


def find_nearest_or_farthest(
    a: np.ndarray, b: np.ndarray, farthest: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest or farthest row of ``b`` for each row of ``a``.

    Return the indices and squared distances. Ties resolve to the lowest index.
    """
    indices = np.empty(len(a), np.int64)
    best_d2 = np.empty(len(a))
    arg_best = np.argmax if farthest else np.argmin
    for rows, d2 in iter_approx_squared_distances(a, b):
        row_idx = np.arange(len(d2))
        approx_best = d2[row_idx, arg_best(d2, axis=1)][:, None]
        d2 = _recompute_exact(
            d2,
            d2 >= approx_best / MARGIN if farthest else d2 <= approx_best * MARGIN,
            a[rows],
            b,
        )
        indices[rows] = arg_best(d2, axis=1)
        best_d2[rows] = d2[row_idx, indices[rows]]
    return indices, best_d2


def distance_sum_and_max(a: np.ndarray, b: np.ndarray | None) -> tuple[float, float]:
    """Return the sum and max of distances from ``a`` to ``b``, or within ``a`` if ``b`` is None."""
    is_self_join = b is None
    total = max_d2 = 0.0
    for rows, d2 in iter_approx_squared_distances(
        a, a if is_self_join else b, triangle=is_self_join
    ):
        chunk_max = d2.max()
        if chunk_max * MARGIN >= max_d2:
            d2 = _recompute_exact(
                d2,
                d2 >= chunk_max / MARGIN,
                a[rows],
                a[rows.start :] if is_self_join else b,
            )
            max_d2 = max(max_d2, d2.max())
        dist = np.sqrt(d2, out=d2)
        if is_self_join:
            dist[:, : len(dist)] /= 2
        total += dist.sum()
    return total, np.sqrt(max_d2)


def _recompute_exact(
    d2: np.ndarray, mask: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return ``d2`` with exact values for at least the entries selected by ``mask``."""
    flat_idx = np.flatnonzero(mask)
    if 8 * len(flat_idx) > d2.size:
        return squared_distances(a[:, None], np.asfortranarray(b))
    i, j = np.divmod(flat_idx, len(b))
    d2[i, j] = squared_distances(a[i], b[j])
    return d2

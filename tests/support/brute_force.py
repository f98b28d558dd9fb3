"""Brute-force reference implementations. A point set is a dict mapping id to vector."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np

from tallyspan.functions.randomness import DEFAULT_SEED


def words(text):
    tokens = text.split(" ")
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def record(line):
    tokens = words(line or "")
    if len(tokens) > 1 and re.fullmatch("[+-]?[0-9]+", tokens[0]):
        if -(2**63) <= int(tokens[0]) < 2**63:
            return int(tokens[0]), tokens[1]
    return None


def parse_point(line):
    pattern = r"[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*"
    matches = [
        re.fullmatch(pattern, field) for field in (line or "").rstrip(",").split(",")
    ]
    return [float(match[1]) for match in matches] if all(matches) else None


def is_valid(vec, dim):
    return (
        bool(vec)
        and len(vec) == dim
        and all(x is not None and math.isfinite(x) for x in vec)
    )


def group_points(points, key):
    groups = defaultdict(dict)
    for id_, vec in points.items():
        groups[key(id_)][id_] = vec
    return groups


def subset(points, ids):
    return {id_: points[id_] for id_ in ids}


def squared_distances(vecs, vec):
    total = np.zeros(len(vecs))
    for column, coordinate in zip(vecs.T, vec):
        total += (column - coordinate) ** 2
    return total


def to_matrix(points, ids):
    return np.array([points[id_] for id_ in ids], dtype=float, order="F")


def sort_by_seeded_hash(ids, seed=DEFAULT_SEED):
    return sorted(
        ids, key=lambda id_: hashlib.md5(f"{seed}:{id_}".encode()).hexdigest()
    )


def traverse_farthest_first(points, first=None, centers=()):
    """Yield (id, distance to the nearest earlier center, covering radius) for each pick."""
    ids = sorted(points)
    vecs = to_matrix(points, ids)
    min_d2 = np.full(len(ids), np.inf)
    for center in centers:
        min_d2 = np.minimum(min_d2, squared_distances(vecs, center))
    for step in range(len(ids)):
        index = min_d2.argmax()
        if step == 0 and not centers:
            index = ids.index(sort_by_seeded_hash(ids)[0] if first is None else first)
        pick_d2 = min_d2[index]
        min_d2 = np.minimum(min_d2, squared_distances(vecs, vecs[index]))
        min_d2[index] = -1
        yield ids[index], math.sqrt(pick_d2), math.sqrt(max(min_d2.max(), 0))


def get_first_picks(points, k, **start):
    return list(itertools.islice(traverse_farthest_first(points, **start), k))


def centers(points, k, **start):
    return [id_ for id_, _, _ in get_first_picks(points, k, **start)]


def coreset(points, k, n_buckets):
    buckets = group_points(points, lambda id_: id_ % n_buckets)
    return [id_ for bucket in sorted(buckets) for id_ in centers(buckets[bucket], k)]


def farthest_pair(points, order=None):
    """Return the farthest pair as (id, id, distance), or None. Ties are broken by ``order``."""
    order = sorted(points) if order is None else order
    vecs = to_matrix(points, order)
    best_pair = None
    max_d2 = -1
    for i in range(len(order) - 1):
        d2 = squared_distances(vecs[i + 1 :], vecs[i])
        if d2.max() > max_d2:
            max_d2 = d2.max()
            best_pair = order[i], order[i + 1 + d2.argmax()], math.sqrt(max_d2)
    return best_pair


def matching(points, k, order=None):
    """Return the greedy matching as {id: distance to its partner}, in selection order."""
    remaining = sorted(points) if order is None else list(order)
    if len(remaining) <= k:
        return dict.fromkeys(remaining)
    selected = {}
    for _ in range(k // 2):
        a, b, dist = farthest_pair(points, remaining)
        selected |= {a: dist, b: dist}
        remaining = [id_ for id_ in remaining if id_ not in selected]
    return selected | dict.fromkeys(remaining[: k % 2])


def select_diverse_from_coreset(points, k, n_buckets):
    return list(matching(points, k, coreset(points, k, n_buckets)))


def pair_distances(points):
    """Yield all pairwise distances in batches, counting each pair once."""
    vecs = to_matrix(points, points)
    for i in range(1, len(vecs)):
        yield np.sqrt(squared_distances(vecs[:i], vecs[i]))


def mean_distance(points):
    n_pairs = math.comb(len(points), 2)
    return (
        sum(row.sum() for row in pair_distances(points)) / n_pairs if n_pairs else None
    )


def best_swap_gain(points, ids):
    """Return the largest relative gain in mean distance from swapping out one of ``ids``."""
    candidates = to_matrix(points, set(points) - set(ids))
    if len(ids) < 2 or not len(candidates):
        return 0.0
    inner = np.sqrt(
        [squared_distances(to_matrix(points, ids), points[id_]) for id_ in ids]
    )
    outer = np.sqrt([squared_distances(candidates, points[id_]) for id_ in ids])
    gain = max(
        np.delete(outer, i, 0).sum(axis=0).max() - inner[i].sum()
        for i in range(len(ids))
    )
    return gain / (inner.sum() / 2) if gain > 0 else 0.0


def diameter(points):
    return max((row.max() for row in pair_distances(points)), default=0.0)


def sampled_diameter(points, k):
    """Estimate the diameter from ``k`` sampled points. Return (distance, sampled id, other id)."""
    order = sort_by_seeded_hash(points)
    other_ids = sorted(order[k:])
    vecs = to_matrix(points, other_ids)
    d2_by_id = {id_: squared_distances(vecs, points[id_]) for id_ in sorted(order[:k])}
    best_id = max(d2_by_id, key=lambda id_: d2_by_id[id_].max())
    return (
        math.sqrt(d2_by_id[best_id].max()),
        best_id,
        other_ids[d2_by_id[best_id].argmax()],
    )


def nearest(points, centers):
    """Map each id to (nearest center, distance). Ties go to the first of ``centers``."""
    if not points or not centers:
        return {}
    vecs = to_matrix(points, points)
    center_ids = list(centers)
    d2 = np.array([squared_distances(vecs, center) for center in centers.values()])
    assignments = zip(points, d2.argmin(axis=0), np.sqrt(d2.min(axis=0)))
    return {id_: (center_ids[index], dist) for id_, index, dist in assignments}


def assign_clusters(points, centers):
    """Map each center to {id: distance} for the points assigned to it."""
    members = {center_id: {} for center_id in centers}
    for id_, (center_id, dist) in nearest(points, centers).items():
        members[center_id][id_] = dist
    return members


def covering_radius(points, ids):
    return max(
        (dist for _, dist in nearest(points, subset(points, ids)).values()), default=0.0
    )


def silhouettes(points, centers):
    """Return the mean silhouette score of each non-empty cluster, keyed by center id."""
    assignments = np.array(
        [center_id for center_id, _ in nearest(points, centers).values()]
    )
    center_ids, labels, sizes = np.unique(
        assignments, return_inverse=True, return_counts=True
    )
    vecs = to_matrix(points, points)
    totals = np.zeros(len(center_ids))
    for vec, label in zip(vecs, labels):
        if sizes[label] > 1 and len(center_ids) > 1:
            sums = np.bincount(labels, np.sqrt(squared_distances(vecs, vec)))
            a = sums[label] / (sizes[label] - 1)
            b = np.delete(sums / sizes, label).min()
            totals[label] += (b - a) / max(a, b) if max(a, b) else 0
    return dict(zip(center_ids.tolist(), totals / sizes))


def top_label(labels):
    counts = Counter(label for label in labels if label is not None)
    return min(counts.items(), key=lambda item: (-item[1], item[0]), default=(None, 0))


def train_naive_bayes(examples):
    """Fit on (text, label) pairs and return a scorer of unnormalized log-probability per label."""
    counts = defaultdict(Counter)
    priors = Counter(label for _, label in examples)
    for text, label in examples:
        counts[label].update(words(text))
    vocabulary = set().union(*counts.values())
    totals = {label: counts[label].total() + len(vocabulary) for label in priors}

    def score_text(text):
        terms = [word for word in words(text) if word in vocabulary]
        return {
            label: math.log(n)
            + sum(math.log((counts[label][w] + 1) / totals[label]) for w in terms)
            for label, n in priors.items()
        }

    return score_text


def knn_distances(points, k):
    vecs = to_matrix(points, points)
    return {
        id_: math.sqrt(np.sort(squared_distances(vecs, vec))[k])
        for id_, vec in points.items()
    }


def density_clusters(points, radius, min_neighbors):
    ids = np.array(list(points))
    vecs = to_matrix(points, points)
    neighbors = {}
    for id_, vec in points.items():
        dist = np.sqrt(squared_distances(vecs, vec))
        neighbors[id_] = sorted(
            zip(dist[dist <= radius].tolist(), ids[dist <= radius].tolist())
        )
    core = {id_ for id_ in points if len(neighbors[id_]) > min_neighbors}
    labels = {}
    for root in sorted(core):
        stack = [root]
        while stack:
            if (id_ := stack.pop()) in core and id_ not in labels:
                labels[id_] = root
                stack += [other for _, other in neighbors[id_]]
    for id_ in points.keys() - core:
        labels[id_] = next(
            (labels[other] for _, other in neighbors[id_] if other in core), None
        )
    sizes = dict(Counter(labels.values())) | {None: None}
    return [
        (
            id_,
            "core" if id_ in core else "noise" if label is None else "border",
            label,
            sizes[label],
        )
        for id_, label in labels.items()
    ]

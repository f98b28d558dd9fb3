import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyspan.plans import estimates
from tests.support import brute_force as brute


def index_by_key(rows, n_key_cols):
    values_by_key = {row[:n_key_cols]: row[n_key_cols:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_approx_vocabulary(tables):
    groups = defaultdict(list, {("all", None): []})
    for document in tables.documents:
        for word in brute.words(document["text"]):
            groups["source", document["source"]].append(word)
            groups["all", None].append(word)
    assert index_by_key(tables.run(estimates.approx_vocabulary), 2) == {
        key: (len(words), pytest.approx(len(set(words)), rel=0.03))
        for key, words in groups.items()
    }


def test_approx_distinct_ids_per_class(tables):
    groups = defaultdict(list)
    for id_, label in tables.records:
        groups[(label,)].append(id_)
    assert index_by_key(tables.run(estimates.approx_distinct_ids_per_class), 1) == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03))
        for key, ids in groups.items()
    }


def test_approx_frequent_words(tables):
    counts = Counter(
        word for row in tables.documents for word in brute.words(row["text"])
    )
    total = counts.total()
    rows = tables.run(estimates.approx_frequent_words)
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= 0.001 * total
    }
    for row in rows:
        assert row.total == total and counts[row.word] >= 0.0008 * total
        assert abs(row.n - counts[row.word]) <= 0.0001 * total


def test_approx_mean_pairwise_distance(tables):
    groups = {("class", label): points for label, points in tables.classes.items()}
    groups["all", None] = tables.features
    means = {key: brute.mean_distance(points) for key, points in groups.items()}
    assert index_by_key(tables.run(estimates.approx_mean_pairwise_distance), 2) == {
        key: (len(groups[key]), mean and pytest.approx(mean, rel=0.005))
        for key, mean in means.items()
    }


def test_approx_distance_quantiles(tables):
    rows = sorted(tables.run(estimates.approx_distance_quantiles))
    n = len(tables.features)
    percentiles = [1, 5, 25, 50, 75, 95, 99] if n > 1 else []
    assert [(row.pct, row.n_points) for row in rows] == [
        (pct, n) for pct in percentiles
    ]
    quantiles = np.array([row.dist for row in rows])
    assert (quantiles[1:] >= quantiles[:-1]).all()
    frac_below = frac_at_or_below = np.zeros(len(quantiles))
    for distances in brute.pair_distances(tables.features):
        frac_below = frac_below + (distances < quantiles[:, None]).sum(
            axis=1
        ) / math.comb(n, 2)
        frac_at_or_below = frac_at_or_below + (distances <= quantiles[:, None]).sum(
            axis=1
        ) / math.comb(n, 2)
    assert (frac_below <= np.divide(percentiles, 100) + 0.003).all()
    assert (frac_at_or_below >= np.divide(percentiles, 100) - 0.003).all()


def test_approx_cluster_silhouette(tables):
    clusters = brute.assign_clusters(tables.features, tables.probes)
    assert index_by_key(tables.run(estimates.approx_cluster_silhouette), 1) == {
        (probe_id,): (len(clusters[probe_id]), pytest.approx(score, abs=0.01))
        for probe_id, score in brute.silhouettes(tables.features, tables.probes).items()
    }

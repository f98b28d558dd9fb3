import itertools

import pytest

from tallyspan.plans import diversity, jobs
from tests.support import brute_force as brute


def make_scored_rows(points, ids, *extra_values):
    mean_dist = brute.mean_distance(brute.subset(points, ids))
    return [(rank, id_, *extra_values, mean_dist) for rank, id_ in enumerate(ids, 1)]


def test_maximize_diversity(tables):
    ids = brute.select_diverse_from_coreset(tables.embeddings, 8, 4)
    tables.check(diversity.maximize_diversity, make_scored_rows(tables.embeddings, ids))


def test_diversity_job(tables):
    points = tables.line_points
    ids = brute.select_diverse_from_coreset(points, 16, 64)
    tables.check(jobs.diversity_job, make_scored_rows(points, ids, len(points)))


def test_diverse_subset(tables):
    selected = brute.matching(tables.features, 9).items()
    tables.check(
        diversity.diverse_subset,
        [(rank, *item) for rank, item in enumerate(selected, 1)],
    )


def test_set_diverse_subset(tables):
    expected = [
        (set_id, *row)
        for set_id, k, points in tables.sets
        for row in make_scored_rows(points, brute.matching(points, k))
    ]
    tables.check(diversity.set_diverse_subset, expected)


def test_class_diverse_points(tables):
    expected = [
        (label, *pick)
        for label, points in tables.classes.items()
        for pick in enumerate(brute.select_diverse_from_coreset(points, 6, 16), 1)
    ]
    tables.check(diversity.class_diverse_points, expected)


def test_diversity_local_search(tables):
    rows = sorted(tables.run(diversity.diversity_local_search))
    ids = sorted({row.point_id for row in rows})
    assert len(ids) == min(10, len(tables.features))
    assert rows == [
        pytest.approx(row) for row in make_scored_rows(tables.features, ids)
    ]
    assert brute.best_swap_gain(tables.features, ids) <= 0.001


def test_diversity_sweep(tables):
    points, expected = tables.features, []
    for k, n_buckets in itertools.product((4, 8, 16), (16, 64, 256)):
        coreset_ids = brute.coreset(points, k, n_buckets)
        selected = brute.subset(points, brute.matching(points, k, coreset_ids))
        expected.append((k, n_buckets, len(coreset_ids), brute.mean_distance(selected)))
    tables.check(diversity.diversity_sweep, expected)


def test_diversity_method_comparison(tables):
    points, expected = tables.features, []
    ids_by_method = {
        "random": brute.sort_by_seeded_hash(points)[:16],
        "k_center": brute.centers(points, 16),
        "two_round": brute.select_diverse_from_coreset(points, 16, 64),
    }
    for method, ids in ids_by_method.items():
        selected = brute.subset(points, ids)
        min_dist = min(
            (row.min() for row in brute.pair_distances(selected)), default=None
        )
        expected.append((method, brute.mean_distance(selected), min_dist))
    tables.check(diversity.diversity_method_comparison, expected)


def test_coreset_merge(tables):
    timestamps = tables.column("feature_points", "point_id", "seen_at")
    date_by_id = {id_: ts and ts.date() for id_, ts in timestamps.items()}
    daily_points = brute.group_points(tables.features, date_by_id.get).values()
    coreset_ids = sorted(
        id_ for points in daily_points for id_ in brute.centers(points, 16)
    )
    selected = enumerate(brute.matching(tables.features, 16, coreset_ids), 1)
    tables.check(
        diversity.coreset_merge,
        [(i, id_, date_by_id[id_], len(coreset_ids)) for i, id_ in selected],
    )

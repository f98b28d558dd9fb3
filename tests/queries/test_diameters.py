import math

from tallyspan.plans import diameters, distances, jobs
from tests.support import brute_force as brute


def center_diameter(points, k):
    return brute.diameter(brute.subset(points, brute.centers(points, k)))


def test_diameter_sampled(tables):
    if tables.has_more_than(32, tables.features, diameters.diameter_sampled):
        tables.check(
            diameters.diameter_sampled, [brute.sampled_diameter(tables.features, 32)]
        )


def test_diameter_k_center(tables):
    points = tables.features
    if tables.has_more_than(8, points, diameters.diameter_k_center):
        id_a, id_b, dist = brute.farthest_pair(
            brute.subset(points, brute.centers(points, 8))
        )
        tables.check(diameters.diameter_k_center, [(dist, id_a, id_b)])


def test_diameter_sweep(tables):
    points = tables.features
    exact = brute.diameter(points)
    expected = [
        (k, brute.sampled_diameter(points, k)[0], center_diameter(points, k), exact)
        for k in (2, 4, 8, 16, 32)
        if k < len(points)
    ]
    assert all(
        exact / 2 <= estimate <= exact for row in expected for estimate in row[1:]
    )
    tables.check(diameters.diameter_sweep, expected)


def test_class_diameters(tables):
    expected = []
    for label, points in tables.classes.items():
        id_a, id_b, dist = brute.farthest_pair(points) or (None, None, 0.0)
        expected.append((label, len(points), dist, id_a, id_b))
    tables.check(diameters.class_diameters, expected)


def test_farthest_pair(tables):
    remaining_ids = sorted(
        set(tables.features) - set(brute.centers(tables.features, 4))
    )
    pair = brute.farthest_pair(tables.features, remaining_ids)
    tables.check(diameters.farthest_pair, [pair] if pair else [])


def test_farthest_neighbors(tables):
    ids = list(tables.features)
    vectors = brute.to_matrix(tables.features, ids)
    expected = []
    for index, id_ in enumerate(ids):
        sq_dists = brute.squared_distances(vectors, vectors[index])
        sq_dists[index] = -1
        farthest = (
            (ids[sq_dists.argmax()], math.sqrt(sq_dists.max()))
            if len(ids) > 1
            else (None, None)
        )
        expected.append((id_, *farthest))
    tables.check(distances.farthest_neighbors, expected)


def test_diameter_job(tables):
    points = tables.line_points
    if tables.has_more_than(16, points, jobs.diameter_job):
        expected = {
            "exact": brute.diameter(points),
            "sampled": brute.sampled_diameter(points, 16)[0],
            "k_center": center_diameter(points, 16),
        }
        tables.check(
            jobs.diameter_job, [(*item, len(points)) for item in expected.items()]
        )

from tallyspan.plans import centers, jobs
from tests.support import brute_force as brute


def test_density_clusters(tables):
    tables.check(centers.density_clusters, brute.density_clusters(tables.feed, 1, 4))


def test_isolated_points_job(tables):
    points = tables.line_points
    if not tables.has_more_than(8, points, jobs.isolated_points_job):
        return
    knn_distances = brute.knn_distances(points, 8)
    outlier_ids = set(
        sorted(points, key=lambda id_: (-knn_distances[id_], id_))[: len(points) // 100]
    )
    diameter = brute.diameter(brute.subset(points, sorted(points.keys() - outlier_ids)))
    expected = [
        (id_, knn_distances[id_], id_ in outlier_ids, diameter) for id_ in points
    ]
    tables.check(jobs.isolated_points_job, expected)

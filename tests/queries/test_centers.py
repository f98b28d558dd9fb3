import math

from tallyspan.plans import centers
from tests.support import brute_force as brute


def with_radii(picks):
    return [(rank, id_, radius) for rank, (id_, _, radius) in enumerate(picks, 1)]


def test_k_center(tables):
    if tables.has_more_than(32, tables.features, centers.k_center):
        tables.check(
            centers.k_center, with_radii(brute.get_first_picks(tables.features, 32))
        )


def test_k_center_extend(tables):
    init_kwargs = {
        "centers": list(tables.probes.values()),
        "first": min(tables.features, default=None),
    }
    picks = enumerate(brute.get_first_picks(tables.features, 16, **init_kwargs), 1)
    expected = [
        (i, id_, dist if i > 1 or tables.probes else None)
        for i, (id_, dist, _) in picks
    ]
    tables.check(centers.k_center_extend, expected)


def test_k_center_until_radius(tables):
    picks = []
    for pick in brute.traverse_farthest_first(tables.feed):
        picks.append(pick)
        if pick[2] <= picks[0][2] / 5:
            break
    tables.check(centers.k_center_until_radius, with_radii(picks))


def test_k_center_from_coreset(tables):
    points = tables.features
    ids = brute.centers(brute.subset(points, brute.coreset(points, 50, 64)), 50)
    radius = brute.covering_radius(points, ids)
    tables.check(
        centers.k_center_from_coreset, [(*pick, radius) for pick in enumerate(ids, 1)]
    )


def test_k_center_with_outliers(tables):
    points = tables.features
    if not tables.has_more_than(16, points, centers.k_center_with_outliers):
        return
    max_outliers = math.ceil(len(points) / 100)

    def get_sorted_distances(center_ids):
        return sorted(
            dist
            for _, dist in brute.nearest(
                points, brute.subset(points, center_ids)
            ).values()
        )

    rows = tables.run(centers.k_center_with_outliers)
    distances = get_sorted_distances([row.point_id for row in rows])
    radius = distances[-max_outliers - 1]
    assert len({row.point_id for row in rows}) == len(rows) == 16
    assert {(row.radius, row.n_outliers) for row in rows} == {
        (radius, sum(distances > radius))
    }
    assert sum(row.n_points for row in rows) + rows[0].n_outliers == len(points)
    assert radius <= get_sorted_distances(brute.centers(points, 16))[-max_outliers - 1]


def test_k_center_clusters(tables):
    points = tables.features
    if not tables.has_more_than(16, points, centers.k_center_clusters):
        return
    clusters = brute.assign_clusters(
        points, brute.subset(points, brute.centers(points, 16))
    )
    expected = []
    for rank, (center, members) in enumerate(clusters.items(), 1):
        distances = members.values()
        distance_stats = (
            (max(distances), sum(distances) / len(distances))
            if members
            else (None, None)
        )
        top_label_and_count = brute.top_label(map(tables.labels.get, members))
        expected.append(
            (rank, center, len(members), *distance_stats, *top_label_and_count)
        )
    tables.check(centers.k_center_clusters, expected)


def test_set_k_center(tables):
    expected = [
        (set_id, *pick)
        for set_id, k, points in tables.sets
        for pick in with_radii(brute.get_first_picks(points, k))
    ]
    tables.check(centers.set_k_center, expected)


def test_coreset(tables):
    expected = [
        (bucket, *pick)
        for bucket, points in brute.group_points(
            tables.features, lambda id_: id_ % 64
        ).items()
        for pick in enumerate(brute.centers(points, 16), 1)
    ]
    tables.check(centers.coreset, expected)


def test_weighted_coreset(tables):
    points_by_feed = brute.group_points(
        tables.feed, tables.column("point_feed", "point_id", "feed").get
    )
    expected = []
    for feed, points in points_by_feed.items():
        clusters = brute.assign_clusters(
            points, brute.subset(points, brute.centers(points, 32))
        )
        for rank, (id_, members) in enumerate(clusters.items(), 1):
            expected.append(
                (feed, rank, id_, len(members), max(members.values(), default=0.0))
            )
    tables.check(centers.weighted_coreset, expected)

import pytest

from tallyspan.plans import streams
from tests.support import brute_force as brute


def get_selected_ids(rows, k, points):
    ids = sorted({row.point_id for row in rows})
    assert len(ids) == min(k, len(points))
    assert sorted((row.slot, row.point_id) for row in rows) == list(enumerate(ids, 1))
    return ids


def test_stream_daily_diameter(tables):
    messages = [row for row in tables.rows("point_feed") if row["seen_at"]]
    group_keys = {
        row["point_id"]: (row["feed"], row["seen_at"].date()) for row in messages
    }
    exact = {
        key: brute.diameter(points)
        for key, points in brute.group_points(tables.feed, group_keys.get).items()
    }
    exact.pop(None, None)
    rows = tables.run(streams.stream_daily_diameter)
    assert len(rows) == len(exact) and {row[:2] for row in rows} == set(exact)
    assert all(0.98 * exact[row[:2]] <= row.diameter <= exact[row[:2]] for row in rows)


def test_stream_k_center(tables):
    points = tables.feed
    rows = tables.run(streams.stream_k_center)
    n_rows = sum(row["point_id"] in points for row in tables.rows("point_feed"))
    assert all(row.n_rows == n_rows for row in rows)
    baseline = brute.centers(points, 64, first=min(points, default=None))
    radius = brute.covering_radius(points, get_selected_ids(rows, 64, points))
    assert radius <= 1.5 * brute.covering_radius(points, baseline)


def test_stream_diversity(tables):
    points = tables.features
    rows = tables.run(streams.stream_diversity)
    mean_dist = brute.mean_distance(
        brute.subset(points, get_selected_ids(rows, 16, points))
    )
    assert all(row[2:] == (len(points), pytest.approx(mean_dist)) for row in rows)
    baseline = brute.subset(
        points, brute.centers(points, 16, first=min(points, default=None))
    )
    assert mean_dist is None or mean_dist >= 0.95 * brute.mean_distance(baseline)

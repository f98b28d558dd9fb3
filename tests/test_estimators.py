"""Accuracy tests for estimators and heuristics on point sets too large for exact results."""

import numpy as np
import pytest

from tallyspan.models import prototypes
from tallyspan.operators.estimates import (
    approx_distance_quantiles,
    approx_mean_distance,
)
from tallyspan.operators.outliers import k_center_with_outliers
from tallyspan.operators.silhouette import approx_silhouette
from tests.support import brute_force as brute
from tests.support.frames import make_df, collect_single_row, make_points_df


@pytest.fixture(scope="module", params=["bell", "two clumps", "far outliers"])
def points(request):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(9000, 2))
    if request.param == "two clumps":
        vecs[:3000] += 40
    if request.param == "far outliers":
        vecs[:3] *= 1e4
    return dict(enumerate(vecs.tolist()))


def test_mean_distance(spark, points):
    estimate = collect_single_row(approx_mean_distance(make_points_df(spark, points)))
    assert estimate == (
        len(points),
        pytest.approx(brute.mean_distance(points), rel=0.003),
    )


def test_distance_quantiles(spark, points):
    rows = approx_distance_quantiles(
        make_points_df(spark, points), [1, 50, 56, 99]
    ).collect()
    distances = np.concatenate(list(brute.pair_distances(points)))
    assert len(rows) == 4
    for row in rows:
        assert np.mean(distances <= row.dist) == pytest.approx(row.pct / 100, abs=0.002)


def test_silhouette(spark, points):
    centers = {0: [-1.5, 0.0], 1: [0.5, 0.0], 2: [0.0, -5.0]}
    scores_df = approx_silhouette(
        make_points_df(spark, points), make_points_df(spark, centers)
    )
    actual = dict(scores_df.select("center_id", "silhouette").collect())
    assert actual == pytest.approx(brute.silhouettes(points, centers), abs=0.01)


def test_silhouette_is_exact_with_tight_tolerance(spark):
    points = dict(enumerate(np.random.default_rng(8).standard_t(2, (6000, 2)).tolist()))
    centers = {0: [-1.0, 0.0], 1: [1.0, 0.0]}
    scores_df = approx_silhouette(
        make_points_df(spark, points), make_points_df(spark, centers), 4e-4
    )
    actual = dict(scores_df.select("center_id", "silhouette").collect())
    assert actual == pytest.approx(brute.silhouettes(points, centers))


def test_outliers_are_not_selected_as_centers(spark):
    rng = np.random.default_rng(4)
    means = 50 * np.repeat(np.eye(4), [3000, 600, 200, 90], axis=0)
    vecs = np.vstack([rng.uniform(means - 1, means + 1), rng.normal(0, 1e4, (80, 4))])
    centers = k_center_with_outliers(
        make_points_df(spark, vecs.tolist()), k=4, z=80
    ).collect()
    assert sorted(row.n_points for row in centers) == [90, 200, 600, 3000]
    assert centers[0].n_outliers == 80 and centers[0].radius < 3


def test_k_center_finds_small_clusters_among_many_outliers(spark):
    rng = np.random.default_rng(7)
    means = 100 * np.repeat(np.eye(16), [12_325] * 8 + [50] * 8, axis=0)
    vecs = np.vstack([rng.normal(means, 0.25), rng.normal(0, 1e4, (1000, 16))])
    centers = k_center_with_outliers(
        make_points_df(spark, vecs.tolist()), k=16, z=1000
    ).collect()
    assert sorted(row.n_points for row in centers) == [50] * 8 + [12_325] * 8
    # Using any point of each cluster as its center gives a radius of about 2.6.
    assert centers[0].radius < 1.25 * 2.6


def test_prototypes_classify_multimodal_classes(spark):
    rng = np.random.default_rng(6)
    corners = rng.integers(0, 2, (2000, 2))
    vecs = corners + rng.normal(0, 0.1, corners.shape)
    labels = corners.sum(axis=1) % 2
    rows = zip(range(2000), vecs.tolist(), map(str, labels))
    df = make_df(spark, rows, "id bigint, vec array<double>, label string")
    model = prototypes.fit(df.where("id < 1500"))
    predictions_df = prototypes.predict(df.where("id >= 1500"), model)
    assert predictions_df.where("predicted = label").count() >= 490

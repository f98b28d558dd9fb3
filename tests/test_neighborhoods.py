"""Tests for isolation and density clustering on point sets that span many boxes and cells."""

import numpy as np
import pytest

from tallyspan.operators import isolation
from tallyspan.operators.density import density_clusters
from tallyspan.operators.isolation import with_isolation
from tallyspan.operators.joins import join_lookup
from tests.support import brute_force as brute
from tests.support.frames import make_df, make_points_df
from tests.support.tables import assert_same_rows


def generate_skewed_points(dim):
    """Generate duplicates, a grid with ties, a dense cluster, heavy-tailed noise and outliers."""
    rng = np.random.default_rng(dim)
    parts = [
        np.zeros((400, dim)),
        rng.integers(5, 12, (150, dim)),
        np.full((6, dim), 1e20),
    ]
    parts += [rng.normal(-4, 0.05, (300, dim)), 2 * rng.standard_t(2, (500, dim))]
    return dict(enumerate(rng.permutation(np.vstack(parts)).tolist(), -700))


def test_isolation_across_boxes(spark, cramped):
    points = generate_skewed_points(3)
    result_df = with_isolation(make_points_df(spark, points), 8).select(
        "id", "isolation"
    )
    assert sorted(result_df.collect()) == sorted(brute.knn_distances(points, 8).items())


def test_isolation_lookup_join_scans_only_duplicated_vectors(spark, monkeypatch):
    lookup_dfs = []

    def spy_join_lookup(facts, lookup, *args, **kwargs):
        lookup_dfs.append(lookup)
        return join_lookup(facts, lookup, *args, **kwargs)

    monkeypatch.setattr(isolation, "join_lookup", spy_join_lookup)
    points = dict(enumerate([[1.0 + x * x, 2.0] for x in range(20)] + [[5.0, 2.0]] * 3))
    result_df = with_isolation(make_points_df(spark, points), 2).select(
        "id", "isolation"
    )
    assert sorted(result_df.collect()) == sorted(brute.knn_distances(points, 2).items())
    (lookup_df,) = lookup_dfs
    assert lookup_df.collect() == [([5.0, 2.0], 0.0)]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


@pytest.mark.parametrize("columns", [["vec", "id"], ["id", "label", "vec"]])
def test_isolation_preserves_duplicates_nulls_and_negative_zero(spark, columns):
    rows = [(1, [-0.0], "a"), (2, [3.0], None), (2, [3.0], None), (3, [7.0], "b")]
    points_df = make_df(
        spark, rows, "id bigint, vec array<double>, label string"
    ).select(columns)
    distances = {1: 3.0, 2: 0.0, 3: 4.0}
    expected = [repr((*row, distances[row.id])) for row in points_df.collect()]
    result_df = with_isolation(points_df, 1)
    assert result_df.columns == [*columns, "isolation"]
    assert sorted(repr(tuple(row)) for row in result_df.collect()) == sorted(expected)


def test_isolation_on_empty_input(spark):
    assert with_isolation(make_points_df(spark, []), 1).collect() == []


@pytest.mark.parametrize("dim, radius", [(2, 1.0), (3, 1.3)])
def test_density_clusters_on_skewed_points(spark, dim, radius):
    points = generate_skewed_points(dim)
    clusters_df = density_clusters(make_points_df(spark, points), dim, radius, 4)
    assert_same_rows(clusters_df.collect(), brute.density_clusters(points, radius, 4))


def test_merges_cells_connected_only_by_interior_points(spark, cramped):
    corner = np.array([[0.01, 0.49], [0.49, 0.01], [0.45, 0.45]])
    points = dict(enumerate(np.vstack([corner, 1.5 - corner]).tolist()))
    clusters_df = density_clusters(make_points_df(spark, points), 2, 1.0, 2)
    assert sorted(clusters_df.collect()) == [(id_, "core", 0, 6) for id_ in points]

"""Tests for the point-set operators on inputs small enough to verify by hand."""

import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import avg, concat, count, lit

from tallyspan.functions.vectors import distance, is_finite_vector, squared_distance
from tallyspan.operators import (
    diameter,
    diversity,
    matching,
    nearest,
    pairs,
    sampling,
    traversal,
)
from tallyspan.operators.points import filter_valid_points
from tests.support import brute_force as brute
from tests.support.frames import (
    make_df,
    collect_single_row,
    collect_ordered_ids,
    make_points_df,
)

POINTS_2D = [[0, 0], [3, 0], [0, 4], [3, 4], [1, 1], [12, 5], [6, 8], [9, 1]]


@pytest.fixture
def plane(spark):
    return make_points_df(spark, POINTS_2D)


def test_finite_vectors(spark):
    invalid_vecs = [[1.0, value] for value in (None, math.nan, math.inf, -math.inf)]
    points_df = make_points_df(spark, [[1.0, 1e308], [1.0], [], None, *invalid_vecs])
    checks = points_df.select(
        is_finite_vector("vec", 2), is_finite_vector("vec")
    ).collect()
    assert checks == [(True, True), (False, True)] + [(False, False)] * 6


def test_ml_vectors_are_accepted(spark):
    rows = [(1, Vectors.dense(1, 2)), (2, Vectors.sparse(2, {1: 5})), (3, None)]
    valid_df = filter_valid_points(
        spark.createDataFrame(rows, ["key", "features"]), "key", "features", 2
    )
    assert valid_df.collect() == [(1, [1.0, 2.0]), (2, [0.0, 5.0])]


def test_distance_functions_use_same_summation_order(spark):
    a = [1 / n for n in range(3, 23)]
    b = [math.sqrt(n) for n in range(20)]
    d2 = brute.squared_distances(brute.to_matrix({0: a}, [0]), b)[0]
    pair_df = make_df(spark, [(a, b)], "a array<double>, b array<double>")
    exprs = (
        squared_distance("a", "b"),
        squared_distance("a", "b", dim=20),
        distance("a", "b"),
    )
    assert collect_single_row(pair_df.select(*exprs)) == (d2, d2, math.sqrt(d2))


def test_diameter_and_mean_distance(plane):
    assert collect_single_row(diameter.diameter_exact(plane)) == (8, 13.0, 0, 5)
    assert collect_single_row(pairs.compute_pair_statistics(plane)) == (
        8,
        28,
        13.0,
        pytest.approx(6.733215),
    )
    stats_df = pairs.compute_pairwise_distances(plane).agg(count("*"), avg("dist"))
    assert collect_single_row(stats_df) == (28, pytest.approx(6.733215))


@pytest.mark.parametrize("n", [0, 1])
def test_fewer_than_two_points(plane, n):
    assert collect_single_row(diameter.diameter_exact(plane.limit(n))) == (
        n,
        0.0,
        None,
        None,
    )
    assert collect_single_row(pairs.compute_pair_statistics(plane.limit(n))) == (
        n,
        0,
        0.0,
        None,
    )
    assert matching.find_farthest_pair(plane.limit(n)).isEmpty()


def test_sampling_is_deterministic_per_seed(plane):
    assert collect_ordered_ids(sampling.sample_exact(plane, 99), "draw") == [
        0,
        7,
        3,
        4,
        6,
        2,
        5,
        1,
    ]
    reseeded_df = sampling.sample_exact(plane, 3, seed=7)
    assert (
        collect_ordered_ids(reseeded_df, "draw")
        == brute.sort_by_seeded_hash(range(8), 7)[:3]
    )
    assert collect_single_row(diameter.diameter_sampled(plane, 2)) == (13.0, 0, 5)


def test_k_center(plane):
    assert collect_ordered_ids(traversal.k_center(plane, 3)) == [0, 5, 6]
    assert collect_ordered_ids(traversal.k_center(plane, 3, first_id=4)) == [4, 5, 6]
    assert collect_single_row(diameter.diameter_k_center(plane, 1)) == (0.0, None, None)
    with pytest.raises(ValueError, match="no point"):
        traversal.k_center(plane, 3, first_id=99)


def test_nearest_center_and_covering_radius(plane):
    centers_df = plane.where("id in (4, 5, 6)")
    sizes_df = (
        nearest.assign_nearest_center(plane, centers_df).groupBy("center_id").count()
    )
    assert dict(sizes_df.collect()) == {4: 5, 5: 2, 6: 1}
    assert collect_single_row(
        nearest.find_farthest_points(plane, centers_df).select("id", "dist")
    ) == (7, 5.0)


@pytest.mark.parametrize(
    "k, ids, mean",
    [
        (1, [0], None),
        (3, [0, 5, 1], 8.76521),
        (4, [0, 5, 2, 7], 8.763969),
        (8, range(8), 6.733215),
    ],
)
def test_greedy_matching(plane, k, ids, mean):
    selected_df = matching.diverse_subset(plane, k)
    assert collect_ordered_ids(selected_df) == list(ids)
    assert selected_df.first().mean_distance == pytest.approx(mean)


def test_diversity_maximization_with_coreset(plane):
    coreset_df = traversal.coreset(plane, 3, n_buckets=2).sort("bucket", "pick")
    assert [row.id for row in coreset_df.collect()] == [0, 6, 2, 7, 3, 5]
    selected_df = diversity.maximize_diversity(plane, 3, n_buckets=2)
    assert collect_ordered_ids(selected_df) == [0, 5, 6]
    assert selected_df.first().mean_distance == pytest.approx(9.902735)


def test_coreset_includes_all_points_of_small_buckets(plane):
    assert traversal.coreset(plane, 3, n_buckets=4).count() == 8


def test_single_bucket_diversity_matches_k_center(plane):
    assert collect_ordered_ids(
        diversity.maximize_diversity(plane, 4, 1)
    ) == collect_ordered_ids(traversal.k_center(plane, 4))


@pytest.mark.parametrize(
    "vecs, ids",
    [([[0, 0], [1, 0], [0, 1], [1, 1]], [0, 3, 1]), ([[2, 2]] * 4, [0, 1, 2])],
)
def test_ties_are_broken_by_lowest_id(spark, vecs, ids):
    assert (
        collect_ordered_ids(
            traversal.k_center(make_points_df(spark, vecs), 3, first_id=0)
        )
        == ids
    )
    assert (
        collect_ordered_ids(matching.diverse_subset(make_points_df(spark, vecs), 3))
        == ids
    )


def test_selected_points_preserve_extra_columns(plane):
    named_df = plane.withColumn("name", concat(lit("p"), "id"))
    expected = {
        f"p{id_}"
        for id_ in brute.select_diverse_from_coreset(dict(enumerate(POINTS_2D)), 2, 2)
    }
    assert {
        row.name for row in diversity.maximize_diversity(named_df, 2, 2).collect()
    } == expected


@pytest.mark.parametrize("k", [-1, 0, 8, 9])
@pytest.mark.parametrize(
    "operator",
    [traversal.k_center, diameter.diameter_sampled, diameter.diameter_k_center],
)
def test_k_must_be_positive_and_less_than_point_count(plane, operator, k):
    with pytest.raises(ValueError, match="k must be"):
        operator(plane, k)


@pytest.mark.parametrize(
    "operator",
    [
        sampling.sample_exact,
        matching.diverse_subset,
        traversal.farthest_first,
        diversity.local_search,
    ],
)
def test_rejects_k_below_one(plane, operator):
    with pytest.raises(ValueError, match="k must be at least 1"):
        operator(plane, 0)

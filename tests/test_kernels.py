"""Test the NumPy kernels against brute force on inputs with ties, duplicates and extreme scales."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspan.kernels import distances, exchange, matching, sieve, traversal
from tallyspan.kernels.block import Block, to_matrix
from tests.support import brute_force as brute

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
k_values = st.integers(1, 9)
pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")


@st.composite
def point_sets(
    draw, sizes=st.integers(1, 200), scales=(1.0, 0.1, 1e-170, 1e150, 1e200)
):
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    shape = draw(sizes), draw(st.sampled_from([1, 2, 3, 20]))
    normal = rng.normal(size=shape)
    vecs = {
        "grid": rng.integers(0, 3, shape),
        "one spot": np.ones(shape),
        "heavy tails": rng.standard_cauchy(shape),
        "sphere": normal / np.linalg.norm(normal, axis=1, keepdims=True),
        "tight clumps far apart": normal + 1e9 * rng.integers(1, 4, (shape[0], 1)),
    }
    vecs = vecs[draw(st.sampled_from(list(vecs)))] * draw(st.sampled_from(scales))
    return dict(zip((3 * rng.permutation(shape[0]) - 50).tolist(), vecs.tolist()))


def make_block(points):
    return Block.of(
        pa.array([{"id": id_, "vec": vec} for id_, vec in points.items()])
    ).by_id()


def get_ids_at(points, indices):
    return [list(points)[index] for index in indices]


def kept(points, indices):
    return brute.subset(points, get_ids_at(points, indices))


def split_into_three_groups(points):
    return list(brute.group_points(points, lambda id_: id_ // 3 % 3).values())


def merge_groups(groups):
    return {id_: vec for group in groups for id_, vec in group.items()}


@property_test_settings
@given(point_sets(), st.booleans())
def test_nearest_and_farthest_match_brute_force_exactly(points, farthest):
    vecs = make_block(points).vecs
    exact_d2 = np.array([brute.squared_distances(vecs[::2], vec) for vec in vecs])
    indices, d2 = distances.find_nearest_or_farthest(vecs, vecs[::2], farthest)
    assert (
        indices == (exact_d2.argmax(axis=1) if farthest else exact_d2.argmin(axis=1))
    ).all()
    assert (d2 == exact_d2[np.arange(len(vecs)), indices]).all()


@property_test_settings
@given(point_sets(sizes=st.integers(2, 600)))
def test_pairwise_distance_sum_and_max(points):
    total, max_dist = distances.distance_sum_and_max(make_block(points).vecs, None)
    assert total == pytest.approx(
        sum(row.sum() for row in brute.pair_distances(points)), rel=1e-9
    )
    assert max_dist == brute.diameter(points)


@property_test_settings
@given(point_sets(), k_values)
def test_traversal(points, k):
    picks = brute.get_first_picks(points, k)
    indices, dists = traversal.traverse(make_block(points), k, picks[0][0])
    assert list(zip(get_ids_at(points, indices), dists, dists[1:])) == picks


@property_test_settings
@given(point_sets(), k_values)
def test_each_verification_round_confirms_another_center(points, k):
    expected, tentative_centers = brute.centers(points, k), None
    for n_verified in range(1, k + 1):
        candidates = merge_groups(
            kept(
                group,
                traversal.traversal_rivals(
                    make_block(group), k, expected[0], tentative_centers, 0
                ),
            )
            for group in split_into_three_groups(points)
        )
        picks = kept(
            candidates, traversal.traverse(make_block(candidates), k, expected[0])[0]
        )
        assert list(picks)[:n_verified] == expected[:n_verified]
        tentative_centers = make_block(picks)


@property_test_settings
@given(point_sets(), k_values)
def test_matching(points, k):
    indices, dists = matching.match(make_block(points), k)
    actual = itertools.zip_longest(get_ids_at(points, indices), dists)
    assert list(actual) == list(brute.matching(points, k).items())


@property_test_settings
@given(point_sets(), k_values)
def test_merged_tile_candidates_preserve_matching(points, k):
    groups = split_into_three_groups(points)
    candidates = [
        kept(group, matching.contenders(k, make_block(group))) for group in groups
    ]
    for a, b in itertools.combinations(groups, 2):
        candidates.append(
            kept(a | b, matching.contenders(k, make_block(a), make_block(b)))
        )
    assert list(brute.matching(merge_groups(candidates), k).items()) == list(
        brute.matching(points, k).items()
    )


def prune_points(points, k, budget):
    groups = split_into_three_groups(points)
    candidates = merge_groups(
        kept(group, sieve.outline(make_block(group), k, budget)) for group in groups
    )
    landmarks, pivots, center, lower_bound = sieve.frame(make_block(candidates), k)
    frame = (
        make_block(kept(candidates, landmarks)),
        make_block(kept(candidates, pivots)),
        center,
    )
    max_extents = np.max(
        [sieve.extents(make_block(group), *frame) for group in groups], axis=0
    )
    return merge_groups(
        kept(
            group,
            sieve.survivors(make_block(group), *frame, max_extents, lower_bound, k),
        )
        for group in groups
    )


@property_test_settings
@given(point_sets(), k_values, st.sampled_from([0, 40]))
def test_pruning_preserves_matching(points, k, budget):
    candidates = prune_points(points, k, budget)
    assert list(brute.matching(candidates, k).items()) == list(
        brute.matching(points, k).items()
    )


@pytest.mark.parametrize(
    "shape",
    [
        "bell",
        "square",
        "shell",
        "3 clumps",
        "16 clumps",
        "outlier",
        "outlier in 16-d",
        "copies",
    ],
)
def test_pruning_discards_most_points(shape):
    rng = np.random.default_rng(0)
    corners = np.array([[0, 0], [100, 0], [50, 87]])[rng.integers(0, 3, 30_000)]
    normal = rng.normal(size=(30_000, 3))
    directions = normal / np.linalg.norm(normal, axis=1, keepdims=True)
    vecs = {
        "shell": directions * rng.uniform(1, 1.1, (30_000, 1)),
        "bell": rng.normal(size=(30_000, 16)),
        "square": rng.random((30_000, 2)),
        "3 clumps": corners + rng.normal(size=(30_000, 2)),
        "16 clumps": rng.normal(50 * np.eye(16)[rng.integers(0, 16, 30_000)]),
        "outlier": np.vstack([rng.normal(size=(30_000, 3)), [1e6] * 3]),
        "outlier in 16-d": np.vstack([rng.normal(size=(30_000, 16)), [1e3] * 16]),
        "copies": corners * 1.0,
    }[shape]
    assert len(prune_points(dict(enumerate(vecs.tolist())), 8, 2500)) < 3000


@property_test_settings
@given(point_sets(scales=(1.0,)), k_values)
def test_swap_search_reaches_local_optimum(points, k):
    selected_ids = exchange.improve_by_swaps(
        make_block(points), k, None, 1e-4
    ).ids.tolist()
    assert len(set(selected_ids)) == min(k, len(points))
    assert brute.best_swap_gain(points, selected_ids) <= 1.001e-4


@property_test_settings
@given(point_sets(sizes=st.integers(5, 8), scales=(1.0,)), st.integers(2, 4))
def test_traversal_and_matching_are_2_approximations(points, k):
    subsets = list(itertools.combinations(points, k))
    block = make_block(points)
    radius = brute.covering_radius(
        points, get_ids_at(points, traversal.traverse(block, k, None)[0])
    )
    assert radius <= 2.000001 * min(
        brute.covering_radius(points, ids) for ids in subsets
    )
    mean = brute.mean_distance(kept(points, matching.match(block, k)[0]))
    assert 2.000001 * mean >= max(
        brute.mean_distance(brute.subset(points, ids)) for ids in subsets
    )


@pytest.mark.parametrize(
    "spoiled", [None, [], [1.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
)
def test_rejects_invalid_vectors(spoiled):
    with pytest.raises(ValueError, match="finite and of equal length"):
        to_matrix(pa.array([[1.0, 2.0], spoiled]))

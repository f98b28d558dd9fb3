"""Tests for code paths that only large or skewed inputs reach, triggered by low size limits."""

from collections import Counter
from contextlib import contextmanager
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    count,
    expr,
    lit,
    pmod,
    rand,
    size,
    spark_partition_id,
)

from tallyspan import settings
from tallyspan.models import k_means, naive_bayes
from tallyspan.operators import diameter, diversity, matching, nearest, pairs, traversal
from tallyspan.operators.joins import fits_broadcast, join_lookup
from tallyspan.operators.neighbors import find_farthest_neighbors
from tallyspan.operators.packing import pack_blocks, pack_tiles, packed
from tallyspan.operators.silhouette import approx_silhouette
from tallyspan.settings import configured
from tests.support import brute_force as brute
from tests.support.frames import (
    make_df,
    collect_single_row,
    collect_ordered_ids,
    get_physical_plan,
    make_points_df,
    count_shuffles,
)
from tests.support.tables import assert_same_rows


def generate_points(distribution, n=400):
    rng = np.random.default_rng(5)
    normal = rng.normal(size=(n, 24))
    vecs = {
        "grid": rng.integers(0, 6, (n, 2)).astype(float),
        "heavy tails": rng.standard_t(2, (n, 3)),
        "sphere": normal / np.linalg.norm(normal, axis=1, keepdims=True),
    }
    return dict(zip(range(-n, 2 * n, 3), vecs[distribution].tolist()))


def skewed_key(id_):
    """Map half of the ids to null, a quarter to one hot key, and the rest to many small groups."""
    return None if id_ % 2 else "hot" if id_ % 4 else str(id_ % 31)


def make_grouped_df(spark, points, key_fn=skewed_key):
    rows = [(key_fn(id_), id_, vec) for id_, vec in points.items()]
    return make_df(spark, rows, "key string, id bigint, vec array<double>")


@pytest.fixture
def small_blocks(spark):
    with configured(spark, {settings.BLOCK_ROWS: 64, settings.FAN_IN: 4}):
        yield


def test_hot_key_is_split_into_bounded_blocks(spark, small_blocks):
    blocks = pack_blocks(make_grouped_df(spark, generate_points("grid", 4000)), ["key"])
    sizes = [row[0] for row in blocks.table.select(size("points")).collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2 * 64


def test_blocks_of_high_dimensional_vectors_are_bounded_in_bytes(spark):
    points_df = spark.range(100).select("id", array_repeat(lit(1.0), 1000).alias("vec"))
    with configured(spark, {settings.BLOCK_BYTES: 80_000}), packed(
        points_df
    ) as in_place_blocks:
        for blocks in (in_place_blocks, pack_blocks(points_df)):
            assert collect_single_row(blocks.table.agg(F.max(size("points"))))[0] <= 20


@pytest.mark.parametrize("by", [[], ["key"]])
def test_few_large_groups_are_packed_without_shuffle(spark, small_blocks, by):
    points = generate_points("grid")
    with packed(
        make_grouped_df(spark, points, lambda id_: [None, "a"][id_ % 2]), by
    ) as blocks:
        assert "Exchange" not in get_physical_plan(blocks.table)
        ids = [row[0] for row in blocks.table.select("points.id").collect()]
    assert sorted(sum(ids, [])) == sorted(points) and max(map(len, ids)) <= 64
    assert not by or all(len({id_ % 2 for id_ in block}) == 1 for block in ids)


def count_points_per_task(blocks):
    sizes_df = blocks.table.select(
        spark_partition_id().alias("task"), size("points").alias("n")
    )
    return [row[1] for row in sizes_df.groupBy("task").sum("n").collect()]


@pytest.mark.parametrize("n_groups", [0, 2, 2000])
def test_packing_parallelism_scales_with_input_size(spark, tmp_path, n_groups):
    n = 40_000
    points_per_task = 2000
    path = str(tmp_path / "points")
    df = spark.range(n, numPartitions=1).select(
        "id", array(rand(1), rand(2)).alias("vec")
    )
    df.write.option("parquet.block.size", 4096).parquet(path)
    points_df, by = spark.read.parquet(path), []
    if n_groups:
        points_df = points_df.withColumn("key", pmod("id", n_groups))
        by = ["key"]
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    conf = {settings.BLOCK_ROWS: 16, "spark.tallyspan.taskBytes": 64 * points_per_task}
    with configured(spark, conf), packed(points_df, by) as blocks:
        point_counts = count_points_per_task(blocks)
        assert ("Exchange" in get_physical_plan(blocks.table)) == (n_groups > 2)
    assert sum(point_counts) == n and max(point_counts) < 2 * points_per_task
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_bytes


@pytest.mark.parametrize(
    "own, used", [("16m", "16m"), ("500", "500"), ("1GB", str(32 << 20))]
)
def test_file_split_size_is_never_increased(spark, own, used):
    with configured(spark, {settings.SPLIT_BYTES: own}):
        with settings.splits_of_at_most(spark, 32 << 20):
            assert spark.conf.get(settings.SPLIT_BYTES) == used
        assert spark.conf.get(settings.SPLIT_BYTES) == own


def test_diversity_sweep_packs_one_copy_of_points_at_a_time(
    spark, small_blocks, monkeypatch
):
    points = generate_points("heavy tails")
    ks = [2, 4]
    bucket_counts = [2, 3, 16]
    point_counts = []

    @contextmanager
    def spy_packed(*args):
        with packed(*args) as blocks:
            point_counts.append(sum(count_points_per_task(blocks)))
            yield blocks

    monkeypatch.setattr(traversal, "packed", spy_packed)
    sweep_df = diversity.diversity_sweep(
        make_points_df(spark, points), ks, bucket_counts
    )
    expected = []
    for k, n_buckets in product(ks, bucket_counts):
        coreset = brute.coreset(points, k, n_buckets)
        selected = brute.subset(points, brute.matching(points, k, coreset))
        expected.append((k, n_buckets, len(coreset), brute.mean_distance(selected)))
    assert_same_rows(sweep_df.collect(), expected)
    assert max(point_counts) == len(points)


@pytest.mark.parametrize("shape", ["grid", "sphere"])
def test_traversal_across_blocks(spark, small_blocks, shape):
    points = generate_points(shape)
    result_df = traversal.farthest_first(
        make_points_df(spark, points).repartition(3), 8
    ).sort("pick")
    assert result_df.select("id", "gap", "radius").collect() == brute.get_first_picks(
        points, 8
    )


def test_traversal_of_skewed_groups_without_broadcasts(spark, cramped):
    points = generate_points("grid")
    coreset_df = traversal.build_weighted_coreset(
        make_grouped_df(spark, points), 4, ["key"]
    )
    expected = [
        (key, id_, len(members))
        for key, group in brute.group_points(points, skewed_key).items()
        for id_, members in brute.assign_clusters(
            group, brute.subset(group, brute.centers(group, 4))
        ).items()
    ]
    assert_same_rows(coreset_df.select("key", "id", "weight").collect(), expected)


def test_target_radius_requiring_many_centers(spark):
    points = generate_points("sphere", 100)
    centers_df = traversal.select_centers_until_radius(
        make_points_df(spark, points).coalesce(1), shrink=5
    )
    assert collect_ordered_ids(centers_df) == brute.centers(points, 100)


def test_extend_centers_and_select_until_radius_across_blocks(spark, small_blocks):
    points = generate_points("heavy tails")
    initial_centers = [[0.0, 0.0, 0.0], [5.0, 5.0, 5.0]]
    points_df = make_points_df(spark, points)
    added_df = traversal.extend_centers(
        points_df, make_points_df(spark, initial_centers), 5
    )
    assert collect_ordered_ids(added_df) == brute.centers(
        points, 5, centers=initial_centers
    )
    radii = [radius for _, _, radius in brute.get_first_picks(points, 40)]
    n_centers = next(
        pick for pick, radius in enumerate(radii, 1) if radius <= radii[0] / 4
    )
    assert collect_ordered_ids(
        traversal.select_centers_until_radius(points_df, 4)
    ) == brute.centers(points, n_centers)


def test_diameter_sweep_across_blocks(spark, small_blocks):
    points = generate_points("heavy tails")
    expected = []
    for k in (2, 7):
        k_center_diameter = brute.diameter(
            brute.subset(points, brute.centers(points, k))
        )
        sampled_diameter = brute.sampled_diameter(points, k)[0]
        expected.append(
            (k, sampled_diameter, k_center_diameter, brute.diameter(points))
        )
    sweep_df = diameter.diameter_sweep(make_points_df(spark, points), [2, 7])
    assert_same_rows(sweep_df.collect(), expected)


def test_tiles_replicate_points_per_side_instead_of_per_block(spark, small_blocks):
    tiles_df = pack_tiles(make_points_df(spark, generate_points("grid", 40 * 64))).table
    sizes = [
        row[0]
        for row in tiles_df.selectExpr(
            "size(points) + ifnull(size(others), 0)"
        ).collect()
    ]
    assert count_shuffles(tiles_df) == 1
    assert sum(sizes) == 5 * 40 * 64 and max(sizes) < 1.2 * 2 * 8 * 64


@pytest.mark.parametrize("shape", ["grid", "heavy tails", "sphere"])
def test_matching_across_blocks(spark, small_blocks, shape):
    points = generate_points(shape)
    assert collect_ordered_ids(
        matching.diverse_subset(make_points_df(spark, points), 5)
    ) == list(brute.matching(points, 5))


def test_coreset_larger_than_one_block(spark, small_blocks):
    points = generate_points("grid")
    selected_df = diversity.maximize_diversity(
        make_points_df(spark, points), 6, n_buckets=32
    )
    assert collect_ordered_ids(selected_df) == brute.select_diverse_from_coreset(
        points, 6, 32
    )


def test_pairwise_operators_on_skewed_groups(spark, small_blocks):
    points = generate_points("sphere")
    points_df = make_grouped_df(spark, points)
    groups = brute.group_points(points, skewed_key).items()
    assert_same_rows(
        diameter.diameter_exact(points_df, ["key"])
        .select("key", "id_a", "id_b", "diameter")
        .collect(),
        [(key, *brute.farthest_pair(group)) for key, group in groups],
    )
    expected = [
        (key, len(group) * (len(group) - 1) // 2, brute.mean_distance(group))
        for key, group in groups
    ]
    stats_df = pairs.compute_pair_statistics(points_df, ["key"]).select(
        "key", "n_pairs", "mean_distance"
    )
    grouped_distances = pairs.compute_pairwise_distances(points_df, ["key"]).groupBy(
        "key"
    )
    assert_same_rows(stats_df.collect(), expected)
    assert_same_rows(grouped_distances.agg(count("*"), avg("dist")).collect(), expected)


def test_small_groups_alongside_large_group_packed_in_place(spark, small_blocks):
    points = generate_points("grid")
    key_fn = {2: "alone", 5: "two", 398: "two"}.get
    points_df = make_grouped_df(spark, points, key_fn)
    groups = brute.group_points(points, key_fn).items()
    assert_same_rows(
        matching.find_farthest_pair(points_df, ["key"]).collect(),
        [(key, *brute.farthest_pair(group)) for key, group in groups if len(group) > 1],
    )
    reference_fns = {
        matching.diverse_subset: brute.matching,
        traversal.farthest_first: brute.centers,
    }
    for operator, reference_fn in reference_fns.items():
        assert_same_rows(
            operator(points_df, 3, ["key"]).select("key", "pick", "id").collect(),
            [
                (key, *pick)
                for key, group in groups
                for pick in enumerate(reference_fn(group, 3), 1)
            ],
        )


def test_local_search_across_blocks(spark, small_blocks):
    points = generate_points("sphere")
    ids = collect_ordered_ids(
        diversity.local_search(make_points_df(spark, points), 6), "slot"
    )
    assert len(set(ids)) == 6 and brute.best_swap_gain(points, ids) <= 1e-4


def test_farthest_neighbors_across_multiple_shells(spark, small_blocks):
    points = generate_points("sphere")
    ids = list(points)
    vecs = brute.to_matrix(points, points)
    result_df = find_farthest_neighbors(make_points_df(spark, points)).select(
        "id", "far_id"
    )
    assert dict(result_df.collect()) == {
        i: ids[brute.squared_distances(vecs, points[i]).argmax()] for i in ids
    }


def test_centers_exceeding_broadcast_threshold(spark, cramped):
    points = generate_points("grid")
    centers = generate_points("grid", 300)
    input_dfs = make_points_df(spark, points), make_points_df(spark, centers)
    expected = [
        (id_, *assignment) for id_, assignment in brute.nearest(points, centers).items()
    ]
    assigned_df = nearest.assign_nearest_center(*input_dfs)
    assert_same_rows(assigned_df.select("id", "center_id", "dist").collect(), expected)
    grouped_distances = nearest.compute_cross_distances(*input_dfs).groupBy("id")
    nearest_df = grouped_distances.agg(
        expr("min_by(probe_id, (d2, probe_id))"), F.min("dist"), count("*")
    )
    assert_same_rows(nearest_df.collect(), [(*row, 300) for row in expected])


@pytest.mark.parametrize(
    "operator",
    [
        approx_silhouette,
        lambda *dfs: k_means.fit(*dfs, iterations=2).selectExpr(
            "id", "vec[0]", "vec[2]"
        ),
    ],
    ids=["silhouette", "k_means"],
)
def test_results_do_not_depend_on_broadcasts(spark, operator):
    points_df = make_points_df(spark, generate_points("heavy tails"))
    centers_df = points_df.where("id % 20 = 0")
    expected = operator(points_df, centers_df).collect()
    with configured(spark, {settings.BROADCAST_BYTES: 0}):
        assert_same_rows(operator(points_df, centers_df).collect(), expected)


def test_naive_bayes_with_many_labels_and_large_vocabulary(spark):
    training = [
        (f"w{n % 70} x{n % 3} " + "the " * 600, f"class {n % 70}") for n in range(100)
    ]
    texts = [f"w{n} x{n % 2} the" for n in range(70)] + ["unknown", "  ", None]
    model = naive_bayes.fit(make_df(spark, training, "text string, label string"))
    assert {row.frequent for row in model.words.collect()} == {True, False}
    documents_df = make_df(spark, enumerate(texts), "doc_id bigint, text string")
    with configured(spark, {settings.BROADCAST_BYTES: 10_000}):
        predictions_df = naive_bayes.predict(documents_df, model)
    score_fn = brute.train_naive_bayes(training)
    rows = predictions_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        scores = score_fn(row.text or " ")
        assert scores[row.predicted] == pytest.approx(max(scores.values()))


@pytest.mark.parametrize(
    "how, n_rows", [("inner", 4000), ("left", 6000), ("left_anti", 2000)]
)
def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(
    spark, cramped, how, n_rows
):
    facts_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, null, id) as key")
    lookup_df = facts_df.where("id = 0 or id % 3 = 1").selectExpr("key", "id as value")
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(facts_df, lookup_df, ["key"], "id", how)
        rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == len({row.id for row in rows}) == n_rows
    assert (
        max(Counter(row.task for row in rows if row.key is None).values(), default=0)
        < 1500
    )


def test_fits_broadcast_measures_bytes_not_rows(spark):
    with configured(spark, {settings.BROADCAST_BYTES: 5000}):
        assert fits_broadcast(spark.range(100))
        for wide_expr in (
            "repeat('x', 6000)",
            "array(struct(sequence(1, 700)))",
            "map(1, space(6000))",
        ):
            assert not fits_broadcast(
                spark.range(1).selectExpr(f"{wide_expr} as value")
            )


def test_iterative_operators_tolerate_loss_of_cache_and_shuffle_data(
    spark, small_blocks, monkeypatch
):
    points = generate_points("sphere")
    points_df = make_points_df(spark, points).repartition(3).distinct()
    jsc = spark.sparkContext._jsc
    original_checkpoint = type(points_df).checkpoint
    spark_env = jsc.sc().env()

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return checkpointed_df

    monkeypatch.setattr(
        type(points_df), "checkpoint", checkpoint_and_simulate_executor_loss
    )
    assert collect_ordered_ids(traversal.k_center(points_df, 5)) == brute.centers(
        points, 5
    )
    assert collect_single_row(
        matching.find_farthest_pair(points_df)
    ) == brute.farthest_pair(points)


def test_results_do_not_depend_on_optimizer_or_arrow_settings(spark, small_blocks):
    points = generate_points("heavy tails")
    conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.ansi.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.execution.arrow.useLargeVarTypes": True,
    }
    with configured(spark, conf):
        points_df = make_grouped_df(spark, points, lambda id_: "only")
        selected_df = diversity.maximize_diversity(
            points_df, 5, n_buckets=2, by=["key"]
        )
        assert collect_ordered_ids(selected_df) == brute.select_diverse_from_coreset(
            points, 5, 2
        )


def test_operators_unpersist_only_their_own_caches(spark, small_blocks):
    spark.catalog.clearCache()
    points_df = make_points_df(spark, generate_points("heavy tails")).persist()
    traversal.farthest_first(points_df, 2)
    k_means.fit(points_df, points_df.limit(2), 1)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 1
    assert points_df.storageLevel.useMemory
    points_df.unpersist()

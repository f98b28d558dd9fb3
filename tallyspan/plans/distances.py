"""Queries over the distances between points."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.operators import nearest, neighbors, pairs
from tallyspan.plans.inputs import (
    EMBEDDINGS_SQL,
    FEATURES_SQL,
    PROBES_SQL,
    SET_MEMBERS_SQL,
    embeddings,
    features,
    probes,
    read_set_members,
    squared_distance_sql,
)
from tallyspan.sources.tables import read_table

_D2_SQL = squared_distance_sql("a.vec", "b.vec")


def cross_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean and squared distance from every point to every probe."""
    distances = nearest.compute_cross_distances(
        features(spark, data_dir), probes(spark, data_dir)
    )
    return distances.selectExpr(
        "id as point_id", "probe_id", "d2 as squared_dist", "dist"
    )


CROSS_DISTANCES_SQL = f"""
    SELECT *, sqrt(squared_dist) AS dist
    FROM (SELECT id AS point_id, probe_id, {_D2_SQL} AS squared_dist
          FROM {FEATURES_SQL} a, {PROBES_SQL} b)"""


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest probe."""
    assignments = nearest.assign_nearest_center(
        features(spark, data_dir), probes(spark, data_dir)
    )
    return assignments.selectExpr("id as point_id", "center_id as probe_id", "dist")


NEAREST_CENTER_SQL = f"""
    SELECT point_id, first(probe_id ORDER BY squared_dist, probe_id) AS probe_id, min(dist) AS dist
    FROM ({CROSS_DISTANCES_SQL}) GROUP BY point_id"""


def farthest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 points farthest from their nearest probe. The first sets the covering radius."""
    farthest = nearest.find_farthest_points(
        features(spark, data_dir), probes(spark, data_dir), 100
    )
    return farthest.selectExpr("pos", "id as point_id", "center_id as probe_id", "dist")


FARTHEST_POINTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY dist DESC, point_id))::INT AS pos, *
    FROM ({NEAREST_CENTER_SQL}) QUALIFY pos <= 100"""


def farthest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's farthest neighbor, whose distance indicates how central the point is."""
    farthest = neighbors.find_farthest_neighbors(features(spark, data_dir))
    return farthest.withColumnRenamed("id", "point_id")


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise distances within each point set."""
    return pairs.compute_pairwise_distances(
        read_set_members(spark, data_dir), ["set_id"]
    )


PAIRWISE_DISTANCES_SQL = f"""
    SELECT set_id, a.id AS id_a, b.id AS id_b, sqrt({_D2_SQL}) AS dist
    FROM {SET_MEMBERS_SQL} a JOIN {SET_MEMBERS_SQL} b USING (set_id) WHERE a.id < b.id"""


def set_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact diameter and mean distance of each point set, including empty sets."""
    stats = pairs.compute_pair_statistics(read_set_members(spark, data_dir), ["set_id"])
    sets = read_table(spark, data_dir, "point_sets").select("set_id")
    return sets.join(stats.drop("n_pairs"), "set_id", "left").fillna(
        0, ["n_points", "diameter"]
    )


SET_SPREAD_SQL = f"""
    SELECT set_id, (SELECT count(*) FROM {SET_MEMBERS_SQL} m WHERE m.set_id = s.set_id) AS n_points,
           coalesce(max(dist), 0) AS diameter, avg(dist) AS mean_distance
    FROM point_sets s LEFT JOIN ({PAIRWISE_DISTANCES_SQL}) USING (set_id) GROUP BY s.set_id"""


def mean_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean pairwise distance (diversity) of all embeddings."""
    return pairs.compute_pair_statistics(embeddings(spark, data_dir)).drop("diameter")


EMBEDDING_PAIRS_SQL = f"""(
    SELECT a.id AS id_a, b.id AS id_b, {_D2_SQL} AS d2
    FROM {EMBEDDINGS_SQL} a JOIN {EMBEDDINGS_SQL} b ON a.id < b.id)"""

MEAN_PAIRWISE_DISTANCE_SQL = f"""
    SELECT (SELECT count(*) FROM {EMBEDDINGS_SQL}) AS n_points, count(*) AS n_pairs,
           avg(sqrt(d2)) AS mean_distance
    FROM {EMBEDDING_PAIRS_SQL}"""

"""Assign vectors to overlapping shards using hierarchical spherical k-means.

The number of levels grows with the number of vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    lit,
    size,
    struct,
)

from tallyspan.functions.randomness import random_bucket
from tallyspan.kernels.block import to_matrix
from tallyspan.llm.columns import elementwise_udf
from tallyspan.llm.proximity_graph import centroids, normalize_rows
from tallyspan.llm.tiling import collect_groups
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.ranking import get_top_k_rows
from tallyspan.workspace import store

# Maximum subclusters per split, and the approximate number of vectors sampled to fit each one.
MAX_BRANCHES = 256
SAMPLE_PER_BRANCH = 32

_ROUTING_BATCH_SIZE = 1024


def assign_shards(
    points: DataFrame,
    mean_rows: int,
    overlap: int,
    threshold: float,
    max_branches: int = MAX_BRANCHES,
) -> DataFrame:
    """Assign each point (``id``, ``weight``, ``vec``) to its ``overlap`` nearest shards.

    Returns one row per point and shard, adding ``shard``, the list of all the point's ``shards``,
    and a ``central`` flag. Central points are so close to the centroid that any two in a shard have
    a cosine similarity of at least ``threshold``. A central point is assigned to that shard only.
    Vectors of different dimensions never share a shard.
    """
    n_shards = overlap * points.count() / mean_rows
    n_levels = math.ceil(math.log(n_shards, max_branches)) if n_shards > overlap else 0
    # Triangle inequality: two vectors within half the threshold angle of the centroid are within
    # the full angle of each other.
    is_central = col("cosine") > math.cos(math.acos(threshold) / 2) + 1e-9
    assigned = points.withColumns(
        {"shard": size("vec").cast("long"), "cosine": lit(0.0)}
    )
    for levels_left in range(n_levels, 0, -1):
        replicas = overlap if levels_left == n_levels else 1
        n_branches = least(
            ceil((col("n") * replicas / mean_rows) ** (1 / levels_left)),
            lit(max_branches),
        )
        candidates = _split_shards(assigned, n_branches, overlap, threshold)
        nearest = get_top_k_rows(
            candidates, overlap, [desc("cosine"), "shard"], by=["id"]
        )
        any_central = F.max(is_central).over(Window.partitionBy("id")).alias("settled")
        assigned = nearest.select("*", any_central).where("pos = 1 or not settled")
        assigned = store(assigned.drop("pos", "settled"), "shard-members")
    shards = collect_list("shard").over(Window.partitionBy("id"))
    return assigned.withColumns({"shards": shards, "central": is_central}).drop(
        "cosine"
    )


def _split_shards(
    assigned: DataFrame, n_branches, overlap: int, threshold: float
) -> DataFrame:
    """Cluster a sample of each shard and return each member's ``overlap`` nearest subclusters."""

    def fit_centroids(shard: pa.Scalar) -> bytes:
        sample = normalize_rows(
            to_matrix(shard["members"].values.sort(by="id").field("vec"))
        )
        return centroids(sample, shard["k"].as_py(), threshold).tobytes()

    def route_block(block: pa.Scalar) -> list[tuple]:
        vecs = normalize_rows(to_matrix(block["members"].values.field("vec")))
        cosines = (
            vecs @ np.frombuffer(block["centers"].as_py()).reshape(-1, vecs.shape[1]).T
        )
        nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
        row_indices = np.repeat(np.arange(len(vecs)), nearest.shape[1])
        candidates = row_indices, nearest.ravel(), cosines[row_indices, nearest.ravel()]
        return list(zip(*(column.tolist() for column in candidates)))

    sizes = assigned.groupBy("shard").agg(
        count("*").alias("n"), F.min("id").alias("first")
    )
    sizes = store(sizes.withColumn("k", n_branches), "shard-sizes")
    members = join_lookup(
        assigned, sizes, ["shard"], "id", sizes=sizes.select("shard", "n")
    )
    is_sampled = (
        random_bucket(ceil(col("n") / col("k") / SAMPLE_PER_BRANCH), "id", "shard") == 0
    )
    samples = collect_groups(
        members.where(is_sampled | expr("id = first")), ["shard", "k"], "id", "vec"
    )
    centroids_col = elementwise_udf(fit_centroids, "binary")(
        struct("members", "k")
    ).alias("centers")
    shard_centroids = store(samples.select("shard", centroids_col), "shard-centroids")

    members = members.withColumn(
        "block", random_bucket(ceil(col("n") / _ROUTING_BATCH_SIZE), "id")
    )
    blocks = collect_groups(members, ["shard", "block"], "id", "weight", "vec")
    route_udf = elementwise_udf(
        route_block, "array<struct<row: int, branch: int, cosine: double>>"
    )
    candidates = join_lookup(blocks, shard_centroids, ["shard"], "block").select(
        "shard", "members", route_udf(struct("members", "centers")).alias("offers")
    )
    return candidates.selectExpr("""inline(transform(offers, offer -> struct(
            members[offer.row].id as id, members[offer.row].weight as weight,
            members[offer.row].vec as vec,
            xxhash64(shard, offer.branch) as shard, offer.cosine as cosine)))""")

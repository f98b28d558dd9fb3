"""Exact distance from every point to its m-th nearest neighbor, for low-dimensional data.

Identical vectors are deduplicated into one weighted site, and a k-d tree fitted on a sample
partitions the space into boxes. Searching a site's own block gives an upper bound on its distance.
Other blocks are searched only when they overlap that radius. The sample affects performance but
never the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit

from tallyspan.functions.randomness import random_bucket
from tallyspan.kernels.block import Block, block_udf, to_matrix
from tallyspan.kernels.kd_tree import Boxes, knn_squared_distances
from tallyspan.operators.joins import (
    join_compute_heavy,
    join_lookup,
    get_shuffle_partitions,
)
from tallyspan.operators.packing import pack_blocks
from tallyspan.operators.points import get_dimension
from tallyspan.operators.ranking import get_top_k_rows
from tallyspan.settings import configured, get_limits, require_at_least
from tallyspan.workspace import store

_BOX_ROWS = 1024
_SAMPLE_PER_BOX = 16
# With more concurrent writers than flag values, Spark can partition by the flag without sorting.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def with_isolation(points: DataFrame, m: int) -> DataFrame:
    """Add ``isolation``, the distance from each point to its m-th nearest neighbor.

    Duplicates count as neighbors. The distance is infinite with fewer than ``m`` other points.
    """
    require_at_least(1, m=m)
    spark = points.sparkSession
    site_aggs = F.min("id").alias("id"), count("*").alias("n")
    sites = points.groupBy("vec").agg(*site_aggs)
    observation = Observation()
    sites = store(sites.observe(observation, count("*").alias("n_sites")), "sites")
    box_rows = max(2 * m, min(_BOX_ROWS, get_limits(spark).block_rows))
    boxes = _fit_boxes(sites, observation.get["n_sites"], box_rows)

    @arrow_udf("bigint")
    def assign_box(vecs: pa.Array) -> pa.Array:
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.array(boxes.within(to_matrix(vecs), np.zeros(len(vecs)))[1])

    def query_knn(queries: Block, targets: Block) -> np.ndarray:
        # A site's weight includes the query point itself, so request one extra neighbor.
        return knn_squared_distances(
            queries.vecs, targets.vecs, targets.field("n").to_numpy(), m + 1
        )

    def compute_upper_bounds(block: Block):
        block = block.as_given()
        d2 = query_knn(block, block)[:, -1]
        rows, box_ids = boxes.within(block.vecs, d2)
        return d2, np.split(box_ids[np.argsort(rows)], np.bincount(rows).cumsum()[:-1])

    def find_closer_neighbors(queries: Block, targets: Block):
        d2 = query_knn(queries, targets)
        rows, cols = np.nonzero(d2 < queries.field("d2").to_numpy()[:, None])
        return queries.ids[rows], d2[rows, cols]

    blocks = store(
        pack_blocks(
            sites.withColumn("box", assign_box("vec")), ["box"], 4 * box_rows
        ).table,
        "boxes",
    )
    bounds = block_udf(
        compute_upper_bounds, "d2 array<double>, reached array<array<bigint>>"
    )("points")
    repartitioned = blocks.repartition(get_shuffle_partitions(spark), "group", "block")
    site_bounds = repartitioned.withColumn("found", bounds).selectExpr(
        "n_blocks",
        "inline(arrays_zip(points.id, points.vec, points.n, found.d2, found.reached))",
    )
    site_bounds = site_bounds.toDF("n_blocks", "id", "vec", "n", "d2", "reached")
    site_bounds = _store_partitioned_by_flag(
        site_bounds, "bounds", "unsure", expr("n_blocks > 1 or size(reached) > 1")
    )

    unresolved = site_bounds.where("unsure")
    query_blocks = pack_blocks(
        unresolved.selectExpr("id", "vec", "d2", "explode(reached) as box"), ["box"]
    ).table
    target_blocks = blocks.selectExpr("group", "points as hosts")
    joined = join_compute_heavy(query_blocks, target_blocks, ["group"], len(boxes.axes))
    closer_neighbors = block_udf(
        find_closer_neighbors, "id array<bigint>, d2 array<double>"
    )("points", "hosts")
    candidates = joined.select(closer_neighbors.alias("found")).selectExpr(
        "inline(arrays_zip(found.id, found.d2))"
    )
    ranked = get_top_k_rows(candidates.toDF("id", "better"), m + 1, ["better"], ["id"])
    refined = site_bounds.join(ranked.where(col("pos") == m + 1), "id", "left")
    site_distances = refined.selectExpr(
        "id", "vec", "n", "sqrt(ifnull(better, d2)) as isolation"
    )
    return _propagate_to_points(site_distances, points)


def _propagate_to_points(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Propagate each site's ``isolation`` to its points, joining only where necessary.

    A join is needed if the site represents duplicates, the points have extra columns, or a
    coordinate is zero (grouping drops its sign). Otherwise the site row is used directly.
    """
    has_extra_columns = bool(points.drop("id", "vec").columns)
    needs_join = expr("n > 1 or array_contains(vec, 0)") | lit(has_extra_columns)
    sites = _store_partitioned_by_flag(sites, "isolation", "differs", needs_join)
    sites_to_join = sites.where("differs")
    lookup = sites_to_join.select("vec", "isolation")
    sizes = sites_to_join.select("vec", "n")
    joined = join_lookup(points, lookup, ["vec"], "id", sizes=sizes)
    return (
        joined
        if has_extra_columns
        else joined.union(sites.where("not differs").select(joined.columns))
    )


def _store_partitioned_by_flag(
    rows: DataFrame, purpose: str, name: str, flag: Column
) -> DataFrame:
    """Store ``rows`` partitioned by ``flag`` so that filters on it can use partition pruning."""
    with configured(rows.sparkSession, _CONCURRENT_WRITER_CONF):
        return store(rows.withColumn(name, flag), purpose, [name])


def _fit_boxes(sites: DataFrame, n_sites: int, box_rows: int) -> Boxes:
    """Fit boxes of about ``box_rows`` sites, or larger ones if needed to cap the sample size."""
    max_sample_rows = max(
        1 << 12,
        get_limits(sites.sparkSession).broadcast_bytes // (8 * get_dimension(sites)),
    )
    depth = min(
        n_sites // box_rows, max_sample_rows // (2 * _SAMPLE_PER_BOX)
    ).bit_length()
    stride = max(1, n_sites // (_SAMPLE_PER_BOX << depth))
    sample = sites.where(random_bucket(stride, "id") == 0).select("vec").toArrow()
    with np.errstate(over="ignore"):
        return Boxes.fit(to_matrix(sample["vec"].combine_chunks()), depth)

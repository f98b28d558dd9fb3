"""Connected components by recursive graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tallyspan.kernels.components import component_roots
from tallyspan.operators.joins import join_salted
from tallyspan.settings import get_limits
from tallyspan.workspace import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (lowest reachable id) for each node connected to another.

    ``edges`` has the bigint columns ``a`` and ``b``. Edges are hash-partitioned on both endpoints,
    so high-degree nodes do not cause skew. Each task contracts the components within its
    partition, and the resulting smaller graph is solved recursively.
    """
    limits = get_limits(edges.sparkSession)
    edges = store(edges.select("a", "b").where("a != b").distinct(), "links")
    n_edges = edges.count()
    n_partitions = -(-n_edges // (limits.block_rows * limits.fan_in))
    if n_partitions <= 1:
        ranked_edges = edges.selectExpr("a", "b", "a as rank_a", "b as rank_b")
        return _merge_within_partitions(ranked_edges.coalesce(1)).toDF(
            "id", "component"
        )

    # Random ranks shrink any graph by a constant factor per round. Ranking by id would shrink a
    # path graph by only one node per round.
    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(endpoint, lit(n_edges)) for endpoint in "ab"}
    )
    local_roots = store(
        _merge_within_partitions(ranked_edges.repartition(n_partitions, "a", "b")),
        "stars",
    )
    min_rank_root = min_by("root", xxhash64("root", lit(n_edges)))
    parents = store(
        local_roots.groupBy("id").agg(min_rank_root.alias("parent")), "parents"
    )
    parent_root_edges = (
        local_roots.join(parents, "id")
        .select(col("parent").alias("a"), "root")
        .distinct()
    )
    parent_components = connected_components(
        join_salted(parent_root_edges, parents.toDF("root", "b"), ["root"], "a")
    )

    assignments = join_salted(
        parents, parent_components.toDF("parent", "top"), ["parent"], "id", "left"
    )
    assignments = store(
        assignments.select("id", coalesce("top", "parent").alias("top")), "components"
    )
    component_ids = assignments.groupBy("top").agg(F.min("id").alias("component"))
    return store(
        join_salted(assignments, component_ids, ["top"], "id").drop("top"), "components"
    )


def _merge_within_partitions(ranked_edges: DataFrame) -> DataFrame:
    """Map each node to ``root``, the lowest-ranked node in its partition-local component."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        a, b, *ranks = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        ids, first_indices, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.concatenate(ranks)[first_indices], kind="stable")
        ids = ids[rank_order]
        endpoints = np.argsort(rank_order)[endpoints]
        roots = component_roots(len(ids), endpoints[: len(a)], endpoints[len(a) :])
        yield pa.record_batch({"id": ids, "root": ids[roots]})

    return ranked_edges.mapInArrow(merge_partition, "id bigint, root bigint")

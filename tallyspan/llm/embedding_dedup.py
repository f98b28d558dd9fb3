"""Find near-duplicate embeddings by range search in a robust-pruned proximity graph.

Identical vectors are deduplicated first. The distinct vectors are assigned to overlapping cluster
shards, a graph is built per shard, and each vector's adjacency lists are merged. Every vector is
then queried in each of its shards, and the candidates are verified in double precision. Tasks
return counts and spanning forests, never pairs. A brute-force audit measures recall, and the search
is retried with wider settings if it is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    isnotnull,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.functions.vectors import is_finite_vector
from tallyspan.kernels.block import to_matrix
from tallyspan.kernels.components import component_roots
from tallyspan.llm.cluster_shards import MAX_BRANCHES, assign_shards
from tallyspan.llm.columns import deduplicate_by_id
from tallyspan.llm.proximity_graph import Graph, in_range, normalize_rows
from tallyspan.llm.tiling import assign_chunks, with_tiles
from tallyspan.operators.components import connected_components
from tallyspan.operators.joins import join_lookup, join_salted, get_shuffle_partitions
from tallyspan.settings import require_at_least
from tallyspan.workspace import store

_AUDIT_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building, searching and auditing the index.

    A shard with more than ``shard_rows`` vectors is split into chunks, and its vectors are queried
    against all of them. The audit compares ``audit_rows`` sampled vectors with all others. While
    recall is below ``min_recall``, the search is retried with ``overlap`` and ``beam`` doubled, up
    to ``attempts`` runs in total.
    """

    shard_rows: int = 2048
    overlap: int = 3
    branches: int = MAX_BRANCHES
    degree: int = 24
    beam: int = 24
    audit_rows: int = 2048
    min_recall: float = 0.95
    attempts: int = 3

    def __post_init__(self):
        require_at_least(
            2, shard_rows=self.shard_rows, branches=self.branches, degree=self.degree
        )
        require_at_least(1, overlap=self.overlap, beam=self.beam)
        require_at_least(1, audit_rows=self.audit_rows, attempts=self.attempts)


def embedding_near_duplicates(
    rows: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns each vector's integer id, ``n_links``, ``component_id``, ``kept`` and
    ``audited_recall``. Two vectors are linked if the search finds the pair and their cosine
    similarity is at least ``threshold``. There are no false positives, and each link counts for
    both vectors. ``component_id`` is the lowest id in the component, and that row is kept.
    ``audited_recall`` is the same in every row, and may still be below the target after the last
    attempt.

    Null, empty and zero vectors are never linked, nor are vectors with a null or non-finite
    element, or vectors of different dimensions. Rows are deduplicated by id, keeping the vector
    that sorts last. A row with a null id is kept and has no component. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    vectors = rows.select(col(id_column).cast("long"), vector_column).toDF("id", "vec")
    vectors = deduplicate_by_id(vectors, "vec")
    is_nonzero = (array_max("vec") != 0) | (array_min("vec") != 0)
    is_valid = isnotnull("id") & is_finite_vector("vec") & is_nonzero
    aggregates = F.min("id").alias("id"), count("*").alias("weight")
    points = store(
        vectors.where(is_valid).groupBy("vec").agg(*aggregates), "distinct-vectors"
    )

    true_counts = store(
        _count_true_links(points, threshold, settings.audit_rows), "audited-vectors"
    )
    for _ in range(settings.attempts):
        matches = store(
            _search(_build_index(points, threshold, settings), threshold, settings),
            "found",
        )
        found_counts = matches.groupBy("id").agg(F.sum("n_links").alias("n_found"))
        if (recall := _recall(true_counts, found_counts)) >= settings.min_recall:
            break
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )

    components = connected_components(matches.selectExpr("id as a", "root as b"))
    points_with_counts = points.join(found_counts, "id", "left")
    point_results = points_with_counts.join(components, "id", "left").selectExpr(
        "vec",
        "ifnull(n_found, 0) + weight - 1 as n_links",
        "ifnull(component, id) as component",
    )
    sizes = points.selectExpr("vec", "weight as n")
    valid_results = join_salted(
        vectors.where(is_valid), point_results, ["vec"], "id", sizes=sizes
    ).drop("vec")
    all_results = valid_results.union(
        vectors.where(~is_valid).select("id", lit(0), "id")
    )
    output = all_results.select("*", expr("id <=> component"), lit(recall))
    return output.toDF(id_column, "n_links", "component_id", "kept", "audited_recall")


def _build_index(
    points: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per point and shard, with ``neighbours`` merged across its shard graphs."""

    def build_graph(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("id")
        graph = Graph.build(
            _unit_vectors(chunk), threshold, settings.degree, settings.beam
        )
        ids = chunk["id"].to_numpy()
        edge_mask = graph.edges >= 0
        offsets = np.append(0, edge_mask.sum(axis=1).cumsum())
        neighbours = pa.ListArray.from_arrays(offsets, ids[graph.edges[edge_mask]])
        is_medoid = np.isin(ids, ids[graph.entries])
        return pa.table(
            [*chunk.columns, neighbours, is_medoid], schema=to_arrow_schema(schema)
        )

    shard_args = (
        settings.shard_rows // 2,
        settings.overlap,
        threshold,
        settings.branches,
    )
    members = assign_shards(points, *shard_args)
    sizes = members.groupBy("shard").agg(
        count("*").alias("n"), count_if("central").alias("n_central")
    )
    members = join_lookup(members, store(sizes, "shard-sizes"), ["shard"], "id")
    chunks = assign_chunks(
        members, col("central"), col("n_central"), settings.shard_rows
    )
    chunks = chunks.drop("n", "n_central", "central")
    schema = chunks.selectExpr(
        "*", "array(id) neighbours", "true is_medoid"
    ).schema.toNullable()
    graphs = _repartition_by_key(chunks, "shard", "piece").applyInArrow(
        build_graph, schema
    )
    adjacency_lists = collect_list("neighbours").over(Window.partitionBy("id"))
    merged_neighbours = sort_array(array_distinct(flatten(adjacency_lists)))
    return store(graphs.withColumn("neighbours", merged_neighbours), "graph")


def _search(index: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Search the index, returning ``id``, a partial ``n_links`` and a local component ``root``."""

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("id"), threshold, settings.beam)

    tiles = _repartition_by_key(with_tiles(index), "shard", "low", "high")
    tile_results = tiles.applyInArrow(search, "id bigint, n_links bigint, root bigint")
    # The core of an oversized shard is a clique: every pair of its members meets the threshold.
    core = index.where("piece >= n_outer").select("id", "weight", "shard")
    cliques = core.groupBy("shard").agg(
        F.sum("weight").alias("total"), F.min("id").alias("root")
    )
    clique_members = join_lookup(core, cliques, ["shard"], "id")
    return tile_results.union(clique_members.selectExpr("id", "total - weight", "root"))


def _search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Query the graph of the tile's ``high`` chunk with the vectors of its ``low`` chunk."""
    ids, weights, chunk_ids = (
        tile[name].to_numpy() for name in ("id", "weight", "piece")
    )
    shard, low, high = (tile[name][0].as_py() for name in ("shard", "low", "high"))
    queries = np.flatnonzero(chunk_ids == low)
    nodes = np.flatnonzero(chunk_ids == high)
    vecs = _unit_vectors(tile)
    links = np.zeros((len(queries), len(nodes)), bool)
    if links.size:
        node_rows = tile.take(nodes)
        entry_points = np.flatnonzero(node_rows["is_medoid"].to_numpy())
        graph = Graph(
            vecs[nodes], _local_edges(node_rows), entry_points, threshold, beam_width
        )
        candidates = graph.range_search(vecs[queries], own=low == high)
        candidates = (
            np.triu(candidates | candidates.T, 1) if low == high else candidates
        )
        links = in_range(vecs[queries], vecs[nodes], candidates, threshold)

    # To avoid double counting, a pair that shares several shards counts only in the lowest one.
    shards = tile["shards"].combine_chunks()
    row_indices = pc.list_parent_indices(shards).to_numpy()
    shard_ids = shards.flatten().to_numpy()
    for lower_shard in np.unique(shard_ids[shard_ids < shard]):
        in_lower_shard = np.isin(
            np.arange(len(ids)), row_indices[shard_ids == lower_shard]
        )
        links[np.ix_(in_lower_shard[queries], in_lower_shard[nodes])] = False

    i, j = np.nonzero(links)
    src = queries[i]
    dst = nodes[j]
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, weights[dst])
    np.add.at(n_links, dst, weights[src])
    roots = ids[component_roots(len(ids), src, dst)]
    return pa.table({"id": ids, "n_links": n_links, "root": roots}).filter(n_links > 0)


def _local_edges(chunk: pa.Table) -> np.ndarray:
    """Convert merged adjacency lists to row indices, dropping edges that leave the chunk.

    The chunk must be sorted by id.
    """
    ids = chunk["id"].to_numpy()
    adjacency = chunk["neighbours"].combine_chunks()
    src = pc.list_parent_indices(adjacency).to_numpy()
    dst_ids = adjacency.flatten().to_numpy()
    is_local = np.isin(dst_ids, ids)
    src = src[is_local]
    dst = np.searchsorted(ids, dst_ids[is_local])
    slots = np.arange(len(src)) - np.searchsorted(src, src)
    edges = np.full((len(ids), slots.max(initial=0) + 1), -1)
    edges[src, slots] = dst
    return edges


def _count_true_links(
    points: DataFrame, threshold: float, audit_rows: int
) -> DataFrame:
    """Count each sampled point's links (``n_true``) by brute force, omitting points with none."""
    sample = points.orderBy(xxhash64("id", lit(DEFAULT_SEED)), "id").limit(audit_rows)
    sample_groups = _group_by_dimension(sample.toArrow())
    queries = {
        vecs.shape[1]: (group["id"].to_numpy(), vecs) for group, vecs in sample_groups
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            dim: np.zeros(len(ids), np.int64) for dim, (ids, _) in queries.items()
        }
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK_SIZE):
                for block, vecs in _group_by_dimension(
                    pa.table(batch.slice(start, _AUDIT_BLOCK_SIZE))
                ):
                    if vecs.shape[1] in queries:
                        ids, query_vecs = queries[vecs.shape[1]]
                        i, j = np.nonzero(query_vecs @ vecs.T >= threshold)
                        not_self = ids[i] != block["id"].to_numpy()[j]
                        np.add.at(
                            totals[vecs.shape[1]],
                            i,
                            block["weight"].to_numpy()[j] * not_self,
                        )
        for dim, (ids, _) in queries.items():
            yield pa.record_batch({"id": ids, "n": totals[dim]}).filter(totals[dim] > 0)

    partial_counts = points.mapInArrow(count_links, "id bigint, n bigint")
    return partial_counts.groupBy("id").agg(F.sum("n").alias("n_true"))


def _recall(true_counts: DataFrame, found_counts: DataFrame) -> float:
    """Return the lower of micro-averaged (over links) and macro-averaged (over points) recall."""
    audited = true_counts.join(found_counts, "id", "left").fillna(0, "n_found")
    recall_expr = "least(sum(n_found) / sum(n_true), avg(n_found / n_true), 1d)"
    return audited.selectExpr(recall_expr).first()[0]


def _group_by_dimension(points: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group points by vector dimension and yield each group with its unit vectors."""
    dims = pc.list_value_length(points["vec"])
    for dim in pc.unique(dims):
        group = points.filter(pc.equal(dims, dim))
        yield group, _unit_vectors(group)


def _unit_vectors(points: pa.Table) -> np.ndarray:
    return normalize_rows(to_matrix(points["vec"].combine_chunks()))


def _repartition_by_key(df: DataFrame, *keys: str):
    """Group by ``keys`` with a fixed partition count, for small but compute-heavy groups."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)

"""Near-duplicate detection with a chosen-path set similarity join (Christiani et al., ICDE 2018).

1. Sketch each text once, and keep one representative document per distinct shingle set.
2. In each of several independent LSH trees, split documents on MinHash values chosen per node,
   until a node is small or consists mostly of a cluster similar to one member. Prune members of
   small nodes whose sketches are not similar to any other in the node.
3. Verify those clusters in a linear number of *candidate groups*, which links most near-duplicates.
4. Within each leaf, compare all pairs of documents that are not yet connected: first by sketch,
   then in a second round of candidate groups where the sketches are similar.

A candidate group (the ``trial`` column) is a few megabytes of texts whose full shingle sets are
compared in one task. It yields a spanning forest, so pairs are never materialized as rows.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyspan.functions.randomness import DEFAULT_SEED, random_bucket
from tallyspan.kernels.components import component_roots
from tallyspan.llm import minhash
from tallyspan.llm.columns import (
    elementwise_udf,
    exact_ratio,
    deduplicate_by_id,
    to_utf8_bytes,
)
from tallyspan.llm.minhash import MinHash
from tallyspan.llm.tiling import collect_groups, assign_chunks, with_tiles
from tallyspan.operators.components import connected_components
from tallyspan.operators.joins import (
    broadcast_if_small,
    join_lookup,
    join_salted,
    get_shuffle_partitions,
)
from tallyspan.settings import require_at_least
from tallyspan.workspace import store

# A candidate group consists of one or two blocks of about this many bytes of text.
_BLOCK_BYTES = 1 << 20
# Each text counts as at least this many bytes, which also bounds the number of texts per block.
_MIN_WEIGHT = 1 << 11
# Most nodes are tiny, so they are sent to Python in buckets of about this many members.
_BUCKET_MEMBERS = 256
_MIN_BUCKETS_PER_TASK = 32


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_size: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    A document's shingles are its distinct runs of ``shingle_words`` words after ASCII lowercasing;
    a shorter text is a single shingle. Documents are linked if the Jaccard similarity of their full
    shingle sets is at least ``threshold``. Each connected component is identified by its lowest id,
    and that document is kept.

    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall`` if its leaves are at most four levels deep, and slightly less often if they are
    deeper. Recall is higher for more similar pairs.

    Null and blank texts have no shingles and match nothing. Rows are deduplicated by id, keeping
    the text that sorts last. Rows with a null id are kept and have no component. Other columns are
    ignored, and empty input returns no rows.
    """
    require_at_least(1, shingle_words=shingle_words, leaf_size=leaf_size)
    exact_ratio(threshold)
    if not 0 < recall < 1:
        raise ValueError(f"recall must be between 0 and 1, got {recall}")
    hasher = MinHash(shingle_words, threshold, recall, seed)
    texts = docs.select(col(id_column).cast("long"), to_utf8_bytes(text_column)).toDF(
        "id", "text"
    )
    texts = deduplicate_by_id(texts, "text")

    sketches = store(_compute_sketches(texts, hasher), "sketches")
    shingle_sets = store(_distinct_sets(sketches), "shingle-sets")
    leaves = _build_lsh_trees(shingle_sets, hasher, leaf_size)
    edges = _verify_candidates(_leader_candidate_groups(leaves), texts, hasher)
    leaf_members = store(
        _with_component(leaves.select("path", "id"), edges), "leaf-members"
    )
    edges = edges.union(
        _verify_candidates(
            _leaf_candidate_groups(leaf_members, shingle_sets, hasher, leaf_size),
            texts,
            hasher,
        )
    )

    set_components = _with_component(shingle_sets.select("id", "digest"), edges).drop(
        "id"
    )
    digest_counts = shingle_sets.select("digest", "n")
    labeled = join_salted(
        sketches, set_components, ["digest"], "id", sizes=digest_counts
    )
    component = expr("if(size = 0 or id is null, id, component)")
    result = labeled.select("id", "size", component, component.eqNullSafe(col("id")))
    return result.toDF(id_column, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the unchanged input rows of the documents that ``near_duplicates`` keeps."""
    labeled = near_duplicates(docs, id_column=id_column, **options)
    duplicate_ids = store(labeled.where("not kept").select(id_column), "near-copies")
    join_condition = docs[id_column] == duplicate_ids[id_column]
    return docs.join(broadcast_if_small(duplicate_ids), join_condition, "left_anti")


def _compute_sketches(texts: DataFrame, hasher: MinHash) -> DataFrame:
    def sketch(text: pa.Scalar) -> tuple:
        return hasher.sketch(text.as_py())

    weight = greatest(length("text"), lit(_MIN_WEIGHT)).alias("weight")
    summary = elementwise_udf(sketch, minhash.SKETCH_SCHEMA)(col("text")).alias(
        "summary"
    )
    return texts.select("id", weight, summary).select("id", "weight", "summary.*")


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its lowest document ``id`` and document count ``n``."""
    sketch_aggs = [first(name).alias(name) for name in ("roots", "sketch")]
    return sketches.groupBy("digest").agg(
        F.min("id").alias("id"),
        min_by("weight", "id").alias("weight"),
        count("*").alias("n"),
        *sketch_aggs,
    )


def _build_lsh_trees(
    shingle_sets: DataFrame, hasher: MinHash, leaf_size: int
) -> DataFrame:
    """Return the leaf members of all trees, excluding those known to have no match in their leaf.

    Each row has the leaf's ``path``, its ``leader`` (lowest id) and the cluster flag ``in_crowd``.
    """
    members = shingle_sets.select("id", explode("roots").alias("path"))
    leaves = []
    sketches = shingle_sets.select("id", "weight", "sketch")
    while True:
        nodes = members.groupBy("path").agg(
            count("*").alias("n"), F.min("id").alias("leader")
        )
        observation = Observation()
        total_members = expr("ifnull(sum(n), 0) as n_members")
        nodes = store(
            nodes.where("n > 1").observe(observation, total_members), "tree-nodes"
        )
        members = join_salted(
            members, nodes, ["path"], "id", sizes=nodes.drop("leader")
        )
        # Most documents are singletons after a split, so join sketches only for the rest.
        members = members.join(sketches, "id")
        n_members = observation.get["n_members"]
        level = store(_mark_crowds(members, n_members, hasher, leaf_size), "tree-level")
        unclustered_counts = level.where("not in_crowd").groupBy("path").count()
        nodes_to_split = store(
            unclustered_counts.where(col("count") > leaf_size).select("path"),
            "mixed-nodes",
        )
        if nodes_to_split.isEmpty():
            return reduce(DataFrame.union, leaves, level)
        leaves.append(join_lookup(level, nodes_to_split, ["path"], "id", "left_anti"))
        paths_by_id = join_lookup(
            level, nodes_to_split, ["path"], "id", "left_semi"
        ).groupBy("id")
        paths_by_id = store(
            paths_by_id.agg(collect_list("path").alias("paths")), "branching"
        )
        # The next level reads only the sketches of the documents that reach it.
        next_sketches = store(
            sketches.join(broadcast_if_small(paths_by_id), "id"), "deeper-sketches"
        )
        parents = next_sketches.withColumn("path", explode("paths"))
        sketches = next_sketches.drop("paths")
        members = parents.select("id", _child_paths(hasher.threshold).alias("path"))


def _child_paths(threshold: float) -> Column:
    """Return a member's child paths. Nodes split on 1 / ``threshold`` MinHash values on average."""
    n_branches = floor(1 / threshold + random_bucket(1024, "path") / 1024).cast("int")

    def hash_child_path(branch: Column) -> Column:
        sketch_index = random_bucket(minhash.SKETCH_SIZE, "path", branch)
        return xxhash64("path", branch, substring("sketch", 2 * sketch_index + 1, 2))

    return explode(transform(sequence(lit(1), n_branches), hash_child_path))


def _mark_crowds(
    members: DataFrame, n_members: int, hasher: MinHash, leaf_size: int
) -> DataFrame:
    """Flag members whose sketch is similar to the first sketch in their random chunk of the node.

    A node with a single chunk is a leaf. Its members with no similar sketch are dropped, since that
    leaf cannot place them in any candidate group.
    """

    def mark_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("path", "route", "id")]
        )
        paths, shuffle_keys, node_sizes = (
            bucket[name].to_numpy() for name in ("path", "route", "n")
        )
        boundaries = 1 + np.flatnonzero(
            (paths[1:] != paths[:-1]) | (shuffle_keys[1:] != shuffle_keys[:-1])
        )
        sketches = minhash.sketch_matrix(bucket["sketch"])
        flags = []
        for start, end in pairwise([0, *boundaries, len(bucket)]):
            is_whole_node = node_sizes[start] <= leaf_size
            flags += _mark_close_to_leader(
                sketches[start:end], is_whole_node, hasher.min_agreement
            )
        rows = bucket.select(["path", "id", "weight", "leader"])
        return rows.append_column("in_crowd", pa.array(flags, pa.bool_())).drop_null()

    n_buckets = 1 + n_members // _BUCKET_MEMBERS
    n_partitions = min(
        get_shuffle_partitions(members.sparkSession),
        1 + n_buckets // _MIN_BUCKETS_PER_TASK,
    )
    chunk = random_bucket(ceil(col("n") / leaf_size), "id")
    keyed = members.withColumn("route", _shuffle_key(hasher, leaf_size, chunk))
    bucketed = keyed.withColumn("lot", random_bucket(n_buckets, "route")).repartition(
        n_partitions, "lot"
    )
    schema = "path bigint, id bigint, weight int, leader bigint, in_crowd boolean"
    return bucketed.groupBy("lot").applyInArrow(mark_bucket, schema)


def _mark_close_to_leader(
    sketches: np.ndarray, is_whole_node: bool, min_agreement: int
) -> list[bool | None]:
    """Flag sketches similar to the first. If ``is_whole_node``, unmatched sketches get None."""
    in_cluster = (sketches == sketches[0]).sum(axis=1) >= min_agreement
    if not is_whole_node:
        return in_cluster.tolist()
    has_match = in_cluster & (in_cluster.sum() > 1)
    if len(sketches) > 2 and not in_cluster.all():
        is_similar = (
            minhash.count_sketch_matches(sketches[~in_cluster], sketches)
            >= min_agreement
        )
        has_match[~in_cluster] = is_similar.sum(axis=1) > 1
    return np.where(has_match, in_cluster, None).tolist()


def _shuffle_key(hasher: MinHash, leaf_size: int, *chunk_keys: Column | str) -> Column:
    """Return the shuffle key for the part of an ``n``-member node identified by ``chunk_keys``.

    Similar documents share a leader in many trees, so small nodes are keyed by leader. This
    colocates copies of a sketch so they compress in the shuffle, regardless of partition count.
    """
    is_small_node = col("n") * hasher.n_trees <= leaf_size
    return when(is_small_node, col("leader")).otherwise(xxhash64("path", *chunk_keys))


def _leader_candidate_groups(leaves: DataFrame) -> DataFrame:
    """Build candidate groups from clustered documents that share the same lowest leader.

    In a large cluster, each document joins two random groups, so the overlap connects the groups.
    """
    clustered = leaves.where("in_crowd and id != leader").groupBy("id")
    assignments = store(
        clustered.agg(*(F.min(x).alias(x) for x in ("leader", "weight"))), "followers"
    )
    n_groups = least(count("*"), ceil(F.sum("weight") / _BLOCK_BYTES)).alias("n_trials")
    clusters = assignments.groupBy("leader").agg(n_groups)
    members = join_salted(assignments, clusters, ["leader"], "id").select(
        "id", "leader", "n_trials"
    )
    members = members.union(clusters.select("leader", "leader", "n_trials"))
    buckets = [random_bucket(col("n_trials"), "id", seed=seed) for seed in (1, 2)]
    group_ids = array_distinct(
        array([xxhash64("leader", bucket) for bucket in buckets])
    )
    return members.select("id", explode(group_ids).alias("trial"))


def _leaf_candidate_groups(
    leaf_members: DataFrame, shingle_sets: DataFrame, hasher: MinHash, leaf_size: int
) -> DataFrame:
    """Build candidate groups for all pairs in a leaf with similar sketches but different components."""

    def plan_tile_groups(tile: pa.Scalar) -> list[np.ndarray]:
        return _plan_candidate_groups(tile.values, hasher.min_agreement)

    aggs = count("*").alias("count"), F.min("id").alias("leader")
    component_counts = leaf_members.groupBy("path", "component").agg(*aggs)
    largest_component = F.max(struct("count", "component")).alias("main")
    leader = F.min("leader").alias("leader")
    nodes = component_counts.groupBy("path").agg(
        F.sum("count").alias("n"), leader, largest_component
    )
    nodes = store(nodes.where("main.count < n"), "divided-leaves")
    members = join_salted(leaf_members, nodes, ["path"], "id")
    in_largest = col("component") == col("main.component")
    chunks = assign_chunks(members, in_largest, col("main.count"), leaf_size)
    member_ids = broadcast_if_small(
        store(leaf_members.select("id").distinct(), "leaf-ids")
    )
    sketches = shingle_sets.select("id", "weight", "sketch").join(
        member_ids, "id", "left_semi"
    )
    tiled = with_tiles(chunks.join(sketches, "id"))
    with_sides = tiled.selectExpr(
        "*", "piece = low as is_low", "piece = high as is_high"
    )
    fields = "id", "weight", "sketch", "component", "is_low", "is_high"
    keyed = with_sides.withColumn(
        "route", _shuffle_key(hasher, leaf_size, "low", "high")
    )
    tiles = collect_groups(
        keyed, ["route", "path", "low", "high"], *fields, dealt_by="route"
    )
    tile_groups = elementwise_udf(plan_tile_groups, "array<array<bigint>>")(
        col("members")
    )
    # Identical groups from different trees get the same id and are verified only once.
    groups = tiles.select(explode(tile_groups).alias("ids")).distinct()
    return groups.withColumn("trial", xxhash64("ids")).selectExpr(
        "explode(ids) as id", "trial"
    )


def _plan_candidate_groups(
    members: pa.StructArray, min_agreement: int
) -> list[np.ndarray]:
    """Return a tile's candidate ids, one array per pair of text blocks with a candidate pair."""
    ids, weights, components, is_low, is_high = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("id", "weight", "component", "is_low", "is_high")
    )
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(is_high)
    sketches = minhash.sketch_matrix(members.field("sketch"))
    is_similar = (
        minhash.count_sketch_matches(sketches[low], sketches[high]) >= min_agreement
    )
    a, b = np.nonzero(is_similar & (components[low, None] != components[high]))
    if not len(a):
        return []
    pairs = np.array([low[a], high[b]])
    candidates = np.unique(pairs)
    candidates = candidates[np.argsort(ids[candidates])]
    blocks = np.zeros(len(ids), np.int64)
    blocks[candidates] = np.cumsum(weights[candidates], dtype=np.int64) // _BLOCK_BYTES
    block_pair_keys = blocks[pairs].min(axis=0) * (blocks.max() + 1) + blocks[
        pairs
    ].max(axis=0)
    order = np.argsort(block_pair_keys)
    groups = np.split(
        pairs[:, order], np.flatnonzero(np.diff(block_pair_keys[order])) + 1, axis=1
    )
    return [np.unique(ids[group]) for group in groups]


def _verify_candidates(
    candidate_groups: DataFrame, texts: DataFrame, hasher: MinHash
) -> DataFrame:
    """Compare full shingle sets within each group and return spanning forest edges ``a``, ``b``."""
    numer, denom = exact_ratio(hasher.threshold)

    def verify_group(group: pa.Scalar) -> list[tuple[int, int]]:
        members = group.values.sort(by="id")
        ids = members.field("id").to_numpy()
        intersection = minhash.count_shared_shingles(
            members.field("text").to_pylist(), hasher.shingle_words
        )
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        roots = ids[
            component_roots(
                len(ids), *np.nonzero(denom * intersection >= numer * union)
            )
        ]
        return [
            edge for edge in zip(ids.tolist(), roots.tolist()) if edge[0] != edge[1]
        ]

    groups_by_id = store(
        candidate_groups.groupBy("id").agg(collect_set("trial").alias("trials")),
        "trials",
    )
    candidate_texts = texts.join(broadcast_if_small(groups_by_id), "id")
    grouped_texts = collect_groups(
        candidate_texts.withColumn("trial", explode("trials")), ["trial"], "id", "text"
    )
    forests = elementwise_udf(verify_group, "array<struct<a: bigint, b: bigint>>")(
        col("members")
    )
    return store(grouped_texts.select(inline(forests)), "confirmed-links")


def _with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    joined = rows.join(connected_components(edges), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))

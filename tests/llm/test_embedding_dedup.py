import math

import numpy as np
import pytest

from tallyspan.kernels.components import component_roots
from tallyspan.llm import queries
from tallyspan.llm.embedding_dedup import GraphSettings, embedding_near_duplicates
from tallyspan.llm.proximity_graph import Graph, normalize_rows
from tests.llm.support import documents

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_embeddings(n, crowd, dim=32):
    """Generate ``n`` random unit vectors, plus near and exact duplicates.

    A tenth of them get a neighbor near the similarity threshold, and ``crowd`` additional vectors
    form a dense cluster.
    """
    rng = np.random.default_rng(1)
    vecs = normalize_rows(rng.normal(size=(n, dim)))
    neighbors = vecs[: n // 10] + rng.normal(size=(n // 10, dim)) * 0.29 / math.sqrt(
        dim
    )
    cluster = vecs[0] + rng.normal(size=(crowd, dim)) * 0.06 / math.sqrt(dim)
    return rng.permutation(
        normalize_rows(np.vstack([vecs, neighbors, cluster, vecs[:5]]))
    )


def compute_exact_adjacency(vecs):
    return (normalize_rows(vecs) @ normalize_rows(vecs).T >= 0.95) & ~np.eye(
        len(vecs), dtype=bool
    )


def assert_recall(rows, vecs, min_recall):
    rows, adjacency = sorted(rows), compute_exact_adjacency(vecs)
    actual = np.array([row.n_links for row in rows])
    expected = adjacency.sum(axis=1)
    roots = component_roots(len(vecs), *np.nonzero(adjacency))
    assert (actual <= expected).all() and actual.sum() % 2 == 0
    assert (actual[expected > 0] / expected[expected > 0]).sum() >= min_recall * (
        expected > 0
    ).sum()
    assert all(roots[row.component_id] == roots[row.vec_id] for row in rows)
    assert (
        np.mean([row.component_id == roots[row.vec_id] for row in rows]) >= min_recall
    )


def test_range_search_maintains_recall_with_dense_cluster():
    vecs = generate_embeddings(600, crowd=400)
    graph = Graph.build(vecs, 0.95, degree=16, beam=16)
    actual = graph.range_search(vecs)
    expected = compute_exact_adjacency(vecs)
    is_low_degree = expected.sum(axis=1) < 5
    # The first 16 edges are the pruned neighbor list. The rest connect otherwise unreachable nodes.
    assert graph.short[:, :16].sum(axis=1).max() <= 8
    assert (
        actual[expected].mean() > 0.99
        and actual[is_low_degree][expected[is_low_degree]].mean() > 0.95
    )


def test_recall_with_two_level_sharding_and_oversized_cluster(spark, cramped):
    vecs = generate_embeddings(1000, crowd=600)
    df = documents(spark, list(enumerate(vecs.tolist())), SCHEMA)
    result = embedding_near_duplicates(
        df, settings=GraphSettings(200, branches=8)
    ).collect()
    assert_recall(result, vecs, 0.97)
    assert result[0].audited_recall >= 0.95


def test_failed_recall_audit_retries_with_wider_search(spark):
    vecs = generate_embeddings(800, crowd=0)
    df = documents(spark, list(enumerate(vecs.tolist())), SCHEMA)
    no_retry_df = embedding_near_duplicates(
        df, settings=GraphSettings(100, overlap=1, attempts=1)
    )
    assert no_retry_df.first().audited_recall < 0.95
    retried_df = embedding_near_duplicates(df, settings=GraphSettings(100, overlap=1))
    assert_recall(retried_df.collect(), vecs, 0.95)


def test_edge_case_rows(spark):
    invalid_vecs = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1e300, 1e299]), (4, [1e-310, 0.0])]
    rows += [
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (7, [1.0, 0.42]),
        (None, [1.0, 0.0]),
    ]
    rows += [*enumerate(invalid_vecs, 10), (1, [1.0, 0.0]), (2, [-1.0, 0.0])]
    result = embedding_near_duplicates(documents(spark, rows, SCHEMA)).collect()
    assert len(result) == 15
    assert {row.vec_id: tuple(row[1:4]) for row in result} == {
        1: (3, 1, True),
        2: (3, 1, False),
        3: (4, 1, False),
        4: (3, 1, False),
        7: (1, 1, False),
        **{id_: (0, id_, True) for id_ in (5, 6, None, *range(10, 17))},
    }


def test_empty_input(spark):
    assert embedding_near_duplicates(documents(spark, [], SCHEMA)).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="overlap"):
        GraphSettings(overlap=0)


def test_query_recall_against_brute_force(spark, data_dir):
    input_rows = sorted(
        queries.read_corpus_table(spark, data_dir("sf0.001"), "embeddings").collect()
    )
    result = queries.near_duplicate_embeddings(spark, data_dir("sf0.001")).collect()
    assert_recall(result, np.array([row.embedding for row in input_rows]), 0.95)

import random
import zlib

import numpy as np
import pytest

from tallyspan.llm import queries
from tallyspan.llm.bradley_terry import fit_ranker, sigmoid
from tallyspan.llm.quality import cut_at_quantile, fit_quality, preference_pairs
from tests.llm.support import assert_keeps_other_columns, documents, generate_text
from tests.support.frames import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_ranker_recovers_strengths_from_noisy_preferences():
    rng = np.random.default_rng(1)
    (a, b), true_weights = rng.normal(size=(2, 20_000, 3)), np.array([2.0, -1.0, 0.0])
    a_wins = (rng.random(len(a)) < sigmoid((a - b) @ true_weights))[:, None]
    ranker = fit_ranker(np.where(a_wins, a, b), np.where(a_wins, b, a))
    assert np.std(ranker.strength(a) - a @ true_weights) < 0.15


def test_preference_pairs_respect_max_pairs_and_cover_both_samples(spark):
    labeled_df = spark.range(1000).selectExpr("id", "int(id >= 10) as label")
    pairs = preference_pairs(labeled_df, max_pairs=200).collect()
    assert len(set(pairs)) == 200
    assert {pair.loser for pair in pairs} == set(range(10))
    assert len({pair.winner for pair in pairs}) == 50 and min(pairs).winner >= 10


def test_quantile_cutoff_includes_unlabeled_rows(spark):
    ranked_df = spark.range(1000).selectExpr(
        "id / 10 as strength", "if(id % 9 = 0, 1, null) as label"
    )
    cutoff, quantile = cut_at_quantile(ranked_df, 0.25)
    assert quantile == 0.25 and 24.9 < cutoff <= 25
    assert cut_at_quantile(ranked_df)[1] == 0


def test_handles_null_empty_duplicate_and_large_rows(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 50) + "." if i % 2 else "BUY!! " * (20 + i))
        for i in range(60)
    ]
    labels = [(i, i % 2) for i in range(40)] + [
        (0, 0),
        (1, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, " \n"),
        (None, rows[1][1]),
        (103, generate_text(rng, 200_000)),
    ]
    docs_df = documents(spark, rows + rows[:4] + edge_cases)
    model = fit_quality(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    scored_rows = model.score(docs_df.selectExpr("*", "7 as score")).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 69 and all(0 <= row.score <= 1 for row in scored_rows)
    assert [by_id[i].predicted for i in range(60)] == [i % 2 for i in range(60)]
    assert by_id[100].score == by_id[101].score == by_id[102].score
    assert by_id[None].score == by_id[1].score
    assert_keeps_other_columns(scored_rows)
    assert model.keep(docs_df).count() == sum(row.predicted for row in scored_rows)


@pytest.mark.parametrize("texts", [[], ["a", "b b b"]])
def test_keeps_all_documents_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    assert fit_quality(docs_df, make_df(spark, [], LABELS_SCHEMA)).keep(
        docs_df
    ).count() == len(texts)


def test_held_out_accuracy(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir("sf0.01"))
    labels_df = queries.read_corpus_table(spark, data_dir("sf0.01"), "labels")
    rows = scores_df.join(labels_df, "doc_id").collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.97
    )

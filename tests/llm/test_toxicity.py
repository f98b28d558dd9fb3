import random

import numpy as np
import pytest

from tallyspan.llm import queries, text_cnn
from tallyspan.llm.labels import sample_per_label, limit_to_budget
from tallyspan.llm.toxicity import calibrate_thresholds, fit_toxicity, flag_by_language
from tests.llm.support import assert_keeps_other_columns, documents, generate_text
from tests.support.frames import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# A made-up insult.
INSULT = "Grobnik!"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    word_hashes = text_cnn.hash_words(generate_text(random.Random(1), 30).encode())
    untrained = text_cnn.train([], [], 1, 1)
    embeddings, *other_params = (
        rng.normal(0, 0.1, param.shape)
        for param in [untrained.table, *untrained.dense[1:]]
    )
    network = text_cnn.Network(
        embeddings, untrained.filters.astype(float), *other_params
    )

    def estimate_gradient(param, index):
        base_log_prob = np.log(network.probability(word_hashes))
        param[index] += 1e-7
        return (base_log_prob - np.log(network.probability(word_hashes))) / 1e-7

    dense_grads, sparse_indices, sparse_grads = network.gradients(word_hashes, 1)
    for param, gradient in zip(network.dense, dense_grads):
        index = (-1,) * param.ndim
        assert estimate_gradient(param, index) == pytest.approx(
            gradient[index], abs=1e-5
        )
    row = sparse_indices[0, -1, 0, 0]
    assert estimate_gradient(embeddings, (row, 2)) == pytest.approx(
        sparse_grads[sparse_indices[0] == row][:, 2].sum(), abs=1e-5
    )


def test_wider_filters_learn_word_order():
    rng = random.Random(2)
    phrases = ["rotten not", "not rotten"]
    labels = [0, 1] * 300
    texts = [
        f"{generate_text(rng, 4, 20)} {phrases[y]} {generate_text(rng, 4, 20)}"
        for y in labels
    ]
    hashed_texts = [text_cnn.hash_words(text.encode()) for text in texts]
    network = text_cnn.train(hashed_texts[:500], labels[:500], epochs=40, seed=1)
    assert [
        round(network.probability(word_hashes)) for word_hashes in hashed_texts[500:]
    ] == labels[500:]


def test_training_sample_respects_row_limit_and_budget(spark):
    labeled_df = spark.range(500).selectExpr(
        "id", "int(id % 2) as label", "1 + id % 2 * 9 as cost"
    )
    sample_df = limit_to_budget(sample_per_label(labeled_df, 40, seed=1), "cost", 100)
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 40, 1: 10}


def test_handles_null_empty_duplicate_and_large_rows(spark):
    rng = random.Random(1)
    rows = [
        (i, f"{generate_text(rng, 20)} {INSULT * (i % 2)} {generate_text(rng, 20)}")
        for i in range(120)
    ]
    labels = [(i, i % 2) for i in range(100)] + [
        (0, 0),
        (1, 0),
        (3, None),
        (None, 1),
        (999, 0),
    ]
    long_text = "calm " * 200_000
    edge_cases = [
        (200, None),
        (201, ""),
        (None, rows[1][1]),
        (202, long_text),
        (203, long_text + INSULT.upper()),
    ]
    docs_df = documents(spark, rows + rows[:4] + edge_cases)
    scored_rows = (
        fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))
        .score(docs_df)
        .collect()
    )
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 129
    assert [by_id[i].predicted for i in range(120)] == [i % 2 for i in range(120)]
    assert [by_id[i].predicted for i in range(200, 204)] == [0, 0, 0, 1]
    assert by_id[200].score == by_id[201].score and by_id[None].score == by_id[1].score
    assert_keeps_other_columns(scored_rows)


def test_handles_empty_labels_and_documents(spark):
    docs_df = documents(spark, []).selectExpr("*", "'en' as lang")
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    model = fit_toxicity(docs_df, labels_df)
    assert model.score(documents(spark, ["any text"])).first().score == 0.5
    scored_df = model.score(docs_df)
    assert (
        flag_by_language(
            scored_df, calibrate_thresholds(scored_df, labels_df)
        ).collect()
        == []
    )


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "shy": (0.105, 0.305),
        "loud": (0.805, 0.95),
        None: (0.0, 1.0),
        "rare": (0.1, 0.2),
    }
    cases = [
        (lang, y) for lang in scores for y in (0, 1) * (2 if lang == "rare" else 10)
    ]
    rows = [(i, lang, scores[lang][y]) for i, (lang, y) in enumerate(cases)]
    scored_df = documents(spark, rows, "doc_id bigint, lang string, score double")
    labels_df = make_df(
        spark, [(i, y) for i, (_, y) in enumerate(cases)], LABELS_SCHEMA
    )
    result = flag_by_language(
        scored_df, calibrate_thresholds(scored_df, labels_df)
    ).collect()
    thresholds = {row.lang: row.threshold for row in result}
    assert thresholds == {"shy": 0.3, "loud": 0.81, None: 0.7, "rare": 0.7}
    assert all(
        row.flagged == (cases[row.doc_id][1] and row.lang != "rare") for row in result
    )


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir("sf0.1")).where("held_out")
    rows = scores_df.join(
        queries.read_corpus_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    # Some low-quality documents are labeled toxic but contain no toxic words, so exclude low-quality rows from recall.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) >= 0.95
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.01

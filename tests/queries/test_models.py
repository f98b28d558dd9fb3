import math
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tallyspan.plans import models
from tests.support import brute_force as brute
from tests.support.frames import get_physical_plan
from tests.support.tables import assert_same_rows


def compute_centroid(points, ids):
    return np.mean([points[id_] for id_ in ids], axis=0)


def test_k_center_model_scoring(tables):
    timestamps = tables.column("feature_points", "point_id", "seen_at")
    cutoff = datetime(2025, 3, 13)
    splits = brute.group_points(
        tables.features, lambda id_: (timestamps[id_] or cutoff) < cutoff
    )
    train_points = splits[True]
    test_points = splits[False]
    if not tables.has_more_than(32, train_points, models.k_center_model_scoring):
        return
    centers = brute.subset(train_points, brute.centers(train_points, 32))
    clusters = brute.assign_clusters(train_points, centers)
    radii = {id_: max(members.values(), default=0) for id_, members in clusters.items()}
    expected = [
        (id_, center, dist, bool(dist > radii[center]))
        for id_, (center, dist) in brute.nearest(test_points, centers).items()
    ]
    tables.check(models.k_center_model_scoring, expected)


def test_k_means_from_centers(tables):
    points = tables.features
    centers = dict(tables.probes)
    for _ in range(10):
        clusters = brute.assign_clusters(points, centers)
        centers |= {
            id_: compute_centroid(points, members)
            for id_, members in clusters.items()
            if members
        }
    expected = []
    for id_, members in brute.assign_clusters(points, centers).items():
        cost = math.fsum(dist**2 for dist in members.values())
        expected.append(
            (id_, len(members), cost, math.dist(centers[id_], tables.probes[id_]))
        )
    tables.check(models.k_means_from_centers, expected)


def test_point_classifier_meets_nearest_centroid_baseline(tables):
    points, labels = tables.features, tables.labels
    splits = brute.group_points(
        points, lambda id_: labels[id_] is not None and id_ % 5 != 0
    )
    classes = brute.group_points(splits[True], labels.get)
    rows = tables.run(models.point_classifier)
    assert_same_rows(
        [row[:2] for row in rows], [(id_, labels[id_]) for id_ in splits[False]]
    )
    assert {row.predicted for row in rows} <= (set(classes) or {None})

    centroids = {label: compute_centroid(points, ids) for label, ids in classes.items()}
    baseline = brute.nearest(splits[False], centroids)
    held_out = [row for row in rows if row.label is not None and classes]
    n_correct = sum(row.predicted == row.label for row in held_out)
    n_baseline_correct = sum(baseline[row.point_id][0] == row.label for row in held_out)
    assert n_correct >= n_baseline_correct - 0.02 * len(held_out)


def test_document_classifier_plan_has_no_label_rescan_or_window(tables):
    plan = get_physical_plan(models.document_classifier(tables.spark, tables.folder))
    assert "doc_classes" not in plan and "Window" not in plan


def test_document_classifier_predicts_most_likely_label(tables):
    labels_by_doc = defaultdict(set)
    for row in tables.rows("doc_classes"):
        labels_by_doc[row["doc_id"]] |= {row["label"]} - {None}
    labels = {
        id_: min(doc_labels)
        for id_, doc_labels in labels_by_doc.items()
        if len(doc_labels) == 1
    }
    texts = {row["doc_id"]: row["text"] for row in tables.documents}
    splits = brute.group_points(texts, lambda id_: id_ in labels and id_ % 5 != 0)
    score_text = brute.train_naive_bayes(
        [(text, labels[id_]) for id_, text in splits[True].items()]
    )

    rows = tables.run(models.document_classifier)
    assert_same_rows(
        [row[:2] for row in rows], [(id_, labels.get(id_)) for id_ in splits[False]]
    )
    for row in rows:
        scores = score_text(texts[row.doc_id]) or {None: 0}
        assert scores[row.predicted] == pytest.approx(max(scores.values()), rel=1e-6)

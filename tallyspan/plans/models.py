"""Queries that fit a model, store it, and apply the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyspan.functions.vectors import distance
from tallyspan.models import k_means, naive_bayes, novelty, prototypes
from tallyspan.plans.inputs import documents, features, probes
from tallyspan.sources.tables import read_table
from tallyspan.workspace import store


def k_center_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 32 centers to the points seen before 2025-03-13 and score the rest for novelty."""
    points = features(spark, data_dir, "seen_at")
    is_train = expr("ifnull(seen_at < timestamp_ntz '2025-03-13', false)")
    model = store(novelty.fit(points.where(is_train), 32), "novelty-model")
    scored = novelty.score(points.where(~is_train), model)
    return scored.selectExpr("id as point_id", "center_id", "dist", "is_novel")


def k_means_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10 k-means iterations from the probes and report cluster size, cost and center shift."""
    points = features(spark, data_dir)
    initial_centers = probes(spark, data_dir)
    centers = store(
        k_means.fit(points, initial_centers, iterations=10), "k-means-centers"
    )
    metrics = k_means.evaluate(points, centers).join(
        initial_centers.toDF("id", "start"), "id"
    )
    center_shift = distance("start", "vec").alias("moved")
    return metrics.select(col("id").alias("probe_id"), "n_points", "cost", center_shift)


def point_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a prototype classifier and classify unlabeled points and a 20% holdout by id."""
    points = features(spark, data_dir, "label")
    is_train = expr("label is not null and id % 5 != 0")
    model = store(prototypes.fit(points.where(is_train)), "point-classifier")
    predictions = prototypes.predict(points.where(~is_train), model)
    return predictions.selectExpr("id as point_id", "label", "predicted")


def document_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes model and classify unlabeled documents and a 20% holdout by id."""
    texts = (
        documents(spark, data_dir).where("text is not null").select("doc_id", "text")
    )
    labeled = naive_bayes.with_unambiguous_label(
        texts, read_table(spark, data_dir, "doc_classes")
    )
    labeled = store(labeled, "labelled-documents")
    is_train = expr("label is not null and doc_id % 5 != 0")
    priors, word_weights = naive_bayes.fit(labeled.where(is_train))
    model = naive_bayes.Model(
        store(priors, "class-priors"), store(word_weights, "word-weights")
    )
    return naive_bayes.predict(labeled.where(~is_train), model).drop("text")

"""Nearest-prototype classification. Each prototype is a labelled centroid of training points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tallyspan.functions.randomness import DEFAULT_SEED, random_bucket
from tallyspan.functions.vectors import mean_vector
from tallyspan.operators.joins import join_lookup
from tallyspan.operators.nearest import assign_nearest_center
from tallyspan.operators.points import get_dimension
from tallyspan.operators.ranking import get_top_k_rows
from tallyspan.operators.sampling import sample_exact
from tallyspan.workspace import checkpoint

_NUM_FOLDS = 5


def fit(
    points: DataFrame, max_per_class: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit prototypes (``id``, ``vec``, ``label``) on the points with a non-null ``label``.

    A multimodal class needs multiple prototypes. Up to ``max_per_class`` are used if they
    significantly outperform a single centroid per class on a 20% validation split.
    """
    points = points.where("label is not null").select("id", "vec", "label")
    is_validation = random_bucket(_NUM_FOLDS, "id", seed=seed) == 0
    train = points.where(~is_validation)
    validation = points.where(is_validation)
    centroid_aggs = [
        F.min("id").alias("id"),
        mean_vector("vec", get_dimension(points)).alias("vec"),
    ]

    class_centroids = checkpoint(points.groupBy("label").agg(*centroid_aggs))
    initial_centers = checkpoint(sample_exact(train, max_per_class, ["label"], seed))
    grouped = assign_nearest_center(train, initial_centers).groupBy(
        "center_id", "label"
    )
    candidates = grouped.agg(*centroid_aggs, count("*").alias("n"))
    majority_centroids = get_top_k_rows(
        candidates, 1, [desc("n"), "label"], ["center_id"]
    )
    cluster_centroids = checkpoint(majority_centroids.select(class_centroids.columns))

    predictions = predict(
        predict(validation, class_centroids).withColumnRenamed("predicted", "simple"),
        cluster_centroids,
    )
    wins, losses = predictions.selectExpr(
        "count_if(predicted = label and simple != label)",
        "count_if(predicted != label and simple = label)",
    ).collect()[0]
    # Sign test with a threshold of two standard deviations.
    return (
        cluster_centroids
        if wins - losses > 2 * (wins + losses) ** 0.5
        else class_centroids
    )


def predict(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``, the label of the nearest prototype; null if the model is empty."""
    if model.isEmpty():
        return points.withColumn("predicted", lit(None).cast("string"))
    labels = model.selectExpr("id as center_id", "label as predicted")
    labelled = join_lookup(
        assign_nearest_center(points, model), labels, ["center_id"], spread_by="id"
    )
    return labelled.select(*points.columns, "predicted")

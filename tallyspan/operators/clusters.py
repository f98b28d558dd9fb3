"""Cluster assignment and summary statistics for centers numbered by selection order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tallyspan.operators.classes import top_label
from tallyspan.operators.nearest import assign_nearest_center


def assign_to_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the nearest center's ``pick`` (lowest on ties) and the ``dist`` to it."""
    assigned = assign_nearest_center(
        points, centers.selectExpr("bigint(pick) as id", "vec")
    )
    return assigned.select(
        *points.columns, col("center_id").cast("int").alias("pick"), "dist"
    )


def describe_clusters(assignments: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each center's cluster size, radius, mean distance and most frequent ``label``."""
    label_stats = assignments.groupBy("pick", "label").agg(
        count("*").alias("n"), F.max("dist").alias("max"), F.sum("dist").alias("sum")
    )
    cluster_stats = label_stats.groupBy("pick").agg(
        F.sum("n").alias("n_points"),
        F.max("max").alias("radius"),
        (F.sum("sum") / F.sum("n")).alias("mean_dist"),
        top_label().alias("top_label"),
        F.max(when(isnotnull("label"), col("n"))).alias("top_label_n"),
    )
    summary = centers.selectExpr("pick", "id as center_id").join(
        cluster_stats, "pick", "left"
    )
    return summary.fillna(0, ["n_points", "top_label_n"])

"""Select k mutually distant points using a coreset (diversity maximization)."""

from contextlib import ExitStack

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.jobs.report import Report
from tallyspan.operators.diversity import match_coreset
from tallyspan.operators.traversal import coreset
from tallyspan.settings import require_at_least
from tallyspan.sources.readers import read_point_file
from tallyspan.workspace import checkpoint, persisted


def run(
    spark: SparkSession,
    path: str,
    k: int,
    n_buckets: int,
    dim: int | None = None,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
    file_format: str = "text",
) -> Report:
    """Report the selected points' line ids and ``mean_distance``, with per-step timings."""
    require_at_least(1, k=k, n_buckets=n_buckets)
    report = Report({"k": k, "n_buckets": n_buckets})
    with ExitStack() as stack:
        with report.timed("loading"):
            source = read_point_file(spark, path, dim, strict, file_format)
            points = stack.enter_context(persisted(source.points))
            n_points = points.count()
            report.figures |= source.figures(n_points)
        with report.timed("coreset"):
            coreset_df = checkpoint(coreset(points, k, n_buckets, seed=seed))
    with report.timed("matching"):
        selected_df = checkpoint(match_coreset(coreset_df, k, k * n_buckets))
    if (n_selected := selected_df.count()) != min(k, n_points):
        raise RuntimeError(f"chose {n_selected} of {n_points} points instead of k={k}")

    n_points_col = lit(n_points).cast("long").alias("n_points")
    line_id_col = col("id").alias("line_id")
    report.tables["result"] = selected_df.select(
        "pick", line_id_col, n_points_col, "mean_distance"
    )
    return report

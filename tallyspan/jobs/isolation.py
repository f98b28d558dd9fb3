"""Detect outliers by nearest-neighbor distance and compute the diameter of the remaining points."""

from fractions import Fraction

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc, lit

from tallyspan.jobs.report import Report
from tallyspan.operators.diameter import diameter_exact
from tallyspan.operators.isolation import with_isolation
from tallyspan.operators.ranking import with_global_row_number
from tallyspan.settings import require_at_least
from tallyspan.sources.readers import read_point_file
from tallyspan.workspace import generate_unique_path, persisted


def run(
    spark: SparkSession,
    path: str,
    m: int,
    share: float,
    tables: str | None = None,
    dim: int | None = None,
    strict: bool = False,
    file_format: str = "text",
) -> Report:
    """Flag the points farthest from their ``m``-th nearest neighbor as outliers.

    ``share`` is the fraction to flag, with the count rounded down and ties broken by lowest line
    id. Inliers and outliers are written to new ``kept`` and ``isolated`` tables under ``tables``,
    or under the shared directory by default. Requires more than ``m`` points.
    """
    require_at_least(1, m=m)
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, got {share}")
    source = read_point_file(spark, path, dim, strict, file_format)
    with persisted(source.points) as points:
        if (n_points := points.count()) <= m:
            raise ValueError(
                f"m must be below the number of points, got m={m} for {n_points}"
            )
        ranked_df = with_global_row_number(
            with_isolation(points, m), [desc("isolation"), "id"]
        )

    n_outliers = int(n_points * Fraction(str(share)))
    output_dir = tables or generate_unique_path(spark, "isolation")
    ranked_df.where(col("pos") > n_outliers).drop("pos").write.parquet(
        f"{output_dir}/kept"
    )
    ranked_df.where(col("pos") <= n_outliers).drop("pos").write.parquet(
        f"{output_dir}/isolated"
    )
    reader = spark.read.schema(ranked_df.drop("pos").schema)
    inliers = reader.parquet(f"{output_dir}/kept")
    outliers = reader.parquet(f"{output_dir}/isolated")

    diameter = diameter_exact(inliers).collect()[0].diameter
    flagged_df = (
        inliers.select("*", lit(False))
        .union(outliers.select("*", lit(True)))
        .drop("vec")
    )
    result = flagged_df.toDF("line_id", "isolation", "is_isolated")
    metrics = {"m": m, "share": share, "tables": output_dir} | source.figures(n_points)
    metrics |= {"n_kept": n_points - n_outliers, "n_isolated": n_outliers}
    metrics["kept_diameter"] = diameter
    return Report(
        metrics, {"result": result.withColumn("kept_diameter", lit(diameter))}
    )

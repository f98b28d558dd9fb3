"""Compute the diameter (maximum pairwise distance) of a point set using three methods."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.jobs.report import Report
from tallyspan.operators.blocks import Blocks, explode_blocks
from tallyspan.operators.diameter import sampled_diameters
from tallyspan.operators.matching import find_farthest_pair_in_blocks
from tallyspan.operators.packing import packed
from tallyspan.operators.sampling import sample_exact
from tallyspan.operators.traversal import traverse_blocks
from tallyspan.settings import require_at_least
from tallyspan.sources.readers import read_point_file


def run(
    spark: SparkSession,
    path: str,
    k: int,
    dim: int | None = None,
    strict: bool = False,
    seed: int = DEFAULT_SEED,
    file_format: str = "text",
) -> Report:
    """Report ``max_distance`` and elapsed time per ``method``. Requires more than ``k`` points.

    Points are parsed and packed into blocks once, then reused by all three methods.
    """
    require_at_least(1, k=k)
    source = read_point_file(spark, path, dim, strict, file_format)
    with packed(source.points) as blocks:
        n_points = blocks.table.selectExpr("ifnull(sum(size(points)), 0)").collect()[0][
            0
        ]
        if n_points <= k:
            raise ValueError(
                f"k must be below the number of points, got k={k} for {n_points}"
            )
        report = Report({"k": k} | source.figures(n_points))
        rows = []
        for name, method in _METHODS.items():
            with report.timed(name):
                rows.append(struct(lit(name), lit(method(blocks, k, seed))))
    result = spark.range(1).select(inline(array(rows)), lit(n_points).cast("long"))
    report.tables["result"] = result.toDF("method", "max_distance", "n_points")
    return report


def _exact_diameter(blocks: Blocks, k: int, seed: int) -> float:
    return max(
        (pair.dist for pair in find_farthest_pair_in_blocks(blocks).collect()),
        default=0.0,
    )


def _sampled_diameter(blocks: Blocks, k: int, seed: int) -> float:
    sample_df = sample_exact(explode_blocks(blocks.table, ()), k, seed=seed)
    return sampled_diameters(blocks, sample_df, [k]).collect()[0].sampled_diameter


def _k_center_diameter(blocks: Blocks, k: int, seed: int) -> float:
    return _exact_diameter(
        Blocks(traverse_blocks(blocks, k, seed), by=(), widest=1), k, seed
    )


_METHODS = {
    "exact": _exact_diameter,
    "sampled": _sampled_diameter,
    "k_center": _k_center_diameter,
}

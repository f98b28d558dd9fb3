"""Read labeled record files and point files into the schemas the operators expect."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyspan.sources.parsing import (
    get_valid_rows,
    parse_points,
    parse_records,
    infer_dimension,
)
from tallyspan.sources.text_files import read_lines, read_numbered_lines


def read_labeled_records(
    spark: SparkSession, path: str, strict: bool = False, file_format: str = "text"
) -> DataFrame:
    """Read ``<id> <class>`` lines as ``record_id`` and ``label``.

    Malformed lines raise an error if ``strict`` is set and are skipped otherwise.
    """
    return get_valid_rows(
        parse_records(read_lines(spark, path, "line", file_format)), strict
    )


class PointFile(NamedTuple):
    """A file's numbered ``lines`` and the ``dim``-dimensional ``points`` parsed from them."""

    lines: DataFrame
    points: DataFrame
    dim: int

    def figures(self, n_points: int) -> dict[str, int]:
        """Return input metrics for reporting, given the number of valid points."""
        return {
            "dim": self.dim,
            "n_points": n_points,
            "n_skipped": self.lines.count() - n_points,
        }


def read_point_file(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    strict: bool = False,
    file_format: str = "text",
) -> PointFile:
    """Read points from comma-separated lines, using the line number as ``id``.

    Malformed lines raise an error if ``strict`` is set and are skipped otherwise. If ``dim`` is
    None, an extra pass infers the most common dimension.
    """
    lines = read_numbered_lines(spark, path, file_format)
    dim = infer_dimension(lines) if dim is None else dim
    points = get_valid_rows(parse_points(lines, dim), strict).withColumnRenamed(
        "line_id", "id"
    )
    return PointFile(lines, points, dim)


def read_points(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    strict: bool = False,
    file_format: str = "text",
) -> DataFrame:
    """Return only the points from ``read_point_file``."""
    return read_point_file(spark, path, dim, strict, file_format).points

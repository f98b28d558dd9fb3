"""Running geometric metrics over streams of points."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.operators.nearest import assign_nearest_center
from tallyspan.settings import require_at_least
from tallyspan.streaming.job import StreamingJob, upsert_changes


class CenterCoverageStream(StreamingJob):
    """Tracks ``n_points``, ``radius`` and ``mean_dist`` for the points assigned to each center."""

    def __init__(self, spark: SparkSession, folder: str, centers: DataFrame):
        super().__init__(spark, folder)
        self.centers = centers
        self.loads = self._table(
            "loads", "id bigint, n_points bigint, radius double, total double"
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"loads": stream.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        return self.centers.join(self.loads.read(), "id", "left").selectExpr(
            "id",
            "ifnull(n_points, 0) as n_points",
            "radius",
            "total / n_points as mean_dist",
        )

    def _add_batch(self, points: DataFrame, batch_id: int) -> None:
        assignments = assign_nearest_center(points, self.centers).selectExpr(
            "center_id as id", "1L as n_points", "dist as radius", "dist as total"
        )
        merged_stats = (
            assignments.union(self.loads.read())
            .groupBy("id")
            .agg(
                F.sum("n_points").alias("n_points"),
                F.max("radius").alias("radius"),
                F.sum("total").alias("total"),
            )
        )
        self.loads.replace(merged_stats, batch_id)


class DailyDiameterStream(StreamingJob):
    """Estimates the diameter of 2D points per ``feed`` and ``seen_at`` date.

    Each group's state holds only its two extreme points along each projection direction. One
    direction is within pi / (2 * directions) of the true diameter's, so the approximation ratio is
    at least the cosine of that angle: 98.7% with 10 directions. Duplicate deliveries do not affect
    the extreme points.
    """

    def __init__(self, spark: SparkSession, folder: str, directions: int = 10):
        super().__init__(spark, folder)
        require_at_least(2, directions=directions)
        self.angles = [math.pi * step / directions for step in range(directions)]
        self.days = self._table(
            "days", "feed string, day date, diameter double", "feed", "day"
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        distance_exprs = []
        for angle in self.angles:
            projection = (
                f"struct(x * {math.cos(angle)}D + y * {math.sin(angle)}D, x, y)"
            )
            dx, dy = (
                f"(max({projection}).{axis} - min({projection}).{axis})"
                for axis in "xy"
            )
            distance_exprs.append(f"sqrt({dx} * {dx} + {dy} * {dy})")
        diameters = (
            stream.where("seen_at is not null")
            .selectExpr("feed", "date(seen_at) as day", "vec[0] as x", "vec[1] as y")
            .groupBy("feed", "day")
            .agg(greatest(*map(expr, distance_exprs)).alias("diameter"))
        )
        return {"days": upsert_changes(diameters, self.days)}

    def result(self) -> DataFrame:
        return self.days.read()

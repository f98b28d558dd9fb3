"""Streaming k-center clustering and diverse subset selection using a fixed-size summary.

Each micro-batch is read once and reduced in parallel to a coreset of bounded size. The coreset is
then merged into the stored summary, which is a single row.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyspan.functions.vectors import mean_pair_distance
from tallyspan.kernels.block import block_udf
from tallyspan.kernels.summaries import (
    merge_for_cover,
    merge_for_diversity,
    well_spread,
)
from tallyspan.operators.blocks import ROW_INDICES_SCHEMA, take, explode_blocks
from tallyspan.operators.packing import packed
from tallyspan.settings import require_at_least
from tallyspan.streaming.job import StreamingJob

_POINTS_TYPE = "array<struct<id: bigint, vec: array<double>>>"
_MERGE_RESULT_SCHEMA = "kept array<int>, chosen array<int>, spacing double"


class _SummaryStream(StreamingJob):
    """Base job whose state is up to ``capacity`` ``kept`` points, ``k`` ``chosen`` and ``n_rows``."""

    def __init__(
        self, spark: SparkSession, state_dir: str, k: int, capacity: int | None = None
    ):
        super().__init__(spark, state_dir)
        require_at_least(1, k=k)
        self.k = k
        self.capacity = capacity or max(128, 16 * k)
        require_at_least(2 * k, capacity=self.capacity)
        schema = (
            f"kept {_POINTS_TYPE}, chosen {_POINTS_TYPE}, spacing double, n_rows bigint"
        )
        self.summary = self._table("summary", schema)

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "summary": stream.select("id", "vec").writeStream.foreachBatch(
                self._add_batch
            )
        }

    def result(self) -> DataFrame:
        """Return the selected points with ``slot`` (in id order), ``n_rows`` and ``mean_distance``."""
        score = mean_pair_distance(col("chosen.vec")).alias("mean_distance")
        selected_df = self.summary.read().select(
            col("chosen").alias("points"), "n_rows", score
        )
        return explode_blocks(
            selected_df, (), col("pick").alias("slot"), "n_rows", "mean_distance"
        )

    @abstractmethod
    def _merge(self, k: Column, capacity: Column) -> Column:
        """Build the new summary from the previous one and the ``pool`` of old and new points."""

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.summary.has_load(batch_id):
            return
        k, capacity = lit(self.k), lit(self.capacity)
        with packed(batch_df) as blocks:
            coreset_df = blocks.reduce(
                block_udf(well_spread, ROW_INDICES_SCHEMA)("points", capacity)
            )
            block_sizes_df = blocks.table.selectExpr("size(points) as n_rows")
            update_df = coreset_df.unionByName(block_sizes_df, allowMissingColumns=True)
            state_df = update_df.unionByName(
                self.summary.read(), allowMissingColumns=True
            ).selectExpr(
                "flatten(collect_list(ifnull(points, kept))) as pool",
                "first(kept) ignore nulls as kept",
                "first(chosen) ignore nulls as chosen",
                "ifnull(max(spacing), 0) as spacing",
                "sum(n_rows) as n_rows",
            )
            merged_df = state_df.where("n_rows > 0").withColumn(
                "new", self._merge(k, capacity)
            )
            summary_df = merged_df.select(
                take("pool", "new.kept").alias("kept"),
                take("pool", "new.chosen").alias("chosen"),
                "new.spacing",
                "n_rows",
            )
            self.summary.replace(summary_df, batch_id)


class KCenterStream(_SummaryStream):
    """Select ``k`` centers covering a stream with the doubling algorithm (Charikar et al., 1997).

    A new point is added only if its distance to the summary exceeds ``spacing``. A full summary is
    pruned with at least double the spacing, so the cumulative pruning error stays below twice the
    latest spacing, regardless of the number of batches.
    """

    def _merge(self, k: Column, capacity: Column) -> Column:
        return block_udf(merge_for_cover, _MERGE_RESULT_SCHEMA)(
            "pool", "kept", "spacing", k, capacity
        )


class DiversityStream(_SummaryStream):
    """Select ``k`` mutually distant points from a stream.

    After each batch, the selection is improved by swapping in well-separated old and new points.
    Once ``k`` points are selected, their mean pairwise distance therefore never decreases.
    """

    def _merge(self, k: Column, capacity: Column) -> Column:
        return block_udf(merge_for_diversity, _MERGE_RESULT_SCHEMA)(
            "pool", "chosen", k, capacity
        )

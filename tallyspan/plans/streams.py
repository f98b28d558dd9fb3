"""Streaming jobs, backfilled from the tables in several micro-batches with a restart midway."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.plans.classes import CLASS_COUNT_SQL
from tallyspan.plans.distances import NEAREST_CENTER_SQL
from tallyspan.plans.inputs import (
    FEED_DIM,
    OCCURRENCES_SQL,
    PROBES_SQL,
    RECORDS_SQL,
    feature_points,
    feed_points,
    probes,
    is_valid_vector_sql,
)
from tallyspan.sources.tables import read_table
from tallyspan.streaming.counts import (
    ClassCountStream,
    HourlyTopClassStream,
    WordCountStream,
)
from tallyspan.streaming.geometry import CenterCoverageStream, DailyDiameterStream
from tallyspan.streaming.intake import PointIngestionStream
from tallyspan.streaming.replay import replay
from tallyspan.streaming.selection import DiversityStream, KCenterStream
from tallyspan.workspace import generate_unique_path


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running occurrence and document counts for each word."""
    job = WordCountStream(spark, generate_unique_path(spark, "word-stream"))
    return replay(read_table(spark, data_dir, "doc_lines").select("text"), job)


WORD_AND_DOCUMENT_COUNT_SQL = f"""
    SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_documents
    FROM {OCCURRENCES_SQL} GROUP BY word"""


def stream_class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running class counts and flag the most frequent classes."""
    job = ClassCountStream(spark, generate_unique_path(spark, "class-stream"))
    return replay(read_table(spark, data_dir, "class_lines"), job)


MARKED_CLASS_COUNT_SQL = (
    f"SELECT *, n = max(n) OVER () AS most_frequent FROM ({CLASS_COUNT_SQL})"
)


def stream_hourly_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent class per hour, updating it as late records arrive."""
    job = HourlyTopClassStream(spark, generate_unique_path(spark, "hourly-stream"))
    return replay(
        read_table(spark, data_dir, "class_lines").select("written_at", "line"), job
    )


HOURLY_TOP_CLASS_SQL = f"""
    SELECT day, hour, first(label ORDER BY size DESC, label) AS label, max(size) AS n,
           sum(size)::BIGINT AS n_records
    FROM (SELECT written_at::DATE AS day, hour(written_at)::INT AS hour, label, count(*) AS size
          FROM {RECORDS_SQL} WHERE written_at IS NOT NULL GROUP BY ALL)
    GROUP BY day, hour"""


def stream_point_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each point feed message exactly once and return the valid and quarantined rows."""
    job = PointIngestionStream(
        spark, generate_unique_path(spark, "intake-stream"), FEED_DIM
    )
    messages = replay(read_table(spark, data_dir, "point_feed"), job)
    x, y = (f"if(status = 'invalid', null, vec[{axis}])" for axis in range(FEED_DIM))
    return messages.selectExpr("point_id", "feed", "status", f"{x} as x", f"{y} as y")


MESSAGE_STATUS_SQL = f"""
    SELECT DISTINCT point_id, feed,
           CASE WHEN NOT {is_valid_vector_sql("vec", FEED_DIM)} THEN 'invalid'
                WHEN seen_at IS NULL THEN 'undated'
                WHEN sent_at > seen_at + INTERVAL 1 HOUR THEN 'late' ELSE 'ok' END AS status,
           if(status = 'invalid', NULL, vec[1]) AS x, if(status = 'invalid', NULL, vec[2]) AS y
    FROM point_feed"""


def stream_center_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe's running point count, covering radius and mean distance."""
    job = CenterCoverageStream(
        spark, generate_unique_path(spark, "coverage-stream"), probes(spark, data_dir)
    )
    coverage = replay(
        read_table(spark, data_dir, "feature_points"), job, feature_points
    )
    return coverage.withColumnRenamed("id", "probe_id")


CENTER_COVERAGE_SQL = f"""
    SELECT probe_id, count(dist) AS n_points, max(dist) AS radius, avg(dist) AS mean_dist
    FROM {PROBES_SQL} LEFT JOIN ({NEAREST_CENTER_SQL}) USING (probe_id) GROUP BY probe_id"""


def stream_daily_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's daily diameter to within 2%, using fixed-size state per feed and day."""
    job = DailyDiameterStream(spark, generate_unique_path(spark, "diameter-stream"))
    messages = read_table(spark, data_dir, "point_feed")
    return replay(messages, job, lambda stream: feed_points(stream, "feed", "seen_at"))


def stream_k_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 64 centers that cover the point feed, in a single pass."""
    job = KCenterStream(spark, generate_unique_path(spark, "center-stream"), k=64)
    centers = replay(read_table(spark, data_dir, "point_feed"), job, feed_points)
    return centers.selectExpr("slot", "id as point_id", "n_rows")


def stream_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 mutually distant points in a single pass."""
    job = DiversityStream(spark, generate_unique_path(spark, "diversity-stream"), k=16)
    selected_points = replay(
        read_table(spark, data_dir, "feature_points"), job, feature_points
    )
    return selected_points.selectExpr(
        "slot", "id as point_id", "n_rows as n_points", "mean_distance"
    )

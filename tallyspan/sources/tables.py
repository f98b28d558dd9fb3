"""Input tables for the built-in queries, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "doc_lines": "doc_id bigint, source string, written_at timestamp_ntz, text string",
    "doc_classes": "doc_id bigint, label string, assigned_at timestamp_ntz",
    "class_lines": "line_id bigint, source string, written_at timestamp_ntz, line string",
    "point_lines": "line_id bigint, line string",
    "feature_points": "point_id bigint, label string, seen_at timestamp_ntz, vec array<double>",
    "probe_points": "probe_id bigint, vec array<double>",
    "point_sets": "set_id bigint, dim int, k int",
    "set_points": "point_id bigint, set_id bigint, vec array<double>",
    "point_feed": (
        "point_id bigint, feed string, seen_at timestamp_ntz, sent_at timestamp_ntz,"
        " vec array<double>"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

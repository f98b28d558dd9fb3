"""Queries that parse raw lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyspan.plans.inputs import LINE_DIM, PARSED_RECORDS_SQL, RECORDS_SQL
from tallyspan.sources import readers, text_files
from tallyspan.sources.parsing import load, parse_points, parse_records
from tallyspan.sources.tables import read_table, table_path
from tallyspan.workspace import generate_unique_path

_COORDINATES = ["vec[0] as x", "vec[1] as y", "vec[2] as z"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export multi-line texts as text files and read them back as one document per line."""
    export_dir = generate_unique_path(spark, "texts")
    text_files.write_documents(read_table(spark, data_dir, "documents"), export_dir)
    return text_files.read_documents(spark, export_dir)


DOCUMENT_LINES_SQL = r"""
    SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS text
    FROM documents"""


def read_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and label of each well-formed record line."""
    return readers.read_labeled_records(
        spark, table_path(data_dir, "class_lines"), file_format="parquet"
    )


LABELED_RECORDS_SQL = f"SELECT record_id, label FROM {RECORDS_SQL}"


def load_labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records into a typed table, quarantine invalid lines and return each line's status."""
    parsed = parse_records(read_table(spark, data_dir, "class_lines"))
    output_dir = generate_unique_path(spark, "records")
    loaded = load(parsed, f"{output_dir}/table", f"{output_dir}/quarantine")
    return loaded.select("line_id", "status", "record_id", "label")


RECORD_STATUS_SQL = f"""
    SELECT line_id,
           CASE WHEN coalesce(trim(line, ' '), '') = '' THEN 'blank'
                WHEN record_id IS NULL THEN 'bad_id'
                WHEN label IS NULL THEN 'no_class' ELSE 'ok' END AS status,
           if(status = 'ok', record_id, NULL) AS record_id, if(status = 'ok', label, NULL) AS label
    FROM {PARSED_RECORDS_SQL}"""


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load points into a vector table, quarantine invalid lines and return each line's status."""
    parsed = parse_points(read_table(spark, data_dir, "point_lines"), LINE_DIM)
    output_dir = generate_unique_path(spark, "points")
    loaded = load(parsed, f"{output_dir}/table", f"{output_dir}/quarantine")
    return loaded.selectExpr("line_id", "status", *_COORDINATES)


POINT_STATUS_SQL = r"""
    WITH parsed AS (
        SELECT *, list_transform(string_split(rtrim(line, ','), ','), lambda field: try_cast(
            regexp_extract(
                field, '^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*$', 1
            ) AS DOUBLE)) AS vec
        FROM point_lines)
    SELECT line_id,
           CASE WHEN coalesce(trim(line, ', '), '') = '' THEN 'blank'
                WHEN len(list_filter(vec, lambda v: isfinite(v))) < len(vec) THEN 'bad_number'
                WHEN len(vec) <> 3 THEN 'bad_dimension' ELSE 'ok' END AS status,
           if(status = 'ok', vec[1], NULL) AS x, if(status = 'ok', vec[2], NULL) AS y,
           if(status = 'ok', vec[3], NULL) AS z
    FROM parsed"""


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinates of each well-formed point line."""
    path = table_path(data_dir, "point_lines")
    points = readers.read_points(spark, path, LINE_DIM, file_format="parquet")
    return points.selectExpr("id as line_id", *_COORDINATES)


LINE_POINTS_SQL = (
    f"SELECT line_id, x, y, z FROM ({POINT_STATUS_SQL}) WHERE status = 'ok'"
)

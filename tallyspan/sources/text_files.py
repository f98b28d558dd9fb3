"""Read and write text files as DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from tallyspan.operators.ranking import assign_consecutive_index
from tallyspan.settings import require_one_of
from tallyspan.workspace import store

FORMATS = ("text", "parquet")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(
    spark: SparkSession, path: str, column: str, file_format: str = "text"
) -> DataFrame:
    """Read lines from a UTF-8 text file or directory, or from ``column`` of a Parquet table.

    In text files, CRLF, CR and LF each end a line, and a leading byte order mark (BOM) is stripped.
    """
    require_one_of(FORMATS, file_format=file_format)
    if not path:
        raise ValueError("a path is required")
    if file_format == "parquet":
        return spark.read.parquet(path).select(column)
    return spark.read.text(path).toDF(column)


def read_numbered_lines(
    spark: SparkSession, path: str, file_format: str = "text"
) -> DataFrame:
    """Read ``line_id`` and ``line``, numbering text lines from 0 across files in name order.

    The numbering does not depend on how Spark splits the files, and the lines are not shuffled.
    """
    if file_format == "parquet":
        return spark.read.parquet(path).select("line_id", "line")
    lines_with_metadata = read_lines(spark, path, "line", file_format).select(
        "line",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("serial"),
    )
    # Materialize a single scan, because Spark may split the files differently each time.
    lines_with_metadata = store(lines_with_metadata, "lines")
    numbered_lines = assign_consecutive_index(
        lines_with_metadata, ["file", "offset"], "serial", "line_id", start=0
    )
    return numbered_lines.select("line_id", "line")


def read_documents(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read each line as a document in the ``text`` column.

    If ``numbered`` is set, add the line number as ``doc_id``, at the cost of an extra pass.
    """
    if numbered:
        return read_numbered_lines(spark, path).toDF("doc_id", "text")
    return read_lines(spark, path, "text")


def write_documents(documents: DataFrame, path: str) -> None:
    """Write each non-null ``text``, followed by LF, to a new directory of text files."""
    df = documents.where("text is not null").select(
        "text", (monotonically_increasing_id() % (1 << 33) == 0).alias("opens_file")
    )
    # Readers strip a leading BOM, so prepend an extra one if a file's first row starts with a BOM.
    needs_extra_bom = col("opens_file") & col("text").startswith(_BYTE_ORDER_MARK)
    text = when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), "text")).otherwise(
        col("text")
    )
    df.select(text).write.option("maxRecordsPerFile", 0).text(path)

"""Parse raw lines into typed records and points.

Each parser keeps every input row and adds a ``status`` column: ``ok``, or the reason the ``line``
is malformed. The parsed columns are null unless the status is ``ok``. Parsers also support
streaming DataFrames.
"""

import reprlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    rtrim,
    size,
    split,
    when,
)

from tallyspan.functions.vectors import is_finite_vector
from tallyspan.settings import require_at_least
from tallyspan.workspace import persisted

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Allowing only these characters ensures that any value Spark casts to double is a plain decimal.
_DECIMAL_LIST_PATTERN = r"\A[0-9.,eE+\-\x00-\x20]*\z"


class MalformedInputError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse ``<id> <class>`` lines into ``record_id`` and ``label``.

    Fields are delimited by single spaces. The ID is a 64-bit integer, the label is the second field
    (verbatim and possibly empty), and extra fields are ignored. Malformed lines get the status
    ``blank``, ``bad_id`` or ``no_class``.
    """
    raw_id = get("pieces", 0)
    split_df = _with_column_evaluated_once(
        lines, "pieces", split(rtrim("line"), " ", 3)
    )
    parsed_df = _with_column_evaluated_once(
        split_df,
        "number",
        when(raw_id.rlike(_INTEGER_PATTERN), raw_id.try_cast("long")),
    )
    is_valid = isnotnull("number") & (size("pieces") > 1)
    status = (
        when(is_valid, "ok")
        .when(isnull("line") | (rtrim("line") == ""), "blank")
        .when(isnull("number"), "bad_id")
        .otherwise("no_class")
    )
    return parsed_df.select(
        *lines.columns,
        status.alias("status"),
        when(is_valid, col("number")).alias("record_id"),
        when(is_valid, get("pieces", 1)).alias("label"),
    )


def parse_points(lines: DataFrame, dim: int | None) -> DataFrame:
    """Parse lines of ``dim`` comma-separated finite decimal numbers into ``vec``.

    Trailing commas and whitespace around the numbers are allowed. Malformed lines get the status
    ``blank``, ``bad_number`` or, unless ``dim`` is None, ``bad_dimension``.
    """
    if dim is not None:
        require_at_least(1, dim=dim)
    numbers = split(F.expr("trim(trailing ',' from line)"), ",").try_cast(
        "array<double>"
    )
    parsed_df = _with_column_evaluated_once(
        lines, "numbers", when(col("line").rlike(_DECIMAL_LIST_PATTERN), numbers)
    )
    is_valid = is_finite_vector("numbers", dim)
    status = (
        when(is_valid, "ok")
        .when(isnull("line") | (btrim("line", lit(", ")) == ""), "blank")
        .when(is_finite_vector("numbers"), "bad_dimension")
        .otherwise("bad_number")
    )
    vec = when(is_valid, col("numbers"))
    return parsed_df.select(*lines.columns, status.alias("status"), vec.alias("vec"))


def infer_dimension(lines: DataFrame) -> int:
    """Return the most common point dimension, or 1 if no line parses as a point."""
    dim_counts = (
        get_valid_rows(parse_points(lines, None))
        .groupBy(size("vec").alias("dim"))
        .count()
    )
    most_common = dim_counts.orderBy(desc("count"), "dim").first()
    return most_common.dim if most_common else 1


def get_valid_rows(parsed_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows without the ``line`` and ``status`` columns.

    If ``strict`` is set, raise ``MalformedInputError`` when any line is malformed.
    """
    if strict and (bad_row := get_malformed_rows(parsed_df).first()):
        location = f"line {bad_row.line_id}" if "line_id" in bad_row else "a line"
        raise MalformedInputError(
            f"{location} is malformed ({bad_row.status}): {reprlib.repr(bad_row.line)}"
        )
    return parsed_df.where("status = 'ok'").drop("line", "status")


def get_malformed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows with their original columns and ``status``."""
    return parsed_df.where("status != 'ok'").drop("record_id", "label", "vec")


def load(
    parsed_df: DataFrame, table_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write valid rows to a new table and malformed rows to a new quarantine table.

    Returns the union of both tables, with each row's ``status``. If ``strict`` validation fails,
    nothing is written.
    """
    # Persist so that lines are parsed only once, keeping the raw text only for malformed rows.
    with persisted(
        parsed_df.withColumn("line", F.expr("if(status = 'ok', null, line)"))
    ) as cached_df:
        valid_df = get_valid_rows(cached_df, strict)
        malformed_df = get_malformed_rows(cached_df)
        valid_df.write.parquet(table_path)
        malformed_df.write.parquet(quarantine_path)
    spark = parsed_df.sparkSession
    table_df = (
        spark.read.schema(valid_df.schema)
        .parquet(table_path)
        .withColumn("status", lit("ok"))
    )
    quarantine_df = spark.read.schema(malformed_df.schema).parquet(quarantine_path)
    return table_df.unionByName(quarantine_df, allowMissingColumns=True)


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so that downstream filters do not recompute it."""
    return df.withColumn(name, explode(array(expr)))

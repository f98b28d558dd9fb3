"""Helpers for building small test DataFrames and inspecting their results and query plans."""

import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_points_df(spark, vecs):
    """Build a points DataFrame from an id-to-vector dict, or from a list using indices as ids."""
    pairs = vecs.items() if isinstance(vecs, dict) else enumerate(vecs)
    return make_df(spark, pairs, "id bigint, vec array<double>")


def collect_ordered_ids(df, order_col="pick"):
    return [row.id for row in sorted(df.collect(), key=lambda row: row[order_col])]


def collect_single_row(df):
    (row,) = df.collect()
    return row


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange\b", get_physical_plan(df)))

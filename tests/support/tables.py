"""Access a directory of test tables through Spark, DuckDB or plain Python values."""

import math
from functools import cached_property

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyspan.sources.tables import SCHEMAS, table_path
from tests.support import brute_force as brute

_BANNED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class TableFixtures:
    def __init__(self, spark, folder, settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.sql = duckdb.connect()
        for name in SCHEMAS:
            self.sql.read_parquet(table_path(folder, name)).create_view(name)

    def run(self, query):
        """Collect the query's rows, asserting no cross joins or row-at-a-time Python UDFs."""
        with self.settings():
            result_df = query(self.spark, self.folder)
            rows = result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [name for name in _BANNED_OPERATORS if name in plan], plan
        return rows

    def check(self, query, expected):
        """Assert that the query output matches ``expected``: DuckDB SQL or a list of rows."""
        rows = self.run(query)
        if isinstance(expected, str):
            relation = self.sql.sql(expected)
            assert (
                not rows or list(rows[0].asDict()) == relation.columns
            ), relation.columns
            expected = relation.fetchall()
        assert_same_rows(rows, expected)

    def has_more_than(self, k, points, query):
        """Return whether there are more than ``k`` points. If not, assert that the query raises."""
        if len(points) <= k:
            with pytest.raises(ValueError, match="below the number of points"):
                self.run(query)
        return len(points) > k

    def rows(self, table_name):
        return pq.read_table(table_path(self.folder, table_name)).to_pylist()

    def column(self, table_name, key_col, value_col):
        return {row[key_col]: row[value_col] for row in self.rows(table_name)}

    def points(self, table_name, id_col, vec_col, dim):
        vecs = self.column(table_name, id_col, vec_col)
        return {
            id_: vecs[id_] for id_ in sorted(vecs) if brute.is_valid(vecs[id_], dim)
        }

    @cached_property
    def features(self):
        return self.points("feature_points", "point_id", "vec", 16)

    @cached_property
    def labels(self):
        return self.column("feature_points", "point_id", "label")

    @cached_property
    def classes(self):
        groups = brute.group_points(self.features, self.labels.get)
        return {label: points for label, points in groups.items() if label is not None}

    @cached_property
    def probes(self):
        return self.points("probe_points", "probe_id", "vec", 16)

    @cached_property
    def feed(self):
        return self.points("point_feed", "point_id", "vec", 2)

    @cached_property
    def embeddings(self):
        return self.points("embeddings", "vec_id", "embedding", 64)

    @cached_property
    def line_points(self):
        vecs = {
            row["line_id"]: brute.parse_point(row["line"])
            for row in self.rows("point_lines")
        }
        return {id_: vec for id_, vec in vecs.items() if brute.is_valid(vec, 3)}

    @cached_property
    def sets(self):
        """Return (set_id, k, valid points) for each point set with k >= 1."""
        vecs = self.column("set_points", "point_id", "vec")
        members = brute.group_points(
            vecs, self.column("set_points", "point_id", "set_id").get
        )
        return [
            (
                set_id,
                k,
                {
                    i: vec
                    for i, vec in members[set_id].items()
                    if brute.is_valid(vec, dim)
                },
            )
            for set_id, dim, k in map(dict.values, self.rows("point_sets"))
            if k is not None and k >= 1
        ]

    @cached_property
    def records(self):
        return [
            parsed
            for row in self.rows("class_lines")
            if (parsed := brute.record(row["line"]))
        ]

    @cached_property
    def documents(self):
        return [row for row in self.rows("doc_lines") if row["text"] is not None]

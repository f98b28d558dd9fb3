"""Synthetic corpora and pure Python reference implementations of the operators."""

import re
from itertools import combinations

import duckdb
from pyspark.sql.functions import lit

from tests.support.frames import make_df
from tests.support.tables import assert_same_rows

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = "id given_id n content fingerprint serial path weight lines cell place _salt a.b".split()


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a three-partition DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``.

    Each item is either a row tuple or a bare text, which gets its index as its id.
    """
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("x"))
    return make_df(spark, rows, schema).repartition(3).withColumns(extra_columns)


def assert_keeps_other_columns(rows):
    assert all(row[name] == "x" for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(rng, n_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    tokens = text.split(" ")
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def meets_jaccard_threshold(a, b, percent=80):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def find_connected_components(ids, has_edge):
    """Map each id to the smallest id in its connected component, as defined by ``has_edge``."""
    components = {id_: {id_} for id_ in ids}
    for a, b in combinations(ids, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}


def assert_equals_sql(result_df, sql, dataset_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{dataset_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())

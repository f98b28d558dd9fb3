"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyspan.sources.tables import SCHEMAS, table_path

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
WORDS = [
    "red",
    "Red",
    "fox,",
    "",
    "a\tb",
    "a\u00a0b",
    "\u00e9",
    "e\u0301",
    "\U0001f600",
    "\uffee",
]
TEXTS = [
    None,
    "",
    " ",
    "   ",
    " lead",
    "trail  ",
    "two  spaces",
    "\t",
    "\ufeffmark",
    "z" * 3000,
]
LABELS = ["pear", "Pear", "pear ", "", "\U0001f350", "\uffee", None]
RECORD_LINES = [
    *[
        None,
        "",
        "  ",
        "id class",
        " 7 pear",
        "7",
        "7 ",
        "7   ",
        "7\tpear",
        "7\t pear",
        "7.0 pear",
    ],
    *[
        "7  pear",
        "+7 pear",
        "007 fig extra",
        "-5 Plum ",
        "-0 a\tb",
        "+ pear",
        "--1 pear",
    ],
    *[
        "\u0667 pear",
        "7\u2028 pear",
        "1e3 pear",
        "1_000 pear",
        "0x1F pear",
        "0" * 40 + "7 fig",
    ],
    *[f"{number} edge" for number in (LONG_MIN - 1, LONG_MIN, LONG_MAX, LONG_MAX + 1)],
]
POINT_LINES = [
    *[
        None,
        "",
        " ",
        ",,,",
        " , ",
        "\t",
        "x,y,z",
        "1,2",
        "1,2,3,4",
        "1,,3",
        ",1,2,3",
        "1;2;3",
    ],
    *[
        "1,2,3,",
        "1,2,3,,",
        "1,2,3, ",
        " 1 ,\t2,3\x01",
        "+1.,-.5,1E+1",
        "1e-999,0,-0",
        "1 2,3,4",
    ],
    *[
        "NaN,1,2",
        "Infinity,1,2",
        "1e999,1,2",
        "1e999,1",
        "1d,2,3",
        "1f,2,3",
        "0x1p1,2,3",
    ],
    *[
        ".,1,2",
        "e,1,2",
        "1e,1,2",
        "+-1,1,2",
        "1,2,3\u2028",
        "1,2,\u00a03",
        ",".join("1" * 5000),
    ],
]


def odd_rows(n=300, seed=1, far=40.0):
    """Generate tables with ties, duplicates, nulls, extreme ids and invalid vectors.

    The data is skewed: one hot key accounts for a third of each table.
    """
    rng = random.Random(seed)

    def choose_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def make_ids(count):
        return [LONG_MIN, LONG_MAX, *rng.sample(range(-3 * count, 3 * count), count)][
            :count
        ]

    def make_timestamp(nullable=True):
        timestamp = datetime(2025, 3, 3) + timedelta(hours=12 * rng.randrange(28))
        return None if nullable and rng.random() < 0.1 else timestamp

    def make_vector(dim):
        draw = rng.random()
        if draw < 1 / 3:
            return [3.0] * dim
        vec = [
            float(rng.randrange(3)) * (far if draw > 0.98 else 1) for _ in range(dim)
        ]
        if draw > 0.4:
            return vec
        invalid_suffixes = [[None], [math.nan], [math.inf], [-math.inf], [], [1.0, 1.0]]
        return rng.choice(
            [None, [], *[vec[1:] + suffix for suffix in invalid_suffixes]]
        )

    def make_text():
        return " ".join(choose_skewed(WORDS) for _ in range(rng.randrange(1, 12)))

    def make_rows(edge_cases, factory):
        return zip(
            make_ids(n + len(edge_cases)), [*edge_cases, *[factory() for _ in range(n)]]
        )

    def make_message(id_):
        sent_at = make_timestamp(nullable=False)
        lag = rng.choice([-5, 0, 3600, 3600.000001, 90_000, None])
        event_time = None if lag is None else sent_at - timedelta(seconds=lag)
        return (
            id_,
            choose_skewed(["north", "North", "", None]),
            event_time,
            sent_at,
            make_vector(2),
        )

    def make_record_line():
        return f"{choose_skewed([0, 64, -5, rng.randrange(999)])} {choose_skewed(LABELS[:-1])}"

    def make_point_line():
        return ",".join(str(rng.randrange(4) / 10) for _ in range(3))

    def make_multiline_text():
        return "".join(
            make_text() + rng.choice(["\n", "\r", "\r\n", "\n\n", "\x85"]) for _ in "ab"
        )

    sources = ["web", "Web", "", None]
    doc_lines = [
        (id_, choose_skewed(sources), make_timestamp(), line)
        for id_, line in make_rows(TEXTS, make_text)
    ]
    doc_ids = [row[0] for row in doc_lines] + [10**12]
    sets = [
        (0, 2, 7),
        (1, 1, 4),
        (2, 40, 3),
        (3, None, 2),
        (4, 2, None),
        (5, 2, 0),
        (6, 3, 500),
    ]
    sets += [(7, 0, 2), (8, 2, 1), (-9, 2, -1)]
    parent_sets = [choose_skewed([*sets, (None, 2, 1), (99, 2, 1)]) for _ in range(n)]
    messages = [make_message(id_) for id_ in make_ids(n)]
    return {
        "doc_lines": doc_lines,
        "doc_classes": [
            (choose_skewed(doc_ids), choose_skewed(LABELS), make_timestamp())
            for _ in range(n)
        ]
        * 2,
        "class_lines": [
            (id_, choose_skewed(sources[:-1]), make_timestamp(), line)
            for id_, line in make_rows(RECORD_LINES, make_record_line)
        ],
        "point_lines": list(make_rows(POINT_LINES, make_point_line)),
        "feature_points": [
            (id_, choose_skewed(LABELS), make_timestamp(), make_vector(16))
            for id_ in make_ids(n)
        ],
        "probe_points": [(id_, make_vector(16)) for id_ in make_ids(12)]
        + [(999, [-900.0] * 16)],
        "point_sets": [*sets, (10, 2, 2)],
        "set_points": [
            (id_, parent[0], make_vector(parent[1] or 2))
            for id_, parent in zip(make_ids(n), parent_sets)
        ],
        "point_feed": messages + [choose_skewed(messages) for _ in range(n)],
        "documents": [
            (
                id_,
                body,
                choose_skewed(["en", "it", None]) if body and body.strip() else "blank",
            )
            for id_, body in make_rows(TEXTS, make_multiline_text)
        ],
        "embeddings": [(id_, make_vector(64)) for id_ in make_ids(n)],
    }


def copies(n):
    """Generate tables of ``n`` rows that are identical except for their ids."""
    day = datetime(2025, 3, 5)
    row_templates = {
        "doc_lines": ("web", day, "  "),
        "doc_classes": ("pear", day),
        "class_lines": ("web", day, "1 pear"),
        "point_lines": ("1,2,3",),
        "feature_points": ("pear", day, [0.1] * 16),
        "probe_points": ([0.1] * 16,),
        "point_sets": (2, 3),
        "set_points": (1, [0.1] * 2),
        "point_feed": ("north", day, day, [0.1] * 2),
        "documents": ("  ", "en"),
        "embeddings": ([0.1] * 64,),
    }
    return {
        name: [(id_ + 1, *row) for id_ in range(n)]
        for name, row in row_templates.items()
    }


BUILDERS = {
    "odd_rows": odd_rows,
    "no_probes": lambda: odd_rows() | {"probe_points": []},
    "far_outliers": lambda: odd_rows(seed=2, far=1e12),
    "no_rows": lambda: copies(0),
    "one_row": lambda: copies(1),
    "equal_rows": lambda: copies(200),
}


def write_tables(tables, folder):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_path(str(folder), name))
    return folder

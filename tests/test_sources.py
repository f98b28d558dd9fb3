"""Tests for reading, loading and storing data. The malformed lines are synthetic."""

import gzip
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from tallyspan import workspace
from tallyspan.operators.incremental import CurrentClasses, DailyCoresets, WordCounts
from tallyspan.operators.ranking import assign_consecutive_index
from tallyspan.settings import configured
from tallyspan.sources import parsing, readers, stored_table, text_files
from tests.support.frames import make_df

BOM = "\N{BYTE ORDER MARK}"


def lines(spark, *texts):
    return make_df(spark, enumerate(texts), "line_id bigint, line string")


def make_text_df(spark, *texts):
    return make_df(spark, zip(texts), "text string")


@pytest.mark.parametrize("n_files", [1, 5])
def test_documents_round_trip_through_text_files(spark, tmp_path, n_files):
    texts = [f"{BOM}a", "", ' "b", c ', "d e\x85f\x00", BOM, "g\n\nh\r\ni\rj\r", None]
    text_files.write_documents(
        make_text_df(spark, *texts).repartition(n_files), str(tmp_path / "out")
    )
    actual = [
        row.text
        for row in text_files.read_documents(spark, str(tmp_path / "out")).collect()
    ]
    assert sorted(actual) == sorted([*texts[:5], "g", "", "h", "i", "j"])


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    input_lines = [f"line {i}" if i % 7 else "" for i in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(input_lines[:50]) + "\n")
    (tmp_path / "b.txt").write_text("")
    (tmp_path / "c.txt.gz").write_bytes(
        gzip.compress("\r\n".join(input_lines[50:100]).encode())
    )
    (tmp_path / "d.txt").write_text("\n".join(input_lines[100:]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        numbered_df = text_files.read_documents(spark, str(tmp_path), numbered=True)
        assert numbered_df.rdd.getNumPartitions() > 10
        assert sorted(numbered_df.collect()) == list(enumerate(input_lines))


def test_line_numbers_are_stable_when_split_size_changes_before_action(spark, tmp_path):
    (tmp_path / "points.csv").write_text("".join(f"{i},0\n" for i in range(2000)))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        points_df = readers.read_points(spark, str(tmp_path), dim=2)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1300}):
        assert sorted(points_df.collect()) == [(i, [i, 0]) for i in range(2000)]


def test_consecutive_index_raises_when_rows_change_between_passes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("line\n" * 500)
    positions_df = spark.read.text(str(tmp_path)).selectExpr(
        "_metadata.file_block_start as run", "monotonically_increasing_id() as serial"
    )
    numbered_df = assign_consecutive_index(
        positions_df, ["run"], "serial", "line_id", start=0
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        with pytest.raises(Exception, match="rows changed"):
            numbered_df.collect()


def test_read_points_uses_line_numbers_and_most_common_dimension(spark, tmp_path):
    (tmp_path / "points.csv").write_text("x,y\n 1.5 ,1e3,\n1,2,3\n\n-4,+.5\n")
    points_df = readers.read_points(spark, str(tmp_path / "points.csv"))
    assert sorted(points_df.collect()) == [(1, [1.5, 1000.0]), (4, [-4.0, 0.5])]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "bad", ["", "7", "7 ", "x pear", " 7 pear", f"{2**63} pear", None]
)
def test_strict_mode_rejects_malformed_records(spark, bad, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(parsing.MalformedInputError):
            parsing.get_valid_rows(
                parsing.parse_records(lines(spark, "1 pear", bad)), strict=True
            )


@pytest.mark.parametrize("bad", ["", "1,,2", "1,x", "NaN,1", "1e999,1", "1,2,3"])
def test_strict_load_of_malformed_points_writes_nothing(spark, tmp_path, bad):
    parsed_df = parsing.parse_points(lines(spark, "1,2", bad), dim=2)
    with pytest.raises(parsing.MalformedInputError):
        parsing.load(
            parsed_df, str(tmp_path / "table"), str(tmp_path / "bad"), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_load_writes_table_and_quarantine_without_overwriting(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "bad")
    parsed_df = parsing.parse_records(
        lines(spark, "3 fig ignored", "7  pear", " 7 pear ")
    )
    parsing.load(parsed_df, *paths)
    assert sorted(spark.read.parquet(paths[0]).collect()) == [(0, 3, "fig"), (1, 7, "")]
    assert spark.read.parquet(paths[1]).collect() == [(2, " 7 pear ", "bad_id")]
    with pytest.raises(Exception, match="already exists"):
        parsing.load(parsed_df, *paths)


def test_upserts_are_compacted_and_duplicate_loads_are_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PARTIAL_VERSIONS", 2)
    table = stored_table.VersionedTable(
        spark, str(tmp_path / "a table"), "key int, n int", ["key"]
    )
    assert table.read().isEmpty() and not table.superseded()
    for load_id, key in [(1, None), (2, 1), (3, None), (4, 2), (5, 1), (2, 9)]:
        table.upsert(make_df(spark, [(key, load_id)], "key int, n int"), load_id)
    assert dict(table.read().collect()) == {None: 3, 1: 5, 2: 4}
    assert table.read().count() == len(table.superseded()) == 3


def test_upsert_does_not_list_full_version_history(spark, tmp_path, monkeypatch):
    for version in range(1, 1001):
        (tmp_path / f"{version}/full_None_old").mkdir(parents=True)
        (tmp_path / f"{version}/full_None_old/_SUCCESS").touch()
    patterns = []

    def spy_find_paths(spark, folder, pattern):
        patterns.append(pattern)
        return workspace.find_paths(spark, folder, pattern)

    monkeypatch.setattr(stored_table, "find_paths", spy_find_paths)
    table = stored_table.VersionedTable(spark, str(tmp_path), "key int", ["key"])
    table.upsert(make_df(spark, [(7,)], "key int"), load=5)
    assert len(patterns) < 30 and not any(
        "*" in pattern.split("/")[0] for pattern in patterns
    )
    assert list(tmp_path.glob("1001/changes_5_*")) and table.read().collect() == [(7,)]


def test_word_count_merge_can_be_retried_after_partial_failure(spark, tmp_path):
    counts = WordCounts(spark, str(tmp_path))
    counts.merge(make_text_df(spark, "a b"), load=1)
    counts.merge(make_text_df(spark, "b lost"), load=2)
    # Remove the second version's _SUCCESS marker to simulate a writer crashing before commit.
    next(tmp_path.glob("2/*/_SUCCESS")).unlink()
    assert sorted(counts.table.read().collect()) == [("a", 1, 1, 1), ("b", 1, 1, 1)]
    for load_id in (2, 2, 1):
        counts.merge(make_text_df(spark, "b c"), load_id)
    assert sorted(counts.table.read().collect()) == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 2),
        ("c", 1, 2, 2),
    ]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_current_classes_do_not_depend_on_load_order(spark, tmp_path, order):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    batches = [
        [(1, "new", late), (2, "b", early), (3, "undated", None), (3, None, late)],
        [(1, "old", early), (1, "a", None), (2, "new", early), (4, "b", None)],
    ]
    current_classes = CurrentClasses(spark, str(tmp_path))
    for load_id, batch_index in enumerate(order):
        batch_df = make_df(
            spark,
            batches[batch_index],
            "doc_id bigint, label string, assigned_at timestamp_ntz",
        )
        current_classes.upsert(batch_df, load_id)
    actual = sorted(current_classes.with_class_sizes().drop("assigned_at").collect())
    assert actual == [(1, "new", 1), (2, "b", 2), (3, "undated", 1), (4, "b", 2)]


def test_rerunning_a_day_replaces_only_its_coreset(spark, tmp_path):
    def make_daily_points_df(day, id_range):
        return spark.range(*id_range).select(
            lit(day).cast("date").alias("day"), "id", expr("array(double(id)) as vec")
        )

    coresets = DailyCoresets(spark, str(tmp_path))
    monday = date(2025, 3, 3)
    coresets.store(
        make_daily_points_df(monday, (0, 2)).union(
            make_daily_points_df(None, (10, 13))
        ),
        k=3,
    )
    coresets.store(make_daily_points_df(None, (20, 21)), k=3)
    selected_df = coresets.choose(5).select("id", "day", "n_stored")
    assert selected_df.collect() == [(0, monday, 3), (1, monday, 3), (20, None, 3)]


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR)
    initial_count = len(workspace.find_paths(spark, checkpoint_dir, "*/rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert (
        len(workspace.find_paths(spark, checkpoint_dir, "*/rdd-*")) == initial_count + 1
    )
    assert workspace.generate_unique_path(spark, "table").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )

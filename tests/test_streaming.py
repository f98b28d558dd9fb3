"""Tests for streaming jobs with crashes, late data and long streams. All input is synthetic."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallyspan.settings import configured
from tallyspan.sources.stored_table import VersionedTable
from tallyspan.sources.tables import SCHEMAS
from tallyspan.streaming.counts import (
    ClassCountStream,
    HourlyTopClassStream,
    WordCountStream,
)
from tallyspan.streaming.geometry import CenterCoverageStream
from tallyspan.streaming.intake import PointIngestionStream
from tallyspan.streaming.job import STATE_STORE, read_parquet_stream
from tallyspan.streaming.selection import DiversityStream, KCenterStream
from tests.support import brute_force as brute
from tests.support.frames import make_df, collect_single_row, make_points_df


def write_and_process_batch(job, batch_df):
    """Write the batch as one input file and run the job until all available data is processed."""
    input_dir = f"{job.folder}/inbox"
    batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    job.catch_up(read_parquet_stream(job.spark, input_dir, batch_df.schema))


@pytest.fixture
def deliver_and_crash(monkeypatch):
    """Like ``write_and_process_batch``, but fail between the sink write and checkpoint commit."""
    original_write = VersionedTable._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("the machine is gone")

    def process_batch_and_crash(job, batch_df):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "_write", write_and_fail)
            write_and_process_batch(job, batch_df)

    return process_batch_and_crash


def test_word_count_stream_recovers_from_crash(spark, tmp_path, deliver_and_crash):
    job = WordCountStream(spark, str(tmp_path))
    deliver_and_crash(job, make_df(spark, [("a a b",)], "text string"))
    write_and_process_batch(
        WordCountStream(spark, str(tmp_path)), make_df(spark, [("a c",)], "text string")
    )
    assert sorted(job.result().collect()) == [("a", 3, 2), ("b", 1, 1), ("c", 1, 1)]


def test_state_store_defaults_to_rocksdb_unless_configured(spark, tmp_path):
    def get_state_store_metric_names(job_dir):
        make_df(spark, [("a b",)], "text string").write.parquet(f"{job_dir}/inbox")
        stream_df = read_parquet_stream(spark, f"{job_dir}/inbox", "text string")
        (query,) = WordCountStream(spark, job_dir).start(stream_df, availableNow=True)
        query.awaitTermination()
        return "".join(query.lastProgress.stateOperators[0].customMetrics)

    assert "rocksdb" in get_state_store_metric_names(str(tmp_path / "default"))
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with configured(spark, {STATE_STORE: hdfs_provider}):
        assert "rocksdb" not in get_state_store_metric_names(str(tmp_path / "chosen"))


def test_ingestion_deduplicates_table_and_quarantine_rows(spark, tmp_path):
    sent_at = datetime(2025, 3, 3)
    messages = [
        (1, "north", sent_at, sent_at, [1.0, 2.0]),
        (2, "north", sent_at, sent_at, [1.0]),
    ]
    job = PointIngestionStream(spark, str(tmp_path), dim=2)
    assert job.result().isEmpty()
    for _ in range(2):
        write_and_process_batch(job, make_df(spark, messages, SCHEMAS["point_feed"]))
    assert (
        collect_single_row(job.points()).point_id,
        collect_single_row(job.quarantine()).point_id,
    ) == (1, 2)


def test_coverage_stream_recovers_from_crash(spark, tmp_path, deliver_and_crash):
    job = CenterCoverageStream(
        spark, str(tmp_path), make_points_df(spark, [[0], [100]])
    )
    deliver_and_crash(job, make_points_df(spark, [[1], [-5]]))
    write_and_process_batch(job, make_points_df(spark, {7: [3]}))
    assert sorted(job.result().collect()) == [(0, 3, 5.0, 3.0), (1, 0, None, None)]


def test_diversity_stream_recovers_from_crash_and_keeps_duplicate_vectors(
    spark, tmp_path, deliver_and_crash
):
    job = DiversityStream(spark, str(tmp_path), k=4, capacity=8)
    deliver_and_crash(job, make_points_df(spark, [[0]] * 50))
    write_and_process_batch(
        job, make_points_df(spark, dict.fromkeys(range(50, 100), [9]))
    )
    assert sorted(row.vec for row in job.result().collect()) == [[0], [0], [9], [9]]
    summary = collect_single_row(job.summary.read())
    assert summary.n_rows == 100 and len(summary.kept) <= 8


def test_malformed_lines_are_quarantined(spark, tmp_path):
    job = ClassCountStream(spark, str(tmp_path))
    write_and_process_batch(
        job, make_df(spark, zip(["1 pear", "pear", "2 fig", "3 pear"]), "line string")
    )
    assert sorted(job.result().collect()) == [("fig", 1, False), ("pear", 2, True)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).collect() == [
        ("pear", "bad_id")
    ]


def test_late_records_update_earlier_hourly_window(spark, tmp_path):
    def make_records_df(day, *labels):
        rows = [(datetime(2025, 3, day, 9, 30), f"1 {label}") for label in labels]
        return make_df(spark, rows, "written_at timestamp_ntz, line string")

    job = HourlyTopClassStream(spark, str(tmp_path))
    write_and_process_batch(
        job,
        make_records_df(3, "pear", "pear", "fig").union(
            make_records_df(20, "plum", "plum")
        ),
    )
    assert min(job.result().collect()) == (date(2025, 3, 3), 9, "pear", 2, 3)
    write_and_process_batch(
        job, make_records_df(3, "fig").union(make_records_df(20, "apple"))
    )
    assert sorted(job.result().collect()) == [
        (date(2025, 3, 3), 9, "fig", 2, 4),
        (date(2025, 3, 20), 9, "plum", 2, 3),
    ]


def test_summaries_of_batch_spanning_many_blocks(spark, cramped, tmp_path):
    points = dict(enumerate(np.random.default_rng(1).normal(size=(600, 3)).tolist()))
    k_center_job = KCenterStream(spark, str(tmp_path / "centers"), k=4, capacity=32)
    diversity_job = DiversityStream(spark, str(tmp_path / "diverse"), k=4, capacity=32)
    for job in (k_center_job, diversity_job):
        write_and_process_batch(job, make_points_df(spark, points))
    radius = brute.covering_radius(
        points, [row.id for row in k_center_job.result().collect()]
    )
    assert radius <= 1.5 * brute.covering_radius(points, brute.centers(points, 4))
    selected_ids = [row.id for row in diversity_job.result().collect()]
    reference_ids = brute.matching(points, 4)
    means = [
        brute.mean_distance(brute.subset(points, ids))
        for ids in (selected_ids, reference_ids)
    ]
    assert means[0] >= 0.9 * means[1]


def test_summary_stays_bounded_and_covers_drifting_stream(spark, tmp_path):
    job = KCenterStream(spark, str(tmp_path), k=4, capacity=32)
    all_points = {}
    rng = np.random.default_rng(0)
    for batch_id in range(4):
        batch_points = dict(
            enumerate((rng.random((300, 2)) + [batch_id, 0]).tolist(), 300 * batch_id)
        )
        write_and_process_batch(job, make_points_df(spark, batch_points))
        all_points |= batch_points
        assert len(collect_single_row(job.summary.read()).kept) <= 32
    radius = brute.covering_radius(
        all_points, [row.id for row in job.result().collect()]
    )
    assert radius <= 1.5 * brute.covering_radius(
        all_points, brute.centers(all_points, 4)
    )

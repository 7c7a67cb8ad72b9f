"""Tests for streaming query recovery after a mid-batch crash and restart."""

from __future__ import annotations

import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import timestamp_at, make_change, fail_once, make_feed_df, rows
from tidemark.crm import FILES, LINKS
from tidemark.plans.replica import Replica
from tidemark.specs import ColumnSpec, TableSpec
from tidemark.streaming.drop_folder import FileArrivalStreamReader
from tidemark.streaming.monitors import (
    StreamingAggregateTable,
    compute_document_readiness,
    compute_poll_progress,
    stream_change_log,
)
from tidemark.streaming.runner import StreamRunner, read_feed_stream
from tidemark.streaming.syncs import stream_load_csv, stream_sync


class CrashAfterWriteRunner(StreamRunner):
    """Stream runner that fails after applying a micro-batch but before committing it to the checkpoint."""

    def for_each_increment(self, stream, apply, *mode):
        def apply_and_crash(batch_df, label):
            apply(batch_df, label)
            raise InterruptedError("stopped by the test")

        return super().for_each_increment(stream, apply_and_crash, *mode)


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(spark, str(tmp_path))


@pytest.fixture
def runner(replica):
    return StreamRunner(replica.path("checkpoint"))


@pytest.fixture
def deliver(spark, replica):
    """Return a function that appends changes to a feed's directory and returns a stream reading from it."""

    def append_changes(feed, *changes):
        make_feed_df(spark, feed, *changes).write.parquet(
            replica.path(feed.name), mode="append"
        )
        return read_feed_stream(spark, feed, replica.path(feed.name))

    return append_changes


def crash_and_resume(start_query, runner):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query(CrashAfterWriteRunner(runner.checkpoint)).awaitTermination()
    start_query(runner).awaitTermination()


def test_batch_replay_is_idempotent_and_late_rows_are_applied(replica, runner, deliver):
    stream = deliver(
        LINKS, make_change("a", 5, visibility="first"), make_change(None, 5)
    )
    crash_and_resume(
        lambda runner: stream_sync(stream, replica.link_sync(), runner), runner
    )
    deliver(LINKS, make_change("a", 5, visibility="tied"), make_change("late", 1))
    stream_sync(stream, replica.link_sync(), runner).awaitTermination()

    assert rows(replica.links.read(), "id", "visibility") == [
        ("a", "first"),
        ("late", None),
    ]
    assert rows(replica.journal("link_ledger").entries(), "id") == [
        (None,),
        ("a",),
        ("a",),
        ("late",),
    ]


def test_processing_time_stream_stays_active_and_new_checkpoint_is_not_treated_as_replay(
    replica, runner, deliver
):
    stream = deliver(LINKS, make_change("a", 1))
    stream_sync(stream, replica.link_sync(), runner).awaitTermination()
    query = stream_sync(
        stream,
        replica.link_sync(),
        StreamRunner(replica.path("another"), every="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows(replica.journal("link_ledger").entries(), "id") == [("a",), ("a",)]


def test_change_log_drops_duplicates_regardless_of_lateness(replica, runner, deliver):
    log = replica.journal("log")
    stream = deliver(
        LINKS, make_change("a", 1), make_change("a", 1), make_change("", 1)
    )
    crash_and_resume(
        lambda runner: stream_change_log(stream, LINKS, log, runner), runner
    )
    deliver(
        LINKS,
        make_change("a", 1, received_at=datetime(2035, 1, 1)),
        make_change("a", 1, visibility=""),
    )
    stream_change_log(stream, LINKS, log, runner).awaitTermination()
    assert rows(log.entries(), "id", "system_modstamp", "visibility") == [
        ("a", timestamp_at(1), None),
        ("a", timestamp_at(1), ""),
    ]


def test_poll_counts_are_correct_after_replay(replica, runner, deliver):
    stream = deliver(LINKS, make_change("b", 7), make_change(None, 9))
    progress = StreamingAggregateTable(
        compute_poll_progress(stream, LINKS, 25),
        "poll_time",
        replica.journal("progress"),
    )
    crash_and_resume(progress.start, runner)
    deliver(LINKS, make_change("a", 7))
    progress.start(runner).awaitTermination()
    assert rows(progress.read()) == [
        (datetime(2025, 1, 1, 0, 25), 3, 2, timestamp_at(7), "a")
    ]


def test_document_becomes_ready_when_its_file_arrives(replica, runner, deliver):
    link_stream = deliver(LINKS, make_change("L1", 1))
    version_stream = deliver(FILES, make_change("V0", 1))
    readiness = StreamingAggregateTable(
        compute_document_readiness(link_stream, version_stream),
        "content_document_id",
        replica.journal("readiness"),
    )
    readiness.start(runner).awaitTermination()
    assert rows(readiness.read()) == [
        ("D1", timestamp_at(0), None, "awaiting_file", None)
    ]

    deliver(
        FILES,
        make_change("V1", 1, version_data_url="u", received_at=timestamp_at(2999)),
    )
    readiness.start(runner).awaitTermination()
    assert rows(readiness.read()) == [
        ("D1", timestamp_at(0), timestamp_at(2999), "ready", 2)
    ]


@pytest.mark.parametrize("stop_before", ["table", "log"])
def test_each_incoming_file_is_loaded_exactly_once(
    replica, runner, tmp_path, monkeypatch, stop_before
):
    table = replica.append_table(
        TableSpec("people", (ColumnSpec("id", is_key=True), ColumnSpec("age", "Int32")))
    )
    quarantine = replica.journal("quarantine")
    log = replica.journal("log")
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()

    def load_available_files():
        stream_load_csv(
            str(drop_dir), table, quarantine, log, runner
        ).awaitTermination()

    (drop_dir / "1.csv").write_text("id,age\na,1\nb,old\n")
    (drop_dir / "2[1].csv").write_text("")
    fail_once(monkeypatch, {"table": table, "log": log}[stop_before], "append")
    with pytest.raises(StreamingQueryException):
        load_available_files()
    (drop_dir / "3 é.csv").write_text("ID\na\nb\n")
    load_available_files()
    (drop_dir / "_c.csv").write_text("id\nc\n")
    load_available_files()
    load_available_files()

    assert rows(table.read()) == [("a", 1), ("b", None), ("c", None)]
    assert len(list(log.commits())) == 3
    assert rows(quarantine.entries(), "file_name", "id", "outcome") == [
        ("1.csv", "b", "rejected"),
        ("3 é.csv", "a", "refused"),
    ]
    assert rows(log.entries().drop("error")) == [
        ("1.csv", 2, 1, 0, 1),
        ("2[1].csv", 0, 0, 0, 0),
        ("3 é.csv", 2, 0, 1, 1),
        ("_c.csv", 1, 0, 0, 1),
    ]


def test_idle_trigger_starts_no_job_and_logged_file_name_is_not_reloaded(
    spark, replica, runner, tmp_path
):
    table = replica.append_table(TableSpec("people", (ColumnSpec("id", is_key=True),)))
    log = replica.journal("log")
    drop_dir = tmp_path / "drop"
    interval_runner = StreamRunner(runner.checkpoint, "50 milliseconds")
    drop_dir.mkdir()
    (drop_dir / "1.csv").write_text("id\na\n")
    query = stream_load_csv(
        str(drop_dir), table, replica.journal("quarantine"), log, interval_runner
    )

    def get_latest_job_id() -> int:
        time.sleep(0.5)
        query.processAllAvailable()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    try:
        baseline_job_id = get_latest_job_id()
        (drop_dir / "1.csv").rename(tmp_path / "1.csv")
        assert get_latest_job_id() == baseline_job_id
        (tmp_path / "1.csv").write_text("id\nb\n")
        (tmp_path / "1.csv").rename(drop_dir / "1.csv")
        assert get_latest_job_id() > baseline_job_id
    finally:
        query.stop()
    assert rows(table.read()) == [("a",)] and log.entries().count() == 1


def test_offsets_resolve_to_same_files_after_restart(tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()

    def restart_reader(*new_files: str) -> FileArrivalStreamReader:
        for name in new_files:
            (drop_dir / name).touch()
        return FileArrivalStreamReader(
            drop_dir.as_uri(), (tmp_path / "listings").as_uri(), skip_markers=True
        )

    offsets = [
        restart_reader(*names).latestOffset()
        for names in ([], ["_a", ".b"], ["_SUCCESS"], ["c"])
    ]
    reader = restart_reader("later")
    partition_groups = (
        reader.partitions(start, end) for start, end in zip(offsets, offsets[1:])
    )
    batch_groups = (
        [batch for partition in partitions for batch in reader.read(partition)]
        for partitions in partition_groups
    )
    file_names = [
        sorted(name for batch in batches for name in batch["file_name"].to_pylist())
        for batches in batch_groups
    ]
    assert offsets[0] == reader.initialOffset() and file_names == [
        [".b", "_a"],
        [],
        ["c"],
    ]

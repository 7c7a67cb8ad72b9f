"""Tests for the file sync and the object store, verified against the files written to disk."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    make_change,
    fail_once,
    make_feed_df,
    get_physical_plan,
    capture_parquet_writes,
    rows,
    shuffled_columns,
    make_table_df,
)
from tidemark.crm import FILES, VERSION_TABLE
from tidemark.operators.cursor import Cursor
from tidemark.plans.file_sync import FileSync, backfill_files
from tidemark.plans.replica import Replica
from tidemark.plans.sync import SyncOptions
from tidemark.reports.files import validate_payloads
from tidemark.scratch import materialize
from tidemark.session import create_local_df
from tidemark.sources.downloads import ArchiveDownloader
from tidemark.sources.object_store import INVALID_KEY_MESSAGE, ObjectStore
from tidemark.streaming.runner import StreamRunner, read_feed_stream
from tidemark.streaming.syncs import stream_sync


@pytest.fixture
def replica(spark, tmp_path):
    """Return a replica with versions V1 and V2 of document D1, and version V3 of document D2."""
    versions = [
        {
            "id": id_,
            "content_document_id": document_id,
            "description": "kept",
            "version_data_url": id_,
        }
        for id_, document_id in [("V1", "D1"), ("V2", "D1"), ("V3", "D2")]
    ]
    return Replica(
        spark,
        str(tmp_path / "replica"),
        {VERSION_TABLE.name: make_table_df(spark, VERSION_TABLE.schema, versions)}.get,
    )


@pytest.fixture
def store(tmp_path):
    return ObjectStore(str(tmp_path / "store"), "at/")


@pytest.fixture
def stored(tmp_path):
    return lambda: {
        path.name: path.read_bytes()
        for path in (tmp_path / "store").iterdir()
        if path.is_file()
    }


def make_stub_downloader(spark, **responses_by_url: bytes | int) -> ArchiveDownloader:
    """Build a downloader that returns the given response body or HTTP error status for each URL."""
    responses = [
        (url, 200, r) if isinstance(r, bytes) else (url, r, b"error page")
        for url, r in responses_by_url.items()
    ]
    return ArchiveDownloader(
        create_local_df(
            spark, responses, "version_data_url STRING, http_status INT, body BINARY"
        )
    )


def version(id_, step, url, **fields):
    return make_change(id_, step, version_data_url=url, title="t", **fields)


def test_stores_files_unchanged_and_records_failures_per_row(
    spark, tmp_path, replica, store, stored
):
    (tmp_path / "store" / "V7_t.bin").mkdir(parents=True)
    (tmp_path / "store" / "V1_t.gz").write_bytes(b"an earlier, longer copy")
    feed = make_feed_df(
        spark,
        FILES,
        version("V1", 1, "plain", file_extension="gz"),
        version("V2", 2, "empty"),
        version("V4", 3, "gone"),
        version("V5", 4, "unknown"),
        version("V6", 5, "plain", file_extension="/../../escaped"),
        version("V7", 6, "plain"),
        version("V8", 7, ""),
    )
    downloader = make_stub_downloader(spark, plain=b"not gzip", empty=b"", gone=404)

    result = replica.file_sync(store, downloader, SyncOptions(on_error="skip")).run(
        feed, replica.state
    )

    assert stored() == {"V1_t.gz": b"not gzip", "V2_t.bin": b""}
    assert not list(tmp_path.rglob("escaped"))
    assert rows(replica.versions.read(), "id", "description", "object_url") == [
        ("V1", "kept", "at/V2_t.bin"),
        ("V2", "kept", "at/V2_t.bin"),
        ("V3", "kept", None),
    ]
    entries = {row.id: (row.status, row.error) for row in result.ledger.collect()}
    assert entries.pop("V7")[0] == "Not Attempted (Processing Failed)"
    assert entries == {
        "V1": ("Success (Batched)", None),
        "V2": ("Success (Batched)", None),
        "V4": ("Not Attempted (Download Failed)", "HTTP 404"),
        "V5": ("Not Attempted (Download Failed)", "No response."),
        "V6": ("Not Attempted (Processing Failed)", INVALID_KEY_MESSAGE),
        "V8": ("Not Attempted (Missing Data)", "Skipped: No VersionDataUrl."),
    }
    assert (result.rows_updated, result.cursor) == (2, Cursor(timestamp_at(2), "V2"))


def test_stores_latest_successful_download_per_key(spark, replica, store, stored):
    changes = [
        version(id_, step, url)
        for id_ in ("V1", "V2")
        for step, url in enumerate(["old", "middle"])
    ]
    feed = make_feed_df(
        spark, FILES, *changes, version("V1", 5, "new"), version("V2", 5, "broken")
    )
    replica.file_sync(
        store,
        make_stub_downloader(
            spark, old=b"old", middle=b"middle", new=b"new", broken=500
        ),
    ).apply(feed)
    assert stored() == {"V1_t.bin": b"new", "V2_t.bin": b"middle"}


def test_late_arriving_file_does_not_overwrite_newer_object_or_url(
    spark, replica, store, stored
):
    sync = replica.file_sync(store, make_stub_downloader(spark, old=b"old", new=b"new"))
    sync.apply(make_feed_df(spark, FILES, version("V2", 9, "new")))
    sync.apply(
        make_feed_df(spark, FILES, version("V2", 1, "old"), version("V1", 2, "old"))
    )
    assert stored() == {"V1_t.bin": b"old", "V2_t.bin": b"new"}
    assert rows(replica.versions.read(), "object_url") == [
        (None,),
        ("at/V2_t.bin",),
        ("at/V2_t.bin",),
    ]


def test_hold_policy_recovers_files_after_outage(
    spark, replica, store, stored, monkeypatch
):
    feed = make_feed_df(
        spark,
        FILES,
        version("V0", 1, "a"),
        version("V1", 2, "b"),
        version("V2", 3, "c"),
    )
    outage_result = replica.file_sync(
        store, make_stub_downloader(spark, a=b"a", b=503, c=b"c")
    ).run(feed, replica.state)
    assert outage_result.cursor == Cursor(timestamp_at(1), "V0")

    recovery_sync = replica.file_sync(store, make_stub_downloader(spark, b=b"b", c=503))
    fail_once(monkeypatch, replica.state, "commit")
    with pytest.raises(InterruptedError):
        recovery_sync.run(feed, replica.state)
    assert recovery_sync.run(feed, replica.state).cursor == Cursor(
        timestamp_at(3), "V2"
    )
    assert stored() == {"V0_t.bin": b"a", "V1_t.bin": b"b", "V2_t.bin": b"c"}
    assert ("V1", "at/V2_t.bin") in rows(replica.versions.read(), "id", "object_url")


def test_rerun_requests_only_failed_downloads_and_does_not_rewrite_objects(
    spark, tmp_path, replica, store, stored
):
    feed = make_feed_df(spark, FILES, version("V1", 1, "dead"), version("V2", 2, "a"))
    replica.file_sync(store, make_stub_downloader(spark, a=b"a", dead=404)).run(
        feed, replica.state
    )
    written_at = (tmp_path / "store" / "V2_t.bin").stat().st_mtime_ns
    requested_urls = []

    class SpyDownloader(ArchiveDownloader):
        def fetch_binary(self, transfers, url_col):
            requested_urls.extend(rows(transfers, url_col))
            return super().fetch_binary(transfers, url_col)

    sync = replica.file_sync(
        store,
        SpyDownloader(make_stub_downloader(spark, a=b"changed", dead=404).responses),
    )
    rerun = sync.run(feed, replica.state)
    assert (
        requested_urls == [("dead",)]
        and (tmp_path / "store" / "V2_t.bin").stat().st_mtime_ns == written_at
    )
    assert rows(rerun.ledger, "id", "object_url", "size_bytes") == [
        ("V1", None, None),
        ("V2", "at/V2_t.bin", 1),
    ]
    sync.run(make_feed_df(spark, FILES, version("V2", 3, "a")), replica.state)
    assert stored() == {"V2_t.bin": b"changed"}


def test_rerun_with_held_cursor_writes_no_snapshot_and_reports_same_rows(
    spark, replica, store
):
    feed = make_feed_df(spark, FILES, version("V1", 1, "dead"), version("V2", 2, "a"))
    sync = replica.file_sync(store, make_stub_downloader(spark, a=b"a", dead=404))
    first_run = sync.run(feed, replica.state)
    rerun = sync.run(feed, replica.state)
    assert len(list(replica.versions.journal.commits())) == 1
    assert (
        rows(rerun.table) == rows(first_run.table)
        and rerun.rows_updated == first_run.rows_updated == 2
    )


@pytest.mark.parametrize("on_error", ["skip", "hold"])
def test_cursor_reset_restores_missing_and_corrupted_objects(
    spark, tmp_path, replica, store, stored, on_error
):
    feed = make_feed_df(
        spark,
        FILES,
        version("V0", 1, "dead"),
        version("V1", 2, "a"),
        version("V2", 3, "b"),
    )
    sync = replica.file_sync(
        store,
        make_stub_downloader(spark, a=b"a", b=b"b"),
        SyncOptions(on_error=on_error),
    )
    replica.state.reset({FILES.state_name: timestamp_at(0)})
    sync.run(feed, replica.state)
    # Simulate one missing object and one corrupted object whose size is unchanged.
    (tmp_path / "store" / "V1_t.bin").unlink()
    (tmp_path / "store" / "V2_t.bin").write_bytes(b"?")

    replica.state.reset({FILES.state_name: timestamp_at(0)})
    assert sync.run(feed, replica.state).summary.records_written == 2
    assert stored() == {"V1_t.bin": b"a", "V2_t.bin": b"b"}


def test_rerun_with_held_cursor_reuses_only_copies_in_current_store(
    spark, tmp_path, replica, store, stored
):
    changes = (
        version("V0", 1, "dead"),
        version("V1", 2, "a"),
        version("V2", 3, "b"),
        version("V4", 4, "c"),
    )
    feed = make_feed_df(spark, FILES, *changes)
    old_store = ObjectStore(str(tmp_path / "old"), "old/")
    for target_store in (old_store, store):
        replica.file_sync(
            target_store, make_stub_downloader(spark, a=b"aa", b=b"b", c=b"c")
        ).run(feed, replica.state)
    assert len(stored()) == 3 and ("V1", "at/V4_t.bin") in rows(
        replica.versions.read(), "id", "object_url"
    )

    # Simulate one truncated object and one missing object.
    (tmp_path / "store" / "V1_t.bin").write_bytes(b"a")
    (tmp_path / "store" / "V4_t.bin").unlink()
    rerun = replica.file_sync(store, make_stub_downloader(spark, a=b"aa")).run(
        feed, replica.state
    )
    assert stored() == {"V1_t.bin": b"aa", "V2_t.bin": b"b"}
    assert rows(rerun.ledger.filter("error IS NULL"), "id") == [("V1",), ("V2",)]
    assert ("V1", "at/V2_t.bin") in rows(replica.versions.read(), "id", "object_url")


def test_retries_queued_failures_behind_cursor_until_copied_or_dead_lettered(
    spark, replica, store, stored
):
    late_change = version("V2", 1, "late")
    newer_change = version("V2", 3, "a")
    future_change = version("V9", 9, "gone")
    feed = make_feed_df(
        spark,
        FILES,
        late_change,
        version("V1", 2, "slow"),
        newer_change,
        future_change,
        {**future_change, "arrival_no": 4},
    )
    options = SyncOptions(on_error="queue", max_attempts=2)

    def run_sync(**responses_by_url):
        sync = replica.file_sync(
            store, make_stub_downloader(spark, a=b"new", **responses_by_url), options
        )
        assert sync.run(feed, replica.state).cursor == Cursor(timestamp_at(3), "V2")
        return rows(
            sync.queue.read(),
            "arrival_no",
            "first_run",
            "attempts",
            "outcome",
            "last_error",
        )

    assert run_sync(late=503, slow=429, gone=404) == [
        (1, 1, 1, "waiting", "HTTP 503"),
        (2, 1, 1, "waiting", "HTTP 429"),
        (4, 1, 1, "waiting", "HTTP 404"),
    ]
    final_entries = [
        (1, 1, 2, "copied", "HTTP 503"),
        (2, 1, 2, "copied", "HTTP 429"),
        (4, 1, 2, "dead", "HTTP 410"),
    ]
    assert (
        run_sync(late=b"old", slow=b"slow", gone=410)
        == final_entries
        == run_sync(gone=b"too late")
    )
    assert stored() == {"V1_t.bin": b"slow", "V2_t.bin": b"new"}
    assert rows(replica.versions.read(), "object_url") == [
        (None,),
        ("at/V2_t.bin",),
        ("at/V2_t.bin",),
    ]


def test_cursor_commits_after_queue_and_replay_does_not_count_as_attempt(
    spark, replica, store, monkeypatch
):
    feed = make_feed_df(spark, FILES, version("V1", 1, "down"), version("V2", 2, "a"))
    sync = replica.file_sync(
        store,
        make_stub_downloader(spark, a=b"a", down=503),
        SyncOptions(on_error="queue"),
    )
    fail_once(monkeypatch, sync.queue.journal, "append")
    with pytest.raises(InterruptedError):
        sync.run(feed, replica.state)
    assert replica.state.cursor(FILES.state_name) == Cursor()

    for label in ("stream.0", "stream.0"):
        sync.apply(feed.filter("id = 'V1'"), label)
    assert rows(sync.queue.read(), "id", "attempts", "outcome") == [
        ("V1", 1, "waiting")
    ]


def test_retries_selected_dead_letters_once_without_advancing_cursor(
    spark, replica, store, stored
):
    behind_cursor = (
        version("V2", 1, "late"),
        version("V2", 3, "a"),
        version("V4", 2, "down"),
    )
    ahead_of_cursor = version("V3", 8, "ahead", content_document_id="D2"), version(
        "V9", 9, "gone"
    )
    feed = make_feed_df(spark, FILES, *behind_cursor, *ahead_of_cursor)
    options = SyncOptions(on_error="queue", max_attempts=1)
    failing_downloader = make_stub_downloader(
        spark, a=b"new", late=503, down=503, ahead=503, gone=404
    )
    replica.file_sync(store, failing_downloader, options).run(feed, replica.state)

    sync = replica.file_sync(
        store,
        make_stub_downloader(
            spark, late=b"old", down=500, ahead=b"ahead", gone=b"back"
        ),
        options,
    )
    assert sync.retry(replica.state).summary.records_seen == 0
    result = sync.retry(replica.state, revive=F.col("last_error") == "HTTP 503")
    assert (
        result.cursor
        == replica.state.cursor(FILES.state_name)
        == Cursor(timestamp_at(3), "V2")
    )
    assert rows(replica.versions.read(), "object_url") == [
        ("at/V2_t.bin",),
        ("at/V2_t.bin",),
        ("at/V3_t.bin",),
    ]

    assert sync.run(feed, replica.state).cursor == Cursor(timestamp_at(8), "V3")
    assert stored() == {"V2_t.bin": b"new", "V3_t.bin": b"ahead"}
    assert rows(sync.queue.read(), "id", "attempts", "outcome", "last_error") == [
        ("V2", 2, "copied", "HTTP 503"),
        ("V3", 2, "copied", "HTTP 503"),
        ("V4", 2, "dead", "HTTP 500"),
        ("V9", 1, "dead", "HTTP 404"),
    ]


def test_retry_without_new_changes_recovers_from_interruption(
    spark, replica, store, stored, monkeypatch
):
    options = SyncOptions(on_error="queue")
    increment = make_feed_df(spark, FILES, version("V1", 1, "down"))
    replica.file_sync(store, make_stub_downloader(spark, down=503), options).apply(
        increment, "stream.0"
    )

    sync = replica.file_sync(store, make_stub_downloader(spark, down=b"up"), options)
    fail_once(monkeypatch, sync.queue.journal, "append")
    with pytest.raises(InterruptedError):
        sync.retry(replica.state)
    assert sync.retry(replica.state).summary.records_written == 1
    assert (
        stored() == {"V1_t.bin": b"up"}
        and replica.state.cursor(FILES.state_name) == Cursor()
    )
    assert rows(sync.queue.read(), "id", "attempts", "outcome") == [("V1", 2, "copied")]


def test_compacted_ledgers_are_not_reread_or_double_counted(
    spark, tmp_path, replica, store, stored, monkeypatch
):
    sync = replica.file_sync(
        store,
        make_stub_downloader(spark, old=b"old", new=b"newer"),
        SyncOptions(fold_every=1),
    )
    first_increment = make_feed_df(
        spark,
        FILES,
        version("V2", 9, "new"),
        version("V2", 9, "new"),
        version("V3", 1, "gone"),
    )
    fail_once(monkeypatch, sync.copies.ranges._listings, "append")
    with pytest.raises(InterruptedError):
        sync.apply(first_increment, "0")
    sync.apply(first_increment, "0")
    sync.copies.fold()
    for part_file in tmp_path.glob("replica/file_ledger/0*/*.parquet"):
        part_file.write_bytes(b"made unreadable for the test")

    sync.apply(
        make_feed_df(spark, FILES, version("V2", 1, "old"), version("V1", 2, "old")),
        "1",
    )
    assert (
        stored() == {"V1_t.bin": b"old", "V2_t.bin": b"newer"}
        and sync.copies.unfolded() == []
    )
    assert rows(
        sync.copies.objects(), "object_key", "arrival_no", "md5", "copied_rows"
    ) == [
        ("V1_t.bin", 2, hashlib.md5(b"old").hexdigest(), 1),
        ("V2_t.bin", 1, hashlib.md5(b"newer").hexdigest(), 3),
    ]
    assert ("V1", "at/V2_t.bin") in rows(replica.versions.read(), "id", "object_url")


def test_ledger_lookup_is_filtered_to_increment_keys_and_documents(
    spark, replica, store, monkeypatch
):
    sync = replica.file_sync(store, make_stub_downloader(spark, a=b"a"))
    sync.apply(
        make_feed_df(
            spark,
            FILES,
            version("V1", 1, "a"),
            version("V3", 1, "a", content_document_id="D2"),
        )
    )
    lookup_results = []
    original = sync._earlier_copies

    def spy_earlier_copies(*args):
        lookup_results.append(rows(copies := original(*args), "id"))
        assert not shuffled_columns(copies)
        return copies

    monkeypatch.setattr(sync, "_earlier_copies", spy_earlier_copies)
    sync.apply(make_feed_df(spark, FILES, version("V2", 2, "a")))
    assert lookup_results == [[], [("V1",)]]


def test_restarted_file_stream_completes_interrupted_micro_batch(
    spark, replica, store, stored, monkeypatch
):
    make_feed_df(spark, FILES, version("V1", 1, "a")).write.parquet(
        replica.path("landing")
    )
    stream = read_feed_stream(spark, FILES, replica.path("landing"))
    runner = StreamRunner(replica.path("checkpoint"))
    sync = replica.file_sync(store, make_stub_downloader(spark, a=b"a"))
    fail_once(monkeypatch, replica.versions, "update_matching")
    with pytest.raises(StreamingQueryException):
        stream_sync(stream, sync, runner).awaitTermination()
    assert (
        stored() == {"V1_t.bin": b"a"}
        and replica.versions.read().filter("object_url IS NOT NULL").isEmpty()
    )

    stream_sync(stream, sync, runner).awaitTermination()
    assert rows(replica.versions.read(), "object_url") == [
        (None,),
        ("at/V1_t.bin",),
        ("at/V1_t.bin",),
    ]
    assert rows(sync.ledger.entries(), "status") == [
        ("Failed (Batched)",),
        ("Success (Batched)",),
    ]


@pytest.fixture
def archive(spark):
    return ArchiveDownloader(
        materialize(
            make_stub_downloader(
                spark, **{f"u{i}": b"body" for i in range(100)}
            ).responses
        )
    )


def test_small_fetch_does_not_shuffle_bodies(spark, archive):
    fetched = archive.fetch_binary(
        create_local_df(spark, [["u1"]], "version_data_url STRING"), "version_data_url"
    )
    assert not any("body" in columns for columns in shuffled_columns(fetched))


def test_large_fetch_filters_bodies_before_shuffle(spark, as_if_large, archive):
    requests = create_local_df(spark, [["u1"], ["absent"]], "version_data_url STRING")
    fetched = archive.fetch_binary(requests, "version_data_url")
    assert sum("body" in columns for columns in shuffled_columns(fetched)) == 1
    assert re.search(
        r"in_filter.*\n(.*Filter.*\n)?.*FileScan parquet \[[^]]*body",
        get_physical_plan(fetched),
    )
    assert rows(fetched) == [
        ("absent", None, None, "No response."),
        ("u1", 200, b"body", None),
    ]


def test_payload_validation_hashes_bodies_before_shuffle(
    spark, as_if_large, archive, monkeypatch
):
    written_dfs = capture_parquet_writes(monkeypatch)
    assert rows(
        validate_payloads(make_feed_df(spark, FILES, version("V1", 1, "u1")), archive),
        "size_bytes",
    ) == [(4,)]
    assert re.search(
        r"Exchange.*\n.*Project.*md5\(body", get_physical_plan(written_dfs[-1])
    )


def test_urls_can_be_written_per_version(spark, replica, store):
    sync = FileSync(
        replica.versions,
        store,
        make_stub_downloader(spark, a=b"a"),
        replica.journal("ledger"),
        on="id",
    )
    sync.apply(make_feed_df(spark, FILES, version("V1", 1, "a"), version("V2", 2, "a")))
    assert rows(replica.versions.read(), "id", "object_url") == [
        ("V1", "at/V1_t.bin"),
        ("V2", "at/V2_t.bin"),
        ("V3", None),
    ]


def test_backfill_copies_only_versions_without_an_object(spark, replica, store, stored):
    inventory = create_local_df(spark, [["V1_any name"], ["V2"]], "object_key STRING")
    outcomes = backfill_files(
        replica.versions,
        inventory,
        store,
        make_stub_downloader(spark, V1=b"1", V2=b"22", V3=410),
    )
    assert rows(outcomes) == [
        ("V2", "copied", "at/V2_V2.bin", 2),
        ("V3", "download_failed", None, None),
    ]
    assert stored() == {"V2_V2.bin": b"22"}
    assert rows(replica.versions.read(), "id", "object_url") == [
        ("V1", None),
        ("V2", "at/V2_V2.bin"),
        ("V3", None),
    ]


def test_objects_round_trip_by_key(spark, store):
    bodies = {"large": bytes(3 << 20), "empty": b"", "é %20#.gz": b"\x00\xff"}
    store.sink_objects(
        create_local_df(spark, bodies.items(), "object_key STRING, body BINARY")
    ).collect()
    expected = bodies | {"absent": None, "../store/empty": None}
    assert (
        dict(
            store.read_objects(
                create_local_df(spark, zip(expected), "object_key STRING")
            ).collect()
        )
        == expected
    )

"""Tests for the command-line interface and the scheduled job it runs."""

from __future__ import annotations

import re
import uuid
from datetime import datetime

import pytest

from tests.support import timestamp_at, make_change, data_dir, make_feed_df, rows
from tidemark.cli import main
from tidemark.crm import FILES, LINKS
from tidemark.plans.replica import Replica


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tidemark.cli.build_session", lambda: spark)


@pytest.fixture
def settings(tmp_path) -> list[str]:
    path = tmp_path / "settings.toml"
    path.write_text(f"""replica = "{tmp_path}/replica"
        source = "{data_dir("sf0.001")}"
        store_root = "{tmp_path}/store"
        store_url = "https://store.example/"
        [sync]
        initial_time = 2025-01-01T00:00:00Z
        on_error = "skip"
        """)
    return ["--settings", str(path)]


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(spark, str(tmp_path / "replica"))


@pytest.fixture
def specs() -> list[str]:
    return ["--specs", f"{data_dir('sf0.001')}/column_specs.parquet"]


def test_sync_and_cursors(settings, replica, tmp_path, capsys):
    main(["sync", *settings])
    assert "Success (Batched)" in capsys.readouterr().out
    assert replica.state.cursor(FILES.state_name).stamp > timestamp_at(0)
    assert replica.links.read().count() > 0
    assert any((tmp_path / "store").iterdir())

    main(
        [
            "cursors",
            *settings,
            "--seed",
            "--reset",
            LINKS.state_name,
            "2024-01-01T00:00:00-04:00",
        ]
    )
    assert replica.state.cursor(LINKS.state_name).stamp == datetime(2024, 1, 1, 4)


def test_queue_compaction_and_repair(spark, settings, tmp_path, capsys):
    path = tmp_path / "settings.toml"
    path.write_text(
        f'adopt = "{data_dir("sf0.001")}"\nrange_rows = 40\n'
        + path.read_text().replace("skip", "queue")
    )
    with pytest.raises(SystemExit, match="No run has kept a queue"):
        main(["queue", *settings, "files"])
    main(["sync", *settings, "--only", "files"])
    main(["queue", *settings, "files"])
    main(["retry", *settings, "files", "--dead"])
    main(["compact-ledger", *settings])
    objects = list((tmp_path / "store").iterdir())
    stdout = capsys.readouterr().out
    assert "waiting" in stdout and f"{len(objects)} objects are on record" in stdout
    assert re.search(r"^0 of [1-9]\d* queued changes recovered$", stdout, re.MULTILINE)

    for object_path in objects:
        object_path.write_bytes(b"damaged for the test")
    main(["repair-objects", *settings])
    assert "repaired" in capsys.readouterr().out
    with pytest.raises(ValueError, match="needs the setting range_rows"):
        Replica(spark, str(tmp_path / "replica")).versions.read()


def test_stream_csv_ingests_landing_directory(settings, specs, replica, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "links.csv").write_text("id\na\n")
    main(["stream-csv", *settings, *specs, "link_replica", str(tmp_path / "drop")])
    assert rows(replica.journal("link_replica").entries(), "id") == [("a",)]


def test_normalize(tmp_path):
    (tmp_path / "a.csv").write_bytes('size\n5" disk\n'.encode("utf-16"))
    main(
        [
            "normalize-csv",
            str(tmp_path / "a.csv"),
            str(tmp_path / "out"),
            "--quarantine",
            str(tmp_path / "aside"),
        ]
    )
    assert (tmp_path / "out" / "a.csv").read_text() == '"size"\n"5"" disk"\n'


def test_stream(spark, settings, replica, tmp_path):
    make_feed_df(spark, LINKS, make_change("a", 1)).write.parquet(
        str(tmp_path / "landing")
    )
    main(["stream", *settings, "links", str(tmp_path / "landing")])
    assert rows(replica.links.read(), "id") == [("a",)]


def test_split_then_load(settings, specs, replica, tmp_path):
    (tmp_path / "people.csv").write_text("id,is_deleted\na,0\nb,maybe\nc,1\n")
    main(["split-csv", str(tmp_path / "people.csv"), "--max-records", "2"])
    main(
        [
            "load-csv",
            *settings,
            *specs,
            "contact_replica",
            str(tmp_path / "people_chunks"),
        ]
    )
    assert rows(replica.journal("contact_replica").entries(), "id", "is_deleted") == [
        ("a", False),
        ("c", True),
    ]


def test_load_csv_fails_without_records(settings, specs, tmp_path):
    (tmp_path / "people.csv").write_text("id\n")
    with pytest.raises(SystemExit, match="No file has any records"):
        main(
            [
                "load-csv",
                *settings,
                *specs,
                "link_replica",
                str(tmp_path / "people.csv"),
            ]
        )


def test_create_tables_and_query(spark, specs, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    main(["create-tables", *specs, database, str(tmp_path / "warehouse")])
    assert len(spark.table(f"{database}.contact_replica").columns) == 187
    main(
        [
            "query",
            "cursor_backlog",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ('replcia = "x"', "unknown setting.*replcia"),
        ('sync.initial_time = "2024-01-01"', "initial_time must be"),
    ],
)
def test_invalid_settings_exit_with_descriptive_error(tmp_path, mistake, complaint):
    (tmp_path / "settings.toml").write_text(mistake)
    with pytest.raises(SystemExit, match=complaint):
        main(["sync", "--settings", str(tmp_path / "settings.toml")])

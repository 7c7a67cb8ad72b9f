"""Test report queries against small, hand-computed examples. Malformed cells and lines are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import timestamp_at, make_change, data_dir, rows
from tidemark.functions.stamps import MAX_EPOCH_MS
from tidemark.queries import audits, contacts, feeds
from tidemark.queries.dataset import STORE_URL

ABC = md5(b"abc").hexdigest()
EMPTY = md5(b"").hexdigest()

SPECS = [
    dict(
        zip(
            (
                "table_name",
                "column_name",
                "ordinal",
                "data_type",
                "max_length",
                "is_key",
            ),
            column,
        )
    )
    for column in [
        ("contact_replica", "id", 1, "String", 3, True),
        ("contact_replica", "last_name", 2, "String", None, False),
        ("contact_replica", "is_deleted", 3, "Boolean", None, False),
        ("contact_replica", "mailing_latitude", 4, "Double", None, False),
        ("version_replica", "id", 1, "String", 2, True),
        ("version_replica", "title", 2, "String", 3, False),
        ("version_replica", "checksum", 3, "String", None, False),
        ("version_replica", "content_size", 4, "Int32", None, False),
        ("version_replica", "object_url", 5, "String", 9, False),
    ]
]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Run a query on tables containing only the given rows.

    Sequence numbers and `received_at` get default values; other omitted columns are null.
    """

    def run_query(query: Callable, **tables: list[dict]) -> list[tuple]:
        for name, records in tables.items():
            schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
            sequence_columns = ("arrival_no", "row_no", "line_no")
            table_rows = [
                dict.fromkeys(sequence_columns, row_no)
                | {"received_at": timestamp_at(0)}
                | row
                for row_no, row in enumerate(records, 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(table_rows, schema), tmp_path / f"{name}.parquet"
            )
        return rows(query(spark, str(tmp_path)))

    return run_query


def link(
    id_: str, entity_id: str | None, document_id: str | None, **fields: object
) -> dict:
    return {
        "id": id_,
        "linked_entity_id": entity_id,
        "content_document_id": document_id,
        **fields,
    }


def version(id_: str, document_id: str = "D1", **fields: object) -> dict:
    return {"id": id_, "content_document_id": document_id, **fields}


def make_stored_object(key: str, body: bytes = b"abc", step: int = 0) -> dict:
    return {"object_key": key, "body": body, "stored_at": timestamp_at(step)}


def test_orphan_links(run):
    assert run(
        audits.orphan_links,
        link_replica=[
            link("1", "CON1", "D1"),
            link("2", "CON2", "D2"),
            link("3", "CON3", "d1"),
            link("4", "con3", None),
            link("5", "CON3", "", is_deleted=True),
            link("6", None, ""),
        ],
        version_replica=[
            version("a"),
            version("b", is_deleted=True),
            version("c", "D2", is_deleted=True),
            version("d", ""),
        ],
        contact_replica=[{"id": "CON1"}, {"id": "CON2", "is_deleted": True}],
    ) == [
        ("2", "deleted_contact", "CON2", "D2"),
        ("2", "deleted_document", "CON2", "D2"),
        ("3", "unknown_contact", "CON3", "d1"),
        ("3", "unknown_document", "CON3", "d1"),
        ("4", "unknown_document", "con3", None),
        ("6", "unknown_document", None, ""),
    ]


def test_entity_file_catalog(run):
    assert run(
        audits.entity_file_catalog,
        link_replica=[
            *(link(id_, "E", "D1") for id_ in "12"),
            link("3", "E", "D1", is_deleted=True),
            link("4", "", "D1"),
            link("5", "E", "D2"),
        ],
        version_replica=[
            version("a", is_latest=True),
            version("c", is_latest=True, system_modstamp=timestamp_at(1)),
            version(
                "b",
                is_latest=True,
                system_modstamp=timestamp_at(1),
                title="tie",
                content_size=7,
            ),
            version(
                "d", is_latest=True, system_modstamp=timestamp_at(2), is_deleted=True
            ),
            version("e", "D2", system_modstamp=timestamp_at(3)),
        ],
    ) == [("E", "D1", 2, "b", "tie", 7, None), ("E", "D2", 1, None, None, None, None)]


def test_audit_object_store(run):
    assert run(
        audits.audit_object_store,
        stored_objects=[
            make_stored_object("V1_a b"),
            make_stored_object("V2_x_y", b""),
            make_stored_object("V3"),
            make_stored_object("v1_a"),
        ],
        version_replica=[
            version("V1", object_url=f"{STORE_URL}V1_a b"),
            version("V2", object_url=f"{STORE_URL}V1_a b", is_deleted=True),
            version("V3", object_url=f"{STORE_URL}V1_a%20b"),
        ],
    ) == [
        ("V1_a b", 3, 2, "V1", "referenced"),
        ("V2_x_y", 0, 0, "V2", "unreferenced"),
        ("V3", 3, 0, None, "stray"),
        ("v1_a", 3, 0, None, "stray"),
    ]


def test_audit_version_urls(run):
    actual = run(
        audits.audit_version_urls,
        stored_objects=[make_stored_object(f"{id_}_") for id_ in "5678"],
        version_replica=[
            version("0"),
            version("1", object_url=""),
            version("2", object_url="https://elsewhere.example/5_"),
            version("3", object_url=f"{STORE_URL}3_"),
            version("4", object_url=f"{STORE_URL}5_", content_size=9),
            version("5", object_url=f"{STORE_URL}5_", content_size=9, checksum=ABC),
            version("6", object_url=f"{STORE_URL}6_", checksum=EMPTY),
            version(
                "7", object_url=f"{STORE_URL}7_", content_size=3, checksum=ABC.upper()
            ),
            version("8", object_url=f"{STORE_URL}8_", checksum=""),
        ],
    )
    assert [row[2:] for row in actual] == [
        *(
            (finding, None)
            for finding in ("no_url", "no_url", "other_store", "dangling")
        ),
        *(
            (finding, 3)
            for finding in ("other_version", "damaged", "damaged", "ok", "ok")
        ),
    ]


def test_verify_payloads(run):
    responses = [("abc", 200, b"abc"), ("empty", 399, b""), ("gone", 400, b"no")]
    assert run(
        audits.verify_payloads,
        file_payloads=[
            dict(zip(("version_data_url", "http_status", "body"), response))
            for response in responses
        ],
        version_feed=[
            version("a", version_data_url="abc", content_size=3, checksum=ABC.upper()),
            version("b", version_data_url="abc", content_size=4, checksum=EMPTY),
            version("c", version_data_url="abc", checksum=EMPTY),
            version("d", version_data_url="empty", checksum=""),
            version("e", version_data_url="gone"),
            *[version("f", version_data_url="ABC", arrival_no=6)] * 2,
            version("g", version_data_url=""),
        ],
    ) == [
        (1, "a", 200, 3, ABC, "verified"),
        (2, "b", 200, 3, ABC, "size_mismatch"),
        (3, "c", 200, 3, ABC, "checksum_mismatch"),
        (4, "d", 399, 0, EMPTY, "unchecked"),
        (5, "e", 400, None, None, "download_failed"),
        (6, "f", None, None, None, "download_failed"),
    ]


def test_duplicate_stored_objects(run):
    objects = [
        make_stored_object("a"),
        make_stored_object("Z"),
        make_stored_object("A", step=1),
        make_stored_object("e", b""),
        make_stored_object("f", b""),
        make_stored_object("x", b"x"),
    ]
    assert run(audits.duplicate_stored_objects, stored_objects=objects) == [
        ("Z", ABC, 3, 3, 6),
        ("e", EMPTY, 0, 2, 0),
    ]


def test_diff_contact_export(run):
    assert run(
        contacts.diff_contact_export,
        column_specs=SPECS,
        contact_replica=[{"id": "a", "is_deleted": True, "mailing_latitude": 1000.0}],
        contact_export=[
            {
                "id": "a",
                "last_name": "",
                "is_deleted": "TRUE",
                "mailing_latitude": "1e3",
            },
            {"id": "a", "last_name": " ", "is_deleted": "0", "mailing_latitude": ""},
            {"id": "a", "is_deleted": "maybe"},
            {"id": "A"},
        ],
    ) == [
        (2, "is_deleted", "a", "changed"),
        (2, "last_name", "a", "filled"),
        (2, "mailing_latitude", "a", "cleared"),
    ]


def test_profile_contact_export(run):
    cells = [
        ("a", "🙂🙂", "1"),
        ("A", " ", " true"),
        ("a", "", " 1"),
        (None, None, "1"),
    ]
    export = [dict(zip(("id", "last_name", "is_deleted"), row)) for row in cells]
    assert run(
        contacts.profile_contact_export, column_specs=SPECS, contact_export=export
    ) == [
        ("id", "String", 1, 0, 3, 2, 1),
        ("is_deleted", "Boolean", 0, 1, 3, 3, 5),
        ("last_name", "String", 2, 0, 2, 2, 4),
        ("mailing_latitude", "Double", 4, 0, 0, 0, 0),
    ]


def test_conform_csv_headers(run):
    file_contents = {
        "a": '\ufeff\nID,"x,\ny",id,Last_Name\r\n1',
        "b": ' id,5" disk,is_deleted\n"',
        "c": "",
    }
    files = [
        {"file_name": name, "target_table": "contact_replica", "file_text": text}
        for name, text in file_contents.items()
    ]
    file_without_target = {"file_name": "d", "file_text": "id"}
    assert run(
        contacts.conform_csv_headers,
        column_specs=SPECS,
        csv_files=[*files, file_without_target],
    ) == [
        ("a", 2, 2, ["x,\ny", "id"], True),
        ("b", 1, 3, [" id", '5" disk'], False),
        ("c", 0, 4, [], False),
    ]


def test_check_contact_constraints(run):
    export = [
        {"id": id_, "last_name": "x" * 999}
        for id_ in (None, "", "", "a", "a", "a ", "🙂🙂")
    ]
    tables = {
        "column_specs": SPECS,
        "contact_replica": [{"id": "a"}],
        "contact_export": export,
    }
    assert run(contacts.check_contact_constraints, **tables) == [
        (1, "id", "null_key", None, None),
        *((row_no, "id", "null_key", "", None) for row_no in (2, 3)),
        *(
            (row_no, "id", violation, "a", None)
            for row_no in (4, 5)
            for violation in ("existing_key", "repeated_key")
        ),
        (7, "id", "too_long", "🙂🙂", 4),
    ]


def test_check_version_lengths(run):
    feed = [
        *[version("V1", title="🙂🙂", arrival_no=1)] * 2,
        version("V2 ", title="abc"),
        version(""),
    ]
    assert run(feeds.check_version_lengths, column_specs=SPECS, version_feed=feed) == [
        ("checksum", None, 0, None, 0),
        ("id", 2, 4, 3, 1),
        ("title", 3, 3, 4, 2),
    ]


def test_feed_health_by_day(run):
    hour = timedelta(hours=1)
    assert run(
        feeds.feed_health_by_day,
        link_feed=[
            *[
                make_change(
                    "a",
                    0,
                    arrival_no=1,
                    received_at=timestamp_at(0) + hour,
                    is_deleted=True,
                )
            ]
            * 2,
            make_change(
                "A", 0, received_at=timestamp_at(0) + hour + timedelta(microseconds=1)
            ),
            make_change("", 0, received_at=timestamp_at(0) + 2 * hour, is_deleted=True),
        ],
        version_feed=[make_change("v", None, received_at=timestamp_at(-1))],
    ) == [
        ("link", date(2025, 1, 1), 4, 1, 1, 1, 1, 2),
        ("version", date(2024, 12, 31), 1, 0, 1, 0, 0, 0),
    ]


def test_conflicting_link_changes(run):
    feed = [
        *(
            make_change("a", 1, visibility=visibility)
            for visibility in (None, "", None)
        ),
        *[make_change("a", 2)] * 2,
        *(
            make_change("b", 1, share_type=share_type)
            for share_type in ("v", "V", "V ")
        ),
        make_change("b", 9, content_document_id=""),
    ]
    assert run(feeds.conflicting_link_changes, link_feed=feed) == [
        ("a", timestamp_at(1), 2, 1, 3, False),
        ("b", timestamp_at(1), 3, 6, 8, True),
    ]


def test_link_change_log(run):
    timestamps = {"a": timestamp_at(0), "equal": timestamp_at(1), "void": None}
    assert run(
        feeds.link_change_log,
        sync_state=[],
        link_replica=[
            link(id_, None, "D1", system_modstamp=timestamp, is_deleted=False)
            for id_, timestamp in timestamps.items()
        ],
        link_feed=[
            make_change("a", 1, visibility=""),
            *(make_change(id_, 1, visibility="other") for id_ in (*timestamps, "new")),
        ],
    ) == [
        ("a", "is_deleted", "false", None, timestamp_at(1)),
        ("a", "visibility", None, "", timestamp_at(1)),
    ]


def test_compact_link_feed(run):
    feed = [
        make_change("a", 1, visibility="old"),
        make_change("a", 2, is_deleted=True),
        make_change("a", 2, visibility="tie"),
        make_change("a", 3, content_document_id=None),
        make_change("A", 1),
    ]
    assert run(feeds.compact_link_feed, link_feed=feed) == [
        (2, timestamp_at(0), "a", None, "D1", True, 1735689600002, None, None, 2),
        (5, timestamp_at(0), "A", None, "D1", None, 1735689600001, None, None, 1),
    ]


def test_cursor_backlog(run):
    assert run(
        feeds.cursor_backlog,
        sync_state=[
            {
                "state_name": "ContentDocumentLinkSync",
                "last_system_modstamp": timestamp_at(120),
            },
            {
                "state_name": "contentversionsync",
                "last_system_modstamp": timestamp_at(0),
            },
        ],
        link_feed=[
            make_change("a", 120),
            make_change("b", 121),
            make_change("b", 121),
            make_change("", 122),
            make_change("c", None),
        ],
        version_feed=[make_change("v", None, system_modstamp=MAX_EPOCH_MS + 1)],
    ) == [
        (
            "ContentDocumentLinkSync",
            "2025-01-01T00:00:00.120Z",
            False,
            3,
            1,
            timestamp_at(122),
        ),
        ("ContentVersionSync", "2024-01-01T00:00:00.000Z", True, 1, 1, None),
    ]


def test_high_water_marks(run):
    feed = [
        make_change("a", 5),
        make_change("B", 5, linked_entity_id=""),
        make_change("A", 4),
        make_change("", 9, linked_entity_id="E"),
    ]
    assert run(feeds.high_water_marks, link_feed=feed) == [
        ("", 3, timestamp_at(5), "B", "2025-01-01T00:00:00.005Z"),
        ("E", 0, None, None, None),
    ]


def test_normalize_stamps(run):
    before_1970 = "1969-12-31T23:59:59.998Z"
    cases = {
        '{"SystemModstamp":1.9}': ("epoch", "1970-01-01T00:00:00.001Z"),
        '{"SystemModstamp":-1.5}': ("epoch", before_1970),
        '{"SystemModstamp":"-1.5"}': ("epoch", before_1970),
        '{"SystemModstamp":-15e-1}': ("epoch", before_1970),
        '{"SystemModstamp":"-2.000"}': ("epoch", before_1970),
        '{"SystemModstamp":"1969-12-31T23:59:59.9985"}': ("iso", before_1970),
        '{"SystemModstamp":"2025-03-09T02:30:00-00:30"}': (
            "iso",
            "2025-03-09T03:00:00.000Z",
        ),
        '{"attributes":{"a":1,"a":2},"Id":1,"Id":2,"SystemModstamp":0}': (
            "epoch",
            "1970-01-01T00:00:00.000Z",
        ),
        '{"SystemModstamp":"2025-02-30T00:00:00Z"}': ("invalid", None),
        '{"SystemModstamp":""}': ("invalid", None),
        '{"SystemModstamp":null}': ("missing", None),
        " {} ": ("missing", None),
        '{"SystemModstamp":1},null]': ("malformed", None),
        '{"SystemModstamp":1},{"_mark":0}]': ("malformed", None),
        "{'SystemModstamp':1}": ("malformed", None),
        '{"SystemModstamp":"\\x"}': ("malformed", None),
        '{"SystemModstamp":01}': ("malformed", None),
        '{"SystemModstamp":1': ("malformed", None),
        "[]": ("malformed", None),
        '""': ("malformed", None),
        "": ("malformed", None),
    }
    assert run(
        feeds.normalize_stamps, link_json=[{"line_text": line} for line in cases]
    ) == [
        (
            line_no,
            timestamp_format,
            iso_text and datetime.fromisoformat(iso_text[:-1]),
            iso_text,
        )
        for line_no, (timestamp_format, iso_text) in enumerate(cases.values(), 1)
    ]

"""Small synthetic tables covering edge cases: ties, nulls, hot keys, extreme timestamps and malformed text."""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir
from tidemark.functions.stamps import MIN_EPOCH_MS, MAX_EPOCH_MS, to_epoch_ms
from tidemark.queries.dataset import STORE_URL

# This local time falls in the DST gap in New York, the test session's time zone.
CURSOR = datetime(2025, 3, 9, 2, 30, 0, 250500)

TIMES = [
    CURSOR.replace(microsecond=250000) + timedelta(days=days)
    for days in (-500, -30, -29, 0, 1, 2, 60, 90, 200)
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "é🙂",
    "x" * 90,
    "🙂" * 11,
]
CELLS = {
    "Boolean": (["0", "1", "TRUE", " false\t"], ["yes", " 1", " "]),
    "Int32": (["7", " +007 ", "-2147483648"], ["1.0", "2147483648", "٣"]),
    "Double": (["1e3", "1,000.", " .5", "-0"], ["NaN", "1d", "1e999", ",1"]),
    "DateTime": (
        ["2025-03-09 02:30:00", "0001-01-01", "9999-12-31 23:59:59"],
        ["2024-02-30", "2024-01-01 24:00:00"],
    ),
}
VALUES = {
    "Boolean": [True, False],
    "Int32": [7],
    "Double": [1000.0, 0.0],
    "DateTime": [datetime(1, 1, 1), CURSOR],
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write all tables to Parquet, using the schemas and column specs of the sample data."""
    sample_dir = Path(data_dir("sf0.001"))
    specs = pq.read_table(sample_dir / "column_specs.parquet").to_pylist()
    for name, rows in _TableGenerator(seed, specs).tables().items():
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _TableGenerator:
    def __init__(self, seed: int, specs: list[dict]) -> None:
        self.random = random.Random(seed)
        self.specs = specs
        self.contact_types = {
            s["column_name"]: s["data_type"]
            for s in specs
            if s["table_name"] == "contact_replica"
        }
        self.bodies = [
            b"",
            b"\x00\xff",
            b"same",
            b"same",
            b"\x1f\x8b not gzip",
            b"long" * 50,
        ]

    def tables(self) -> dict[str, Iterable[dict]]:
        urls = map(self.url, range(25))
        keys = [
            f"{id_}_{name}" for id_ in self.ids("VER", 20) for name in ("a.gz", "A.bin")
        ] + ["stray", "_x", "VER30"]
        return {
            "column_specs": self.specs,
            "sync_state": [
                {
                    "state_name": "ContentDocumentLinkSync",
                    "last_record_id": "LNK1",
                    "last_system_modstamp": CURSOR,
                },
                {"state_name": "contentversionsync", "last_system_modstamp": TIMES[-1]},
            ],
            "link_feed": self.feed(self.link(self.id("LNK", 60)) for _ in range(500)),
            "link_replica": [
                {**self.link(id_), "system_modstamp": self.time()}
                for id_ in self.ids("LNK", 45)
            ],
            "link_json": [
                {"line_no": 900 - 3 * n, "line_text": self.json_line()}
                for n in range(200)
            ],
            "version_feed": self.feed(
                self.version(self.id("VER", 50), keys) for _ in range(400)
            ),
            "version_replica": [
                {**self.version(id_, keys), "system_modstamp": self.time()}
                for id_ in self.ids("VER", 40)
            ],
            "file_payloads": [
                {
                    "version_data_url": url,
                    "http_status": self.pick(200, 200, 200, 304, 400, 429, 599),
                    "body": self.body(),
                }
                for url in urls
            ],
            "stored_objects": [
                {
                    "object_key": key,
                    "body": self.body(),
                    "stored_at": self.pick(*TIMES[:2]),
                }
                for key in keys
            ],
            "contact_replica": map(self.contact, self.ids("CON", 40)),
            "contact_export": [
                *(
                    {
                        **self.cells(self.contact_types),
                        "row_no": 7 * n,
                        "file_name": f"{n // 4}.csv",
                    }
                    for n in range(120)
                ),
                {"row_no": -1, "file_name": "clean.csv", "id": "CONclean"},
            ],
            "csv_files": self.csv_files(),
            "crm_pages": map(self.recorded_page, range(300)),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def ids(self, prefix: str, count: int) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)] + [
            "",
            f"{prefix}1 ",
            f"{prefix.lower()}1",
        ]

    def id(self, prefix: str, count: int) -> str | None:
        """Return a random ID or None, skewed so that about a third of the results are one hot key."""
        return self.pick(
            f"{prefix}0",
            *self.random.choices([None, None, *self.ids(prefix, count)], k=2),
        )

    def time(self) -> datetime | None:
        return self.pick(None, CURSOR, *TIMES)

    def stamp(self) -> int | None:
        edge_cases = [
            None,
            0,
            -1,
            MIN_EPOCH_MS,
            MIN_EPOCH_MS - 1,
            MAX_EPOCH_MS + 1,
            MAX_EPOCH_MS + 1,
            2**63 - 1,
            -(2**63),
        ]
        return (
            self.pick(*edge_cases)
            if self.random.random() < 0.2
            else to_epoch_ms(self.pick(*TIMES)) + self.pick(0, 0, 1)
        )

    def url(self, index: int) -> str:
        return f"https://crm.example/data/{index}"

    def body(self) -> bytes:
        return self.pick(*self.bodies)

    def feed(self, records: Iterable[dict]) -> list[dict]:
        rows = []
        for index, record in enumerate(records):
            delay = timedelta(
                minutes=self.pick(-5, 0, 60, 115),
                microseconds=self.pick(-250000, -249999, 0, 1),
            )
            arrival_fields = {
                "arrival_no": 10 * index - 50,
                "received_at": self.pick(*TIMES) + delay,
            }
            rows += [
                {**record, **arrival_fields, "system_modstamp": self.stamp()}
            ] * self.pick(1, 1, 1, 2, 4)
        return self.random.sample(rows, len(rows))

    def link(self, id_: str | None) -> dict:
        return {
            "id": id_,
            "linked_entity_id": self.id(
                self.pick("CON", "CON", "ACC", "USR", "DOC"), 45
            ),
            "content_document_id": self.id("DOC", 25),
            "is_deleted": self.pick(False, False, True, None),
            "share_type": self.pick("V", "V", "", None),
            "visibility": self.pick("All", self.pick(*TEXTS)),
        }

    def version(self, id_: str | None, object_keys: Sequence[str]) -> dict:
        body = self.body()
        own_url = f"{STORE_URL}{id_}_a.gz"
        other_url = STORE_URL + self.pick(*object_keys)
        return {
            "id": id_,
            "content_document_id": self.id("DOC", 20),
            "title": self.pick(
                "a", "a", "é" * 130, " a/b:\te\u0301 ", self.pick(*TEXTS)
            ),
            "file_extension": self.pick(
                "gz", "gz", None, "", "tar gz", "/../../escape"
            ),
            "version_data_url": self.pick(
                None,
                "",
                self.url(0),
                *(self.url(self.random.randrange(30)) for _ in range(6)),
            ),
            "version_number": self.pick(
                "1", "01", "2", "4", "0", "1234567890", "2\n", None
            ),
            "is_latest": self.pick(True, True, False, None),
            "is_deleted": self.pick(False, False, True, None),
            "created_date": self.time(),
            "content_size": self.pick(None, len(body), len(body), -1, 2**31 - 1),
            "checksum": self.pick(None, "", hashlib.md5(body).hexdigest().upper()),
            "content_location": self.pick("S", "E", "?", None),
            "object_url": self.pick(
                None,
                "",
                "https://elsewhere.example/a",
                STORE_URL,
                own_url,
                own_url,
                own_url,
                other_url,
            ),
        }

    def json_line(self) -> str:
        link = {
            name.title().replace("_", ""): value
            for name, value in self.link(self.id("LNK", 60)).items()
        }
        epoch_ms = self.stamp()
        timestamp_variants = [
            f"{epoch_ms}.9",
            "",
            True,
            "2025-03-09T02:30:00.9999",
            "2025-02-30T00:00:00Z",
            "0001-01-01T00:10:00+01:00",
        ]
        link["SystemModstamp"] = self.pick(
            epoch_ms,
            epoch_ms,
            str(epoch_ms),
            self.pick(*timestamp_variants, "2025-04-01T23:59:59-00:30"),
        )
        line = json.dumps(
            {
                **link,
                **self.pick(
                    {},
                    {},
                    {},
                    {},
                    {"ShareType": 5},
                    {"IsDeleted": "true"},
                    {"Other": [1]},
                ),
            }
        )
        return self.pick(
            line,
            line,
            line,
            self.pick("", "null", f"[{line}]", line[:-1], line + "x", f"{line},{line}"),
        )

    def recorded_page(self, index: int) -> dict:
        query_no = self.random.randrange(40)
        records = [
            {"Id": self.id("LNK", 60), "SystemModstamp": self.stamp()}
            for _ in range(self.pick(0, 1, 3))
        ]
        page = json.dumps({"done": self.pick(False, False, True), "records": records})
        malformed_pages = [
            "",
            "[]",
            page[:-2],
            page + "]",
            '{"done":true}',
            '{"done":"true","records":[]}',
        ]
        return {
            "response_no": 900 - index,
            "query_no": query_no,
            "object_name": ["ContentDocumentLink", "ContentVersion", "Other"][
                query_no % 3
            ],
            "page_no": self.pick(1, 2, 3, 4),
            "http_status": self.pick(200, 200, 200, 200, 503),
            "body": self.pick(
                page,
                page,
                page,
                self.pick(*malformed_pages, '{"done":true,"records":[{},null,1]}'),
            ),
        }

    def contact(self, id_: str) -> dict:
        values = {
            name: self.pick(*VALUES.get(data_type, TEXTS[:10]))
            for name, data_type in self.some_columns().items()
        }
        foreign_keys = {
            name: self.pick(None, "", self.id("CON", 45))
            for name in ("master_record_id", "reports_to_id")
        }
        return {
            **values,
            **foreign_keys,
            "id": id_,
            "account_id": self.id(self.pick("ACC", "ACC", "CON"), 5),
        }

    def some_columns(self) -> dict[str, str]:
        base_columns = (
            "is_deleted",
            "last_name",
            "mailing_latitude",
            "birthdate",
            "description",
            "active_tracker_count",
        )
        return {
            name: self.contact_types[name]
            for name in (
                *base_columns,
                *self.random.sample(list(self.contact_types), 5),
            )
        }

    def cells(self, columns: Iterable[str]) -> dict:
        row = {name: self.pick("", "", None) for name in columns}
        for name, data_type in self.some_columns().items():
            valid, invalid = CELLS.get(data_type, (TEXTS[:10], TEXTS[10:]))
            row[name] = (
                self.pick(*invalid)
                if self.random.random() < 0.04
                else self.pick(*valid)
            )
        return {**row, "id": self.pick(self.id("CON", 60), self.id("CON", 300))}

    def csv_files(self) -> list[dict]:
        file_names = [
            "a.csv",
            "a.CSV",
            "_b.v2.csv",
            ".c",
            "d e é%20#[1].csv.gz",
            "no extension",
            *(f"{n}.csv" for n in range(9)),
        ]
        contents = {name: self.csv_text() for name in file_names} | {
            "empty": "",
            "blank": "\ufeff\r\n\n",
            "header": "id,x",
        }
        unmapped_file = {
            "file_name": "other.csv",
            "target_table": None,
            "file_text": 'only\n""\n \n\n"a\r\nb"\r\nlast\r',
        }
        return [
            unmapped_file,
            *(
                {"file_name": n, "target_table": "contact_replica", "file_text": t}
                for n, t in contents.items()
            ),
        ]

    def csv_text(self) -> str:
        columns = [*self.some_columns(), "id", "id", " id", "Note, free", ""]
        header = self.random.sample(columns, len(columns) - 2)
        records = [[self.pick(name, name.upper()) for name in header]]
        for _ in range(self.random.randrange(1, 20)):
            row = self.cells(header)
            records.append(
                ([row[name] or "" for name in header] + ["surplus"])[
                    : len(header) + self.pick(0, 0, 1, -3)
                ]
            )
        lines = [
            ",".join(map(self.csv_cell, record)) + self.pick("\n", "\r\n", "\n\r\n")
            for record in records
        ]
        return self.pick("", "\ufeff", "\n") + self.pick(
            "".join(lines), "".join(lines).rstrip("\r\n")
        )

    def csv_cell(self, text: str) -> str:
        skip_quoting = (
            not any(char in text for char in '",\n') and self.random.random() < 0.7
        )
        return text if skip_quoting else '"' + text.replace('"', '""') + '"'

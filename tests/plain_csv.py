"""Character-by-character reference CSV parser used to verify the parallel reader."""

from __future__ import annotations

import codecs
from collections.abc import Iterator


def parse_reference_records(content: bytes) -> Iterator[list[str] | None]:
    """Yield the fields of each record, header first, or None for a record with an unclosed quote."""
    is_utf16 = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    text = (
        content.decode("utf-16", "replace")
        if is_utf16
        else content.decode(errors="replace").removeprefix("\ufeff")
    )
    fields, state, record_start = [""], "start", 0
    for pos, character in enumerate(text):
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.replace('"', "")
        elif character == '"' and state in ("start", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == "\n":
            if text[record_start:pos] not in ("", "\r"):
                yield fields
            fields = [""]
            state = "start"
            record_start = pos + 1
        elif not text.startswith("\r\n", pos):
            fields[-1] += character
            state = "bare"
    if record_start < len(text):
        yield None if state == "quoted" else fields


def normalized_records(content: bytes) -> Iterator[tuple[int, str, list[str] | None]]:
    """Yield each record's number, status and fields, padded or truncated to the header's width."""
    records = list(parse_reference_records(content))
    for record_number, fields in enumerate(records):
        if fields is None:
            yield record_number, "unclosed", None
        else:
            normalized = (fields + [""] * len(records[0]))[: len(records[0])]
            yield record_number, (
                "replaced" if "\ufffd" in "".join(normalized) else "read"
            ), normalized

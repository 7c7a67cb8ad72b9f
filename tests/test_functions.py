"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.functions import cells, names, stamps
from tidemark.session import create_local_df

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def evaluate(spark, expression, values, value_type="STRING") -> dict:
    """Evaluate `expression` with `values` as column `x` and return a dict of input to result."""
    column = F.expr(expression) if isinstance(expression, str) else expression
    return dict(
        create_local_df(spark, [[value] for value in values], f"x {value_type}")
        .select("x", column)
        .collect()
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        ("String", {" ": " ", "00123": "00123"}, []),
        (
            "Boolean",
            {"TRUE": True, " false\t": False, "0": False, "1": True},
            ["yes", "t", "2", " 1", " ", "falſe"],
        ),
        (
            "Int32",
            {" 5 ": 5, "+5": 5, "000000000007": 7, "-2147483648": -(2**31), "\v5\f": 5},
            ["1.0", "1,000", "2147483648", "٣", "+", "5\x00", "\xa05"],
        ),
        (
            "Double",
            {
                "1e3": 1000.0,
                " 2.5\n": 2.5,
                ".5": 0.5,
                "5.": 5.0,
                "1,234.5": 1234.5,
                "-1,,2,.E+1": -120.0,
                "1e-999": 0.0,
            },
            ["1d", "0x1p3", "$5", "NaN", "Infinity", "1e999", ",1", "1.2,3", ".", "1e"],
        ),
        (
            "DateTime",
            {
                "2024-03-10 02:30:00": DST_GAP_TIME,
                "2024-02-29": datetime(2024, 2, 29),
                "0001-01-01": datetime.min,
            },
            [
                *(
                    "2024-1-2",
                    "2023-02-29",
                    " 2024-01-02",
                    "2024-01-02\n",
                    "0000-01-01",
                    "2024-01-02T03:04:05Z",
                ),
                *(
                    "2024-01-02 03:04:05.1",
                    "2024-01-02 24:00:00",
                    "2024-01-02 23:59:60",
                ),
            ],
        ),
    ],
)
def test_cell_coercion_rules(spark, data_type, accepted, rejected):
    expected = accepted | dict.fromkeys([*rejected, "", None])
    assert evaluate(spark, cells.COERCION_RULES[data_type]("x"), expected) == expected
    assert evaluate(spark, cells.is_invalid_cell("x", f"'{data_type}'"), expected) == {
        text: text in rejected for text in expected
    }


def test_length_counts_utf16_code_units(spark):
    lengths = {"": 0, "abc": 3, "é日本": 3, "a🙂": 3, "🙂🙂": 4, None: None}
    assert evaluate(spark, cells.utf16_length("x"), lengths) == lengths
    assert evaluate(spark, cells.is_too_long("x", "3"), lengths) == {
        text: text == "🙂🙂" for text in lengths
    }


def test_epoch_ms_conversion_accepts_only_years_1_to_9999(spark):
    expected = {
        stamps.MIN_EPOCH_MS - 1: None,
        stamps.MIN_EPOCH_MS: datetime.min,
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        stamps.to_epoch_ms(DST_GAP_TIME): DST_GAP_TIME,
        stamps.MAX_EPOCH_MS: datetime.max.replace(microsecond=999000),
        stamps.MAX_EPOCH_MS + 1: None,
        2**63 - 1: None,
        None: None,
    }
    assert (
        evaluate(spark, stamps.epoch_ms_to_timestamp(F.col("x")), expected, "BIGINT")
        == expected
    )


def test_formats_iso_timestamps_with_millisecond_precision(spark):
    expected = {
        DST_GAP_TIME: "2024-03-10T02:30:00.000Z",
        datetime(1, 1, 1, 0, 0, 0, 120000): "0001-01-01T00:00:00.120Z",
        datetime.max: "9999-12-31T23:59:59.999Z",
    }
    assert (
        evaluate(spark, stamps.iso_utc_millis(F.col("x")), expected, "TIMESTAMP_NTZ")
        == expected
    )
    assert {
        timestamp: stamps.to_iso_text(timestamp) for timestamp in expected
    } == expected
    assert (
        stamps.to_iso_text(datetime(2025, 6, 15, tzinfo=timezone(timedelta(hours=-4))))
        == "2025-06-15T04:00:00.000Z"
    )


def test_parses_iso_timestamps_to_utc(spark):
    expected = {
        "2024-03-10T02:30:00": DST_GAP_TIME,
        "2025-06-15T00:00:00.000-04:00": datetime(2025, 6, 15, 4),
        "2025-06-15T00:00:00.5-00:30": datetime(2025, 6, 15, 0, 30, 0, 500000),
        "1969-12-31T23:59:59.9999999+05:45": datetime(1969, 12, 31, 18, 14, 59, 999000),
    } | dict.fromkeys(
        [
            "2025-02-30T00:00:00Z",
            "2025-06-15",
            "2025-06-15T00:00:00+25:00",
            "9999-12-31T23:59:59-01:00",
        ]
    )
    assert (
        evaluate(
            spark,
            stamps.epoch_ms_to_timestamp(stamps.parse_iso_text(F.col("x"))),
            expected,
        )
        == expected
    )


def test_next_poll_time_is_first_poll_at_or_after_timestamp(spark):
    poll_time = datetime(2024, 3, 10, 2, 25)
    one_microsecond = timedelta(microseconds=1)
    expected = {
        poll_time - one_microsecond: poll_time,
        poll_time: poll_time,
        poll_time + one_microsecond: poll_time.replace(hour=3),
        datetime.min: datetime(1, 1, 1, 0, 25),
    }
    assert (
        evaluate(
            spark, stamps.next_poll_time(F.col("x"), 25), expected, "TIMESTAMP_NTZ"
        )
        == expected
    )


def test_month_start_uses_utc(spark):
    expected = {
        datetime(2024, 3, 1): date(2024, 3, 1),
        datetime(2024, 3, 31, 23, 59): date(2024, 3, 1),
    }
    assert (
        evaluate(spark, stamps.month_start(F.col("x")), expected, "TIMESTAMP_NTZ")
        == expected
    )


def test_object_key_format(spark):
    cases = [
        ("V1", "Q1 report (final)", "pdf", "V1_Q1_report_final.pdf"),
        ("V2", None, None, "V2_V2.bin"),
        ("V3", "  a/b: c  ", "tar gz", "V3_ab_c.tar_gz"),
        ("V4", "Résumé 日本", "docx", "V4_Résumé_日本.docx"),
        ("V5", "???", "png", "V5_.png"),
        ("V6", "scan.pdf", "pdf", "V6_scan.pdf.pdf"),
        ("V 7 ", "", "", "V 7 _V_7.bin"),
        ("V8", "a\tb  ce\u0301🙂", "txt", "V8_ab__ce.txt"),
        ("V9", "x", "a/b", "V9_x.a/b"),
    ]
    versions = create_local_df(
        spark, cases, "id STRING, title STRING, extension STRING, expected STRING"
    )
    assert [
        row[0]
        for row in versions.select(
            names.object_key("id", "title", "extension")
        ).collect()
    ] == [case[-1] for case in cases]


def test_object_key_length_is_limited_in_bytes(spark):
    expected = {"a" * 255: True, "é" * 128: False, "a/b": False, "": False}
    assert evaluate(spark, names.is_valid_object_key("x"), expected) == expected


def test_chunk_file_names_support_more_than_three_digits(spark):
    expected = {
        1: "a.v2_chunks/a.v2_chunk_001.csv",
        1000: "a.v2_chunks/a.v2_chunk_1000.csv",
    }
    file_name = names.chunk_file_name(names.file_stem(F.lit("a.v2.CSV")), "x")
    assert evaluate(spark, file_name, expected, "BIGINT") == expected

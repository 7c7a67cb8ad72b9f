"""Index of the file sync's earlier copies: recent ledger commits plus a sorted table compacted from older ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.crm import DOCUMENT_ID_COLUMN, FILES, URL_COLUMN
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.sparse import prefilter_by_keys
from tidemark.session import create_local_df
from tidemark.sources.indexes import JournalIndex
from tidemark.sources.ranges import DEFAULT_ROWS_PER_RANGE
from tidemark.sources.tables import Commit, Journal

_COPY_SCHEMA = (
    f"store STRING, object_key STRING, {FILES.arrival} BIGINT, {FILES.key} STRING, {DOCUMENT_ID_COLUMN} STRING, "
    f"{FILES.stamp} BIGINT, {URL_COLUMN} STRING, http_status INT, size_bytes BIGINT, md5 STRING, "
    "cursor_before STRING, cursor_after STRING"
)
_ENTRY_SCHEMA = f"entry STRING, {_COPY_SCHEMA}, tie STRING, minus_ledger_no BIGINT, copied_rows BIGINT"

# Ascending tie-breakers for copies with equal timestamps: the first delivery wins, as most recently recorded.
COPY_ORDER = ["tie", FILES.arrival, "minus_ledger_no"]


class LatestCopies(JournalIndex):
    """Per-store index of the latest copy of each object and the latest copy for each value of `on`.

    `on` is the join key used to write URLs back. Ties on that key are broken by the smallest id first.
    """

    def __init__(
        self,
        ledger: Journal,
        on: str = DOCUMENT_ID_COLUMN,
        range_rows: int = DEFAULT_ROWS_PER_RANGE,
    ) -> None:
        super().__init__(
            ledger,
            f"_latest_by_{on}",
            StructType.fromDDL(_ENTRY_SCHEMA),
            "entry",
            range_rows,
        )
        self.on = on

    def entries(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_local_df(self.journal.spark, [], self.ranges.schema)
        by_object = F.struct(
            _entry_key(F.col("store"), "object_key"),
            F.lit(None).cast("string").alias("tie"),
        )
        by_join_key = F.struct(
            _entry_key(F.col("store"), self.on), F.col(FILES.key).alias("tie")
        )
        # Don't count rows whose table write failed: the object exists, but the replay will record the row again.
        copied_rows = F.expr("BIGINT(error IS NULL) AS copied_rows")
        ledger_no = F.regexp_extract(
            "_metadata.file_path", r"/(\d+)[^/]*/[^/]*\z", 1
        ).cast("long")
        return (
            self.journal.read(
                commits, f"{_COPY_SCHEMA}, object_url STRING, error STRING"
            )
            .filter("object_url IS NOT NULL AND store IS NOT NULL")
            .select("*", (-ledger_no).alias("minus_ledger_no"), copied_rows)
            .select("*", F.inline(F.array(by_object, by_join_key)))
            .select(self.ranges.schema.names)
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        latest = get_latest_per_key(
            entries,
            ["entry"],
            FILES.stamp,
            COPY_ORDER,
            [F.sum("copied_rows").alias("total")],
        )
        return latest.withColumn("copied_rows", F.col("total")).drop("total")

    def concerning(self, changes: DataFrame, column: str, store: str) -> DataFrame:
        """Return copies in `store` that match `changes` on `column` ('object_key' or `on`), including the latest.

        Reads only the uncompacted ledger commits and the key ranges that contain those values.
        Other rows are filtered out at the scan.
        """
        lookup_keys = changes.select(_entry_key(F.lit(store), column))
        return prefilter_by_keys(
            self.ranges.near(lookup_keys).union(self.entries(self.unfolded())),
            lookup_keys,
            ["entry"],
        )

    def objects(self) -> DataFrame:
        """Return the latest copy per `store` and `object_key`, with its count of copied ledger rows in `copied_rows`."""
        uncompacted = self.unfolded()
        entries = (
            self.ranges.read()
            .union(self.entries(uncompacted))
            .filter(F.col("entry").startswith("object_key/"))
        )
        return (self.combine(entries) if uncompacted else entries).drop(
            "entry", "tie", "minus_ledger_no"
        )


def _entry_key(store: Column, column: str) -> Column:
    return F.concat_ws("/", F.lit(column), F.hex(F.xxhash64(store)), column).alias(
        "entry"
    )

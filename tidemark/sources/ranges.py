"""Sorted, range-partitioned storage, so looking up or updating a few keys touches only a few files.

Each range is a partition folder. A rewrite writes the affected ranges to new folders and then appends a
manifest of all current ranges to a journal, so a failure at any point leaves the previous version intact.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.ordering import require_positive
from tidemark.session import create_local_df
from tidemark.sources.tables import Commit, Journal

DEFAULT_ROWS_PER_RANGE = 1_000_000
PARTITION_COL = "key_range"
MANIFESTS_DIR = "listings"

_MANIFEST_SCHEMA = "first STRING, last STRING, rows BIGINT, folder STRING"
_MIN_ROWS_PER_TASK = 25_000

_Transform = Callable[[DataFrame], DataFrame]


class Range(NamedTuple):
    """A manifest entry: min and max key as strings, row count, and folder relative to the table path."""

    first: str
    last: str
    rows: int
    folder: str


class KeyRanges:
    """Partitions of about `range_rows` rows, ordered by a non-null `key` cast to string.

    A range is split once it exceeds twice that size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        range_rows: int,
    ) -> None:
        require_positive("number of rows in a range", range_rows)
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.range_rows = range_rows
        self._listings = Journal(spark, f"{self.path}/{MANIFESTS_DIR}")
        self._newest: dict[Commit | None, list[Range]] = {None: []}

    def last_rewrite(self) -> Commit | None:
        return next(self._listings.commits(), None)

    def ranges(self) -> list[Range]:
        """Return the current ranges in key order."""
        commit = self.last_rewrite()
        if commit not in self._newest:
            self._newest = {
                commit: sorted(
                    map(
                        Range._make,
                        self._listings.read([commit], _MANIFEST_SCHEMA).collect(),
                    )
                )
            }
        return self._newest[commit]

    def read(self, ranges: Iterable[Range] | None = None) -> DataFrame:
        """Read the given `ranges`, or all ranges by default."""
        folders = [
            f"{self.path}/{r.folder}"
            for r in (self.ranges() if ranges is None else ranges)
        ]
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read the ranges that may contain a key in `keys_df`. Other ranges are pruned without listing or opening files."""
        ranges = self.ranges()
        if not ranges:
            return self.read()
        keys_by_range = keys_df.filter(self._text() >= ranges[0].first).groupBy(
            self._range_no(ranges)
        )
        return self.read(
            ranges[i]
            for i, min_key in keys_by_range.agg(F.min(self._text())).collect()
            if min_key <= ranges[i].last
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: _Transform,
        label: str | None = None,
        post_shuffle: _Transform = lambda df: df,
    ) -> None:
        """Rewrite the ranges that `keys_df` maps to by applying `transform`, which may add only keys in `keys_df`.

        `post_shuffle` runs after repartitioning by key, so it can group by key without an extra shuffle.
        """
        ranges = self.ranges()
        incoming_counts = dict(
            keys_df.groupBy(self._range_no(ranges)).count().collect()
        )
        affected_ranges = {i: r for i, r in enumerate(ranges) if i in incoming_counts}
        manifest = [r for i, r in enumerate(ranges) if i not in affected_ranges]
        if incoming_counts:
            sizes = {
                i: count + (affected_ranges[i].rows if affected_ranges else 0)
                for i, count in incoming_counts.items()
            }
            manifest += self._write(
                transform(self.read(affected_ranges.values())),
                self._range_no(ranges),
                sizes,
                post_shuffle,
            )
        self._listings.append(
            create_local_df(self.spark, manifest, _MANIFEST_SCHEMA).coalesce(1), label
        )
        self._newest = {self.last_rewrite(): sorted(manifest)}

    def superseded(self) -> list[str]:
        """Return the folders of superseded ranges, which a retention policy may delete once they have no readers."""
        all_folders = {
            folder
            for (folder,) in self._listings.entries(_MANIFEST_SCHEMA)
            .select("folder")
            .distinct()
            .collect()
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - {r.folder for r in self.ranges()})
        ]

    def _write(
        self,
        df: DataFrame,
        range_index: Column,
        sizes: dict[int, int],
        post_shuffle: _Transform,
    ) -> list[Range]:
        """Write the rows in sorted, evenly sized chunks, splitting oversized ranges at the chunk boundaries.

        When there are fewer chunks than cores, several tasks write each chunk.
        """
        data_journal = Journal(self.spark, f"{self.path}/data")
        commit_number = data_journal.next_number()
        folder = data_journal.next_folder(None)
        total_rows = sum(sizes.values())
        num_chunks = math.ceil(total_rows / self.range_rows)
        tasks_per_chunk = max(
            min(
                self.spark.sparkContext.defaultParallelism,
                total_rows // _MIN_ROWS_PER_TASK,
            )
            // num_chunks,
            1,
        )
        oversized = [i for i, size in sizes.items() if size > 2 * self.range_rows]
        split_id = F.when(
            range_index.isin(oversized),
            F.expr(f"spark_partition_id() DIV {tasks_per_chunk}"),
        ).otherwise(0)
        (
            post_shuffle(
                df.repartitionByRange(num_chunks * tasks_per_chunk, self._text())
            )
            .withColumn(
                PARTITION_COL,
                F.concat_ws("_", F.lit(commit_number), range_index, split_id),
            )
            .sortWithinPartitions(PARTITION_COL, self._text())
            .write.parquet(folder, partitionBy=PARTITION_COL)
        )
        written_df = self.spark.read.schema(
            StructType([self.schema[self.key]]).add(PARTITION_COL, "string")
        ).parquet(folder)
        stats_df = written_df.groupBy(PARTITION_COL).agg(
            F.min(self._text()), F.max(self._text()), F.count("*")
        )
        relative_path = folder.removeprefix(f"{self.path}/")
        return [
            Range(*stats, f"{relative_path}/{PARTITION_COL}={partition}")
            for partition, *stats in stats_df.collect()
        ]

    def _text(self) -> Column:
        return F.col(self.key).cast("string")

    def _range_no(self, ranges: list[Range]) -> Column:
        """Binary search for the index of the last range that starts at or before the row's key, defaulting to 0."""
        lower_bounds = F.from_json(
            F.lit(json.dumps([r.first for r in ranges])), "ARRAY<STRING>"
        )
        steps = F.lit([1 << bit for bit in range(len(ranges).bit_length(), -1, -1)])

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + step) <= self._text(), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

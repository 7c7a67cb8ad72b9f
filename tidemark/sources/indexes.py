"""Sorted journal indexes that let an incremental run look up its keys without scanning the full history."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.scratch import materialize, scratch_scope
from tidemark.sources.ranges import DEFAULT_ROWS_PER_RANGE, KeyRanges
from tidemark.sources.tables import Commit, Journal


class JournalIndex(ABC):
    """An index with one row per key, covering a journal up to a commit number and stored in its subfolder `name`.

    The commit number is stored as the label of the write that contains the rows, so the two are always
    consistent. This makes `fold` idempotent: an interrupted call can be retried, and a repeated call is a no-op.
    """

    def __init__(
        self, journal: Journal, name: str, schema: StructType, key: str, range_rows: int
    ) -> None:
        self.journal = journal
        self.ranges = KeyRanges(
            journal.spark, f"{journal.path}/{name}", schema, key, range_rows
        )

    @abstractmethod
    def entries(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the index entries for the given commits. A key may appear more than once."""

    @abstractmethod
    def combine(self, entries: DataFrame) -> DataFrame:
        """Reduce the entries to one row per key."""

    def unfolded(self) -> list[Commit]:
        """Return the commits that have not been indexed yet, newest first."""
        last_rewrite = self.ranges.last_rewrite()
        last_indexed_commit = int(last_rewrite.label) if last_rewrite else 0
        return list(
            takewhile(
                lambda commit: commit.number > last_indexed_commit,
                self.journal.commits(),
            )
        )

    def fold(self, spare: int = 0) -> None:
        """Merge all unindexed commits except the newest `spare`. Only the affected key ranges are rewritten."""
        commits = self.unfolded()[spare:]
        if commits:
            self._add(self.entries(commits), commits[0].number)

    def _add(self, entries: DataFrame, through: int) -> None:
        with scratch_scope(self.journal.spark):
            new_df = materialize(self.combine(entries))
            self.ranges.rewrite(
                new_df,
                lambda existing_df: existing_df.unionByName(new_df),
                str(through),
                self.combine,
            )


class KeyIndex(JournalIndex):
    """An index of the distinct values of string column `key` in a journal and the `initial` rows that predate it."""

    def __init__(
        self,
        journal: Journal,
        key: str,
        initial: DataFrame | None = None,
        range_rows: int = DEFAULT_ROWS_PER_RANGE,
    ) -> None:
        super().__init__(
            journal, "_keys", StructType().add(key, "string"), key, range_rows
        )
        self._initial = initial

    def entries(self, commits: Sequence[Commit]) -> DataFrame:
        return self.journal.read(commits, self.ranges.schema)

    def combine(self, entries: DataFrame) -> DataFrame:
        return entries.dropna().distinct()

    def near(self, keys: DataFrame) -> DataFrame:
        """Update the index, then return the stored keys that match `keys`, plus other keys from the same ranges."""
        if self._initial is not None and self.ranges.last_rewrite() is None:
            self._add(self._initial.to(self.ranges.schema), through=0)
        self.fold()
        return self.ranges.near(keys)

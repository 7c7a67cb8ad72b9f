"""A keyed table partitioned by key range, so merge cost scales with the affected partitions."""

from __future__ import annotations

import hashlib
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_literal
from tidemark.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    action_counts,
    replace_rows,
    get_rows_to_upsert,
)
from tidemark.scratch import materialize, materialize_with_metrics
from tidemark.sources.catalog import quote_table_name
from tidemark.sources.paths import qualified
from tidemark.sources.ranges import PARTITION_COL, DEFAULT_ROWS_PER_RANGE, KeyRanges
from tidemark.sources.tables import SnapshotTable, WriteResult
from tidemark.specs import TableSpec

_PARTITIONS_PER_STATEMENT = 500
_PUBLISHED_FOLDER_PROPERTY = "tidemark.newest_folder"


class RangePartitionedTable(SnapshotTable):
    """A table whose merges read and rewrite only the key ranges they affect. Other ranges keep their files.

    This is most effective when changes are clustered by key, as with ids that increase over time, or when there
    are fewer changes than ranges. The first write sorts the `initial` rows. If `catalog_name` is set, every write
    also updates that Spark catalog table, one partition at a time; `read` sees only fully committed writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        range_rows: int = DEFAULT_ROWS_PER_RANGE,
        initial: DataFrame | None = None,
        catalog_name: str | None = None,
    ) -> None:
        super().__init__(spark, path, spec, initial)
        self.catalog_name = catalog_name
        schema = spec.schema.add("action", "string")
        self.ranges = KeyRanges(
            spark, qualified(spark, path), schema, spec.key, range_rows
        )

    def create(self) -> None:
        """Range-partition the initial rows if not done yet. An existing snapshot in the same folder is migrated."""
        if self.ranges.last_rewrite() is None:
            initial_df = super().read_with_actions()
            self.ranges.rewrite(initial_df, lambda _: initial_df)
        self.publish()

    def read_with_actions(self) -> DataFrame:
        """Return the table with each row's `action` from the latest write to its range."""
        return (
            self.ranges.read()
            if self.ranges.last_rewrite()
            else super().read_with_actions()
        )

    def replace(self, merged_df: DataFrame) -> WriteResult:
        """Apply the inserted and updated rows of a merge operator's result."""
        self.create()
        changed_df = merged_df.filter(F.col("action") != UNCHANGED).to(
            self.ranges.schema
        )
        changed_df, counts = materialize_with_metrics(changed_df, *action_counts())
        if not any(counts.values()):
            return self.unchanged()
        old_ranges = set(self.ranges.ranges())
        self.ranges.rewrite(
            changed_df,
            lambda target_df: replace_rows(
                target_df.drop("action"), changed_df, self.spec.key
            ),
        )
        self.publish()
        new_ranges = set(self.ranges.ranges())
        unchanged_df = self.ranges.read(new_ranges & old_ranges).withColumn(
            "action", F.lit(UNCHANGED)
        )
        return WriteResult(
            counts[INSERTED],
            counts[UPDATED],
            unchanged_df.union(self.ranges.read(new_ranges - old_ranges)),
        )

    def merge_newer(self, source_df: DataFrame, version_col: str) -> WriteResult:
        self.create()
        source_df = materialize(source_df)
        return self.replace(
            get_rows_to_upsert(
                self.ranges.near(source_df).drop("action"),
                source_df,
                self.spec.key,
                version_col,
            )
        )

    def superseded(self) -> list[str]:
        return self.ranges.superseded()

    def publish(self) -> None:
        """Point the catalog partitions at the ranges written since the last publish. No files are deleted.

        A range always maps to the same partition, because rows are never deleted and so its lower bound is stable.
        """
        if not self.catalog_name:
            return
        table = quote_table_name(self.catalog_name)
        path = self.ranges.path
        sql = self.spark.sql
        sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({self.spec.schema.toDDL()}, {PARTITION_COL} STRING) USING parquet "
            f"PARTITIONED BY ({PARTITION_COL}) LOCATION {quote_literal(f'{path}/catalog')}"
        )
        last_published = dict(sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            _PUBLISHED_FOLDER_PROPERTY, ""
        )
        partitions = {
            r.folder: _format_partition_spec(r.first if i else "")
            for i, r in enumerate(self.ranges.ranges())
        }
        new_locations = {
            spec: quote_literal(f"{path}/{folder}")
            for folder, spec in partitions.items()
            if folder > last_published
        }
        for batch in batched(new_locations.items(), _PARTITIONS_PER_STATEMENT):
            sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(' LOCATION '.join, batch))}"
            )
        for spec, location in new_locations.items() if last_published else ():
            sql(f"ALTER TABLE {table} {spec} SET LOCATION {location}")
        if new_locations:
            sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PUBLISHED_FOLDER_PROPERTY}' = {quote_literal(max(partitions))})"
            )

    def _update(self, updates_df: DataFrame, join_key: str) -> DataFrame:
        self.replace(self._updated(updates_df.filter("_stale"), join_key))
        return self._updated(updates_df, join_key)


def _format_partition_spec(lower_bound: str) -> str:
    return f"PARTITION ({PARTITION_COL} = '{hashlib.sha256(lower_bound.encode()).hexdigest()[:32]}')"

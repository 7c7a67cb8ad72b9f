"""Read a folder of Parquet tables, such as an export of the CRM or of an existing replica."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.crm import LINK_TABLE, LINKS, VERSION_TABLE, VERSIONS
from tidemark.sources.paths import exists
from tidemark.sources.state import STATE_TABLE
from tidemark.specs import FeedSpec

_SCHEMAS = {
    "link_feed": LINKS.schema,
    "version_feed": VERSIONS.schema,
    LINK_TABLE.name: LINK_TABLE.schema,
    VERSION_TABLE.name: VERSION_TABLE.schema,
    STATE_TABLE.name: STATE_TABLE.schema,
    "link_json": "line_no BIGINT, line_text STRING",
    "file_payloads": "version_data_url STRING, http_status INT, body BINARY",
    "stored_objects": "object_key STRING, body BINARY, stored_at TIMESTAMP_NTZ",
    "csv_files": "file_name STRING, target_table STRING, file_text STRING",
    "column_specs": (
        "table_name STRING, column_name STRING, ordinal INT, data_type STRING, max_length INT, is_key BOOLEAN"
    ),
}


@dataclass
class TableFolder:
    """Read-only access to the tables under `folder`, each a file or directory named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table, applying its predefined schema if it has one."""
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist. Raises `FileNotFoundError` if the folder is missing."""
        if not exists(self.spark, self.folder):
            raise FileNotFoundError(f"No folder at {self.folder!r}.")
        return (
            self.table(name)
            if exists(self.spark, f"{self.folder}/{name}.parquet")
            else None
        )

    def feed(self, feed: FeedSpec) -> DataFrame:
        return self.table(f"{feed.name}_feed")

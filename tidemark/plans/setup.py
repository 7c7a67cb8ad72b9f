"""Create and migrate the replica's tables in the Spark catalog or a database. All operations are idempotent."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.crm import (
    DOCUMENT_ID_COLUMN,
    LINK_TABLE,
    OBJECT_URL,
    VERSION_TABLE,
    VERSIONS,
)
from tidemark.functions.names import record_id_from_key, object_url
from tidemark.functions.sql import quote_identifier, quote_literal
from tidemark.operators.latest import get_latest_per_key
from tidemark.session import create_local_df
from tidemark.sources.catalog import (
    add_column_if_missing,
    describe_table,
    ensure_table,
    set_table_location,
)
from tidemark.sources.database import Database, DatabaseState
from tidemark.sources.database_table import RECEIPT_TABLE
from tidemark.sources.paths import qualified
from tidemark.sources.state import STATE_TABLE
from tidemark.sources.tables import Journal
from tidemark.specs import TableSpec


def create_tables(
    spark: SparkSession, database: str, location: str, specs: Iterable[TableSpec]
) -> None:
    """Create a catalog database at `location` and one table per spec, skipping any that already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(qualified(spark, location))}"
    )
    for spec in specs:
        ensure_table(spark, f"{database}.{spec.name}", spec)


def prepare_database(
    database: Database, specs: Iterable[TableSpec] = (), now: datetime | None = None
) -> None:
    """Initialize a new database or migrate an existing one for the jobs, preserving all rows.

    Creates whichever of these are missing: the tables in `specs`, the sync tables, the version table's URL
    column and document id index, and an empty cursor for the file sync.
    """
    for spec in {
        spec.name: spec
        for spec in (LINK_TABLE, VERSION_TABLE, STATE_TABLE, RECEIPT_TABLE, *specs)
    }.values():
        database.create_table(
            spec,
            indexed=[DOCUMENT_ID_COLUMN] if spec.name == VERSION_TABLE.name else [],
        )
    database.add_column_if_missing(VERSION_TABLE.name, OBJECT_URL)
    DatabaseState(database).seed([VERSIONS.state_name], now)


def describe_tables(
    spark: SparkSession, database: str, table_names: Iterable[str]
) -> DataFrame:
    """Return one row of catalog metadata per column, with its table's row count as `table_rows`."""
    specs = [describe_table(spark, f"{database}.{name}") for name in table_names]
    columns_df = create_local_df(
        spark,
        [
            (
                spec.name,
                column.name,
                ordinal,
                column.spark_type.simpleString(),
                column.max_length,
                column.is_key,
            )
            for spec in specs
            for ordinal, column in enumerate(spec.columns, 1)
        ],
        "table_name STRING, column_name STRING, ordinal INT, column_type STRING, max_length INT, is_key BOOLEAN",
    )
    table_dfs = [
        spark.table(f"{database}.{spec.name}").select(
            F.lit(spec.name).alias("table_name")
        )
        for spec in specs
    ]
    row_counts = (
        reduce(
            DataFrame.union, table_dfs, columns_df.select("table_name").filter("false")
        )
        .groupBy("table_name")
        .count()
    )
    return columns_df.join(row_counts, "table_name", "left").selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS table_rows"
    )


def migrate_object_urls(
    spark: SparkSession,
    table: str,
    inventory: DataFrame,
    base_url: str,
    rewrite_journal: Journal,
) -> None:
    """Add `object_url` to a version table if it is missing, and backfill nulls from objects already stored.

    Each version uses its most recently stored object. Parquet rows cannot be updated in place, so the
    backfilled table is written to `rewrite_journal` and its catalog location is then updated.
    """
    if not spark.catalog.tableExists(table):
        return
    add_column_if_missing(spark, table, OBJECT_URL)
    stored_objects = inventory.select(
        record_id_from_key("object_key").alias("id"), "object_key", "stored_at"
    )
    latest_objects = get_latest_per_key(
        stored_objects, ["id"], "stored_at", ["object_key"]
    )
    versions = spark.table(table)
    url = F.coalesce(OBJECT_URL.name, object_url(base_url, "object_key"))
    rewrite_journal.append(
        versions.join(latest_objects, "id", "left")
        .withColumn(OBJECT_URL.name, url)
        .to(versions.schema)
    )
    set_table_location(spark, table, next(rewrite_journal.commits()).folder)

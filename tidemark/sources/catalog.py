"""Spark catalog tables with a declared schema and primary key, and JDBC tables with the same append interface."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.sql import quote_identifier, quote_literal
from tidemark.sources.paths import qualified
from tidemark.specs import SPARK_TYPES, ColumnSpec, TableSpec

# Parquet does not enforce primary keys or length limits, so they are stored as table properties for loads to check.
# Columns are referenced by ordinal, because Spark redacts any property that contains a word like 'url'.
_KEY_PROPERTY = "tidemark.key"
_MAX_LENGTH_PROPERTY = "tidemark.max_length.{}"


def ensure_table(spark: SparkSession, name: str, spec: TableSpec) -> None:
    """Create the table if it does not exist. An existing table's data and definition are left unchanged."""
    column_definitions = ", ".join(map(_format_column_definition, spec.columns))
    properties = {_KEY_PROPERTY: spec.names.index(spec.key) + 1}
    for ordinal, column in enumerate(spec.columns, 1):
        if column.max_length is not None:
            properties[_MAX_LENGTH_PROPERTY.format(ordinal)] = column.max_length
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} ({column_definitions}) USING parquet {_format_tblproperties(properties)}"
    )


def add_column_if_missing(spark: SparkSession, name: str, column: ColumnSpec) -> bool:
    """Add a nullable column if the table exists and lacks it. Return whether it was added. No data is rewritten."""
    if not spark.catalog.tableExists(name) or column.name.lower() in map(
        str.lower, spark.table(name).columns
    ):
        return False
    if column.max_length is not None:
        properties = {
            _MAX_LENGTH_PROPERTY.format(
                len(spark.table(name).columns) + 1
            ): column.max_length
        }
        spark.sql(
            f"ALTER TABLE {quote_table_name(name)} SET {_format_tblproperties(properties)}"
        )
    spark.sql(
        f"ALTER TABLE {quote_table_name(name)} ADD COLUMNS ({_format_column_definition(column)})"
    )
    return True


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Atomically switch a table to the rewritten data at `location`. The old data files are not deleted."""
    spark.sql(
        f"ALTER TABLE {quote_table_name(name)} SET LOCATION {quote_literal(qualified(spark, location))}"
    )
    spark.catalog.refreshTable(name)


def describe_table(spark: SparkSession, name: str) -> TableSpec:
    """Build a `TableSpec` from the catalog metadata of a table created by `ensure_table`."""
    properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(name)}").collect()
    )
    type_names = {
        spark_type: type_name for type_name, spark_type in SPARK_TYPES.items()
    }
    columns = []
    for ordinal, column in enumerate(spark.table(name).schema, 1):
        max_length = properties.get(_MAX_LENGTH_PROPERTY.format(ordinal))
        is_key = str(ordinal) == properties.get(_KEY_PROPERTY)
        columns.append(
            ColumnSpec(
                column.name,
                type_names[column.dataType],
                int(max_length) if max_length else None,
                is_key,
            )
        )
    return TableSpec(name.rpartition(".")[2], tuple(columns))


class CatalogTable:
    """A catalog table used as a load target. Its primary key and length limits are read from the catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self.spec = describe_table(spark, name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def keys(self) -> DataFrame:
        return self.read().select(self.spec.key)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.to(self.spec.schema).write.insertInto(self.name)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table used as a source or load target.

    `options` are Spark's JDBC options, such as `url`, `user`, `password` and `numPartitions`.
    Each task commits its rows in one transaction.
    """

    spark: SparkSession
    spec: TableSpec
    options: Mapping[str, str] = field(repr=False)
    batch_size: int = 500

    def read(self) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options())

    def keys(self) -> DataFrame:
        return self.read().select(self.spec.key)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. All columns are written, so column defaults never replace nulls."""
        df.to(self.spec.schema).write.save(
            format="jdbc", mode="append", **self._options()
        )

    def _options(self) -> dict[str, str]:
        defaults = {
            "dbtable": self.spec.name,
            "batchsize": str(self.batch_size),
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options}


def quote_table_name(name: str) -> str:
    """Quote each part of a qualified table name for Spark SQL."""
    return ".".join(map(quote_identifier, name.split(".")))


def _format_column_definition(column: ColumnSpec) -> str:
    return f"{quote_identifier(column.name)} {column.spark_type.simpleString()}"


def _format_tblproperties(properties: Mapping[str, object]) -> str:
    pairs = ", ".join(
        f"{quote_literal(name)} = {quote_literal(str(value))}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"

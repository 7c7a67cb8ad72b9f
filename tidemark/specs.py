"""Table and change feed specifications. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SPARK_TYPES = {
    "String": StringType(),
    "Boolean": BooleanType(),
    "Int32": IntegerType(),
    "Double": DoubleType(),
    "DateTime": TimestampNTZType(),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. `max_length` limits string length in UTF-16 code units, as relational targets do."""

    name: str
    data_type: str = "String"
    max_length: int | None = None
    is_key: bool = False

    def __post_init__(self) -> None:
        if self.data_type not in SPARK_TYPES:
            raise ValueError(
                f"Column {self.name!r} has the unknown type {self.data_type!r}."
            )

    @property
    def spark_type(self) -> DataType:
        return SPARK_TYPES[self.data_type]

    @property
    def is_text(self) -> bool:
        return self.data_type == "String"


@dataclass(frozen=True)
class TableSpec:
    """A table definition with ordered columns and a single-column primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> str:
        keys = [column.name for column in self.columns if column.is_key]
        if len(keys) != 1:
            raise ValueError(
                f"Table {self.name!r} needs exactly one key column, not {keys}."
            )
        return keys[0]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.spark_type) for column in self.columns]
        )

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length of each string column that declares one."""
        return {
            c.name: c.max_length
            for c in self.columns
            if c.is_text and c.max_length is not None
        }


@dataclass(frozen=True)
class FeedSpec:
    """A change feed for one source object, in which each change carries the full row.

    Attributes:
        name: Short name, shown in reports.
        state_name: Name of the feed's cursor in the state table.
        source: The source object and the fields extracted from it.
        required: String fields a change must have to be valid, in the order they are reported.
        stamp: Column with the source's modification timestamp, delivered as epoch milliseconds.
        arrival: Column with the delivery sequence number. The earlier delivery wins when timestamps tie.
        received: Column with the time the change became available to read.
    """

    name: str
    state_name: str
    source: TableSpec
    required: tuple[str, ...]
    stamp: str = "system_modstamp"
    arrival: str = "arrival_no"
    received: str = "received_at"

    @property
    def key(self) -> str:
        return self.source.key

    @property
    def fields(self) -> list[str]:
        return self.source.names

    @property
    def content(self) -> list[str]:
        """The payload fields, excluding the key and the modification timestamp."""
        return [name for name in self.fields if name not in (self.key, self.stamp)]

    @property
    def order(self) -> list[str]:
        """The sort columns used to batch and export changes."""
        return [self.stamp, self.key, self.arrival]

    @property
    def schema(self) -> StructType:
        """The schema of the raw feed as delivered."""
        schema = (
            StructType()
            .add(self.arrival, LongType())
            .add(self.received, TimestampNTZType())
        )
        for column in self.source.columns:
            schema.add(
                column.name,
                LongType() if column.name == self.stamp else column.spark_type,
            )
        return schema


def to_source_field_name(column: str) -> str:
    """Convert a column name to the source's PascalCase: `content_document_id` becomes `ContentDocumentId`."""
    return "".join(word[:1].upper() + word[1:] for word in column.split("_"))


def parse_table_specs(column_specs_df: DataFrame) -> dict[str, TableSpec]:
    """Build table specs from a metadata table with one row per column."""
    columns_by_table = defaultdict(list)
    for row in sorted(
        column_specs_df.collect(), key=lambda row: (row.ordinal, row.column_name)
    ):
        columns_by_table[row.table_name].append(
            ColumnSpec(row.column_name, row.data_type, row.max_length, row.is_key)
        )
    return {
        name: TableSpec(name, tuple(columns))
        for name, columns in columns_by_table.items()
    }

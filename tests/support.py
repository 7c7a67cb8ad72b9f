"""Shared test helpers."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.stamps import to_epoch_ms
from tidemark.operators import skew
from tidemark.session import override_session_conf, create_local_df
from tidemark.specs import FeedSpec

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def capture_parquet_writes(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that records every DataFrame subsequently written as Parquet."""
    written_dfs = []
    original = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        written_dfs.append(writer._df)
        original(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `input_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(input_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that `df` matches the DuckDB query result in column names, types and rows, including duplicates."""
    result = connect_duckdb(input_dir).execute(sql)
    assert df.dtypes == [
        (column[0], _DUCKDB_TYPES[str(column[1])]) for column in result.description
    ]
    expected = _count_rows(result.fetchall())
    actual = _count_rows(df.collect())
    assert (
        list((actual - expected).items())[:3]
        == list((expected - actual).items())[:3]
        == []
    )


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check` for the `name` parameter of every selected test that uses the calling fixture.

    Small Spark jobs are dominated by scheduling overhead, so running them concurrently is much faster.
    """
    spark = request.getfixturevalue("spark")
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4, initializer=spark.builder.getOrCreate) as pool:
        return {name: pool.submit(check, name) for name in names}


@contextmanager
def force_large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths: disable auto-broadcast and partition coalescing, and lower the hot-key threshold."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_session_conf(
        spark, conf_overrides
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_HOT_ROWS", 5)
        yield


def _count_rows(records: Iterable[tuple]) -> Counter:
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in records
    )


def timestamp_at(step: int) -> datetime:
    """Return the time `step` milliseconds after 2025-01-01, so tests can express timestamps as small integers."""
    return datetime(2025, 1, 1) + timedelta(milliseconds=step)


def make_table_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from partial records, filling omitted columns with null."""
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def make_change(id_: str | None, step: int | None, **fields: object) -> dict:
    """Build a change record for document D1 with modification time `timestamp_at(step)`."""
    modstamp_ms = None if step is None else to_epoch_ms(timestamp_at(step))
    return {
        "id": id_,
        "content_document_id": "D1",
        "system_modstamp": modstamp_ms,
        **fields,
    }


def make_feed_df(spark: SparkSession, feed: FeedSpec, *changes: dict) -> DataFrame:
    """Build a change feed DataFrame, assigning arrival numbers in argument order."""
    records = [
        {"arrival_no": arrival_no, "received_at": timestamp_at(0), **change}
        for arrival_no, change in enumerate(changes, 1)
    ]
    return make_table_df(spark, feed.schema, records)


def fail_first_task_attempts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Make the first attempt of every write task fail after its side effects have run."""

    def fail_after_last_batch(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: get_writer(df.mapInArrow(fail_after_last_batch, df.schema))
        ),
    )


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target: object, method_name: str
) -> None:
    """Make the next call to a method raise, simulating a process interruption at that point."""
    original = getattr(target, method_name)

    def restore_and_raise(*_: object) -> None:
        monkeypatch.setattr(target, method_name, original)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, method_name, restore_and_raise)

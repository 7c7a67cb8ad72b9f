"""Data skew handling: hot key detection, salted joins and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier
from tidemark.session import get_parallelism

# Keys with fewer rows cause no significant skew, regardless of their share of the data.
MIN_HOT_ROWS = 1_000

# Salts are hash-partitioned, so balancing needs several per task. Hot keys get salts in proportion to row count.
_SALTS_PER_TASK = 16

# Maximum number of items `approx_top_k` can track, and the number tracked per reported item.
_SKETCH_CAPACITY = 1_000_000
_SKETCH_MARGIN = 10

_FEW_TASKS = 8
_LEAST_TASK_BYTES = 384 << 10


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of any number of key columns of any type, including nulls."""
    return f"xxhash64({', '.join(map(quote_identifier, keys))})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return estimated row counts, by key hash, for keys with at least half of an average task's rows.

    Uses a single pass with a frequent-items sketch. There can be at most two such keys per task.
    """
    max_hot_keys = min(
        2 * get_parallelism(df.sparkSession), _SKETCH_CAPACITY // _SKETCH_MARGIN
    )
    sketch = f"approx_top_k({key_hash_sql(keys)}, {max_hot_keys}, {max_hot_keys * _SKETCH_MARGIN})"
    total, top_keys = df.selectExpr("count(*)", sketch).first()
    return {
        key_hash: count
        for key_hash, count in top_keys
        if count >= max(MIN_HOT_ROWS, total / max_hot_keys)
    }


def is_hot_key(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether a row's key hash is among the `hashes` returned by `find_hot_keys`."""
    return F.expr(
        f"{key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Run a many-to-one shuffle join, salting the hot keys of `rows` to distribute them across all tasks.

    The salt is a hash of `spread_by` and the input partition ID, which also separates duplicate rows
    and is stable across task retries. Only lookup rows with hot keys are replicated.
    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. `rows` is read twice.
    """
    hot_keys = find_hot_keys(rows, on)
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    rows_per_salt = sum(hot_keys.values()) / (
        _SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    )
    salt_counts_sql = ", ".join(
        f"{key_hash}L, {math.ceil(count / rows_per_salt)}"
        for key_hash, count in hot_keys.items()
    )
    num_salts = F.when(
        is_hot_key(on, hot_keys), F.expr(f"map({salt_counts_sql})[{key_hash_sql(on)}]")
    ).otherwise(1)
    row_salt = F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), num_salts).cast(
        "int"
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted = rows.withColumn("_salt", row_salt)
    return salted.join(
        lookup.withColumn("_salt", exploded_salts), [*on, "_salt"], how
    ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Run a many-to-one join: a broadcast join if `lookup` fits the broadcast threshold, otherwise `salted_join`."""
    if fits_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    return salted_join(rows, lookup, on, spread_by, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is estimated to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, by: str) -> DataFrame:
    """Repartition a Parquet input across all cores if it has too few files and row groups to use them.

    This is only worthwhile before expensive per-row work. Larger inputs are returned without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = _estimate_size_bytes(df) // _get_sql_conf(df).filesMaxPartitionBytes()
    return (
        df.repartition(cores, by)
        if splits < cores / 2 and len(df.inputFiles()) < cores / 2
        else df
    )


def repartition_if_single_partition(df: DataFrame, by: str) -> DataFrame:
    """Split a single-partition input into a few partitions, whose output files also keep later steps parallel.

    The count is capped regardless of cluster size, so a small increment does not produce thousands of small files.
    """
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // _LEAST_TASK_BYTES,
        _FEW_TASKS,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    is_single_partition = (
        size_bytes <= _get_sql_conf(df).filesMaxPartitionBytes()
        and len(df.inputFiles()) <= 1
    )
    return (
        df.repartition(num_partitions, by)
        if is_single_partition and num_partitions > 1
        else df
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose a join strategy."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame) -> JavaObject:
    """Return the session's JVM `SQLConf`, which parses sizes such as '10MB' into bytes."""
    return df.sparkSession._jsparkSession.sessionState().conf()

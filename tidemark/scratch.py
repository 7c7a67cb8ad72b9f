"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.session import override_session_conf
from tidemark.sources.paths import hadoop_path

# Without this, shuffle files remain on executor disks until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tidemark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tidemark/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage.

    Use it after side effects, sampling and iterative steps, which must not be recomputed.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    tracked_paths = _scratch_tables.get()
    if tracked_paths is not None:
        tracked_paths.append(scratch_path)
    with override_session_conf(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the named aggregates in `metrics` in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def materialize_counting(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition` in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, F.count_if(condition).alias("rows")
    )
    return materialized_df, metrics["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote inside the block, so they do not accumulate across jobs."""
    tracked_paths: list[str] = []
    token = _scratch_tables.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for scratch_path in tracked_paths:
            filesystem, path = hadoop_path(spark, scratch_path)
            filesystem.delete(path, True)

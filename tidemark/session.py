"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrow buffers grow by doubling. This leaves headroom under 4 MiB for the last row in a batch.
_ARROW_BATCH_BYTES = 4_000_000


def build_session(
    app_name: str = "tidemark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Cluster, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    defaults = {
        # Capturing the Python call site of every column expression makes plan building several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One sync generates more classes than the default codegen cache holds, so a stream would keep recompiling.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Isolated sessions do not share generated classes, and each stream and scheduled sync has its own session.
        "spark.sql.artifact.isolation.enabled": "false",
        # Full explain output is slow to generate for wide plans, and AQE regenerates it on every plan update.
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with a copy of the SQL settings, so a job can change them without affecting other jobs."""
    new_session = spark.newSession()
    # Use the JVM SQLConf: `conf.set` rejects some settings that a builder accepts, such as the checkpoint directory.
    sql_conf = new_session._jsparkSession.sessionState().conf()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        sql_conf.setConfString(name, value)
    return new_session


@contextmanager
def override_session_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit. See `clone_session`."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    By default, a batch of strings can reach tens of megabytes. The JVM and the worker keep several off-heap copies
    of it and retain much of that memory afterwards. The setting is not restored, because Spark reads it only when
    a DataFrame is evaluated.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, _ARROW_BATCH_BYTES)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of metadata rows, such as cursors or file names, that can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

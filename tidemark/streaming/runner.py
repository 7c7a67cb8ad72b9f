"""Helpers for starting streaming queries: sources, triggers and checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import override_session_conf
from tidemark.specs import FeedSpec

ALL_FILES = 2**31 - 1

# These streams have no watermark, so their state grows without bound and must be kept on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, feed: FeedSpec, folder: str, max_files: int = ALL_FILES
) -> DataFrame:
    """Stream the Parquet files that land under `folder`, oldest first and at most `max_files` per trigger."""
    return spark.readStream.load(
        folder,
        "parquet",
        feed.schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files,
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query, resuming from its checkpoint.

    Attributes:
        checkpoint: The checkpoint location, which stores the query's progress and state.
        every: Trigger interval, such as '1 hour'. If None, the query processes all available input and stops.
        state_partitions: Number of state store partitions, defaulting to the session's shuffle
            partitions. Spark fixes this number when the checkpoint is first used.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def for_each_increment(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `batch_fn` with each micro-batch and its label. The micro-batch is committed after the call returns.

        A micro-batch replayed after a restart has the same label. Labels include the query id, so a
        query with a new checkpoint is never mistaken for a replay of an old one.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_fn(batch_df, f"{query_id}.{batch_id}")

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        triggered_writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with override_session_conf(
            stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF | shuffle_conf
        ):
            return triggered_writer.start(checkpointLocation=self.checkpoint)

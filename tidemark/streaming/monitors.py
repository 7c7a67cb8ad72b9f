"""Stateful aggregations over the change streams.

None of them sets a watermark, because changes can arrive months late and late data must not be dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.crm import FILES, LINKS
from tidemark.functions.stamps import next_poll_time
from tidemark.operators.latest import high_water_mark, get_latest_per_key
from tidemark.operators.validation import to_table_rows, is_valid
from tidemark.sources.tables import Journal
from tidemark.specs import FeedSpec
from tidemark.streaming.runner import StreamRunner


def stream_change_log(
    changes_df: DataFrame, feed: FeedSpec, change_log: Journal, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate an at-least-once stream and append each valid change to `change_log` exactly once.

    `dropDuplicates` would send every copy of a heavily repeated change to a single task, so this uses an
    aggregation, which combines duplicates before the shuffle. In a stream, `current_timestamp` is the micro-batch
    timestamp and is preserved on replay, so a change is new if its first-seen and last-seen times are equal.
    """
    deduplicated_df = (
        changes_df.filter(is_valid(feed))
        .select(*feed.fields, F.current_timestamp().alias("_seen"))
        .groupBy(*feed.fields)
        .agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    )
    new_changes_df = to_table_rows(deduplicated_df.filter("_first = _last"), feed)
    return runner.for_each_increment(
        new_changes_df, partial(_append_idempotent, change_log), "update"
    )


def compute_poll_progress(
    changes_df: DataFrame, feed: FeedSpec, poll_minute: int
) -> DataFrame:
    """Compute the received row count, valid row count and latest valid timestamp for each hourly poll."""
    is_valid_row = is_valid(feed)
    return (
        changes_df.groupBy(
            next_poll_time(F.col(feed.received), poll_minute).alias("poll_time")
        )
        .agg(
            F.count("*").alias("rows_seen"),
            F.count_if(is_valid_row).alias("rows_valid"),
            *high_water_mark(feed, is_valid_row),
        )
        .withColumnRenamed("last_system_modstamp", "newest_stamp")
    )


def compute_document_readiness(
    links_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Compute when each document was first linked, when its first file arrived, and how long the link waited.

    The streams are unioned and aggregated rather than joined, so the state is one row per document.
    """
    link_times_df = links_df.filter(is_valid(LINKS)).selectExpr(
        "content_document_id", "received_at AS link_at"
    )
    version_times_df = versions_df.filter(is_valid(FILES)).selectExpr(
        "content_document_id", "received_at AS version_at"
    )
    return (
        link_times_df.unionByName(version_times_df, allowMissingColumns=True)
        .groupBy("content_document_id")
        .agg(
            F.min("link_at").alias("first_link_at"),
            F.min("version_at").alias("first_version_at"),
        )
        .selectExpr(
            "*",
            "CASE WHEN first_version_at IS NULL THEN 'awaiting_file' "
            "WHEN first_link_at IS NULL THEN 'unlinked' ELSE 'ready' END AS readiness",
            "IF(first_version_at < first_link_at, 0, bigint(first_version_at - first_link_at)) AS wait_seconds",
        )
    )


class StreamingAggregateTable:
    """The current result of a streaming aggregation by `key`. Each micro-batch writes only the rows it changed."""

    def __init__(self, aggregated_df: DataFrame, key: str, update_log: Journal) -> None:
        self.aggregated = aggregated_df
        self.key = key
        self.updates = update_log

    def start(self, runner: StreamRunner) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, label: str) -> None:
            update_no = F.lit(self.updates.next_number()).cast("bigint")
            _append_idempotent(
                self.updates, batch_df.withColumn("update_no", update_no), label
            )

        return runner.for_each_increment(self.aggregated, write_batch, "update")

    def read(self) -> DataFrame:
        schema = StructType(
            [*self.aggregated.schema, StructField("update_no", LongType())]
        )
        return get_latest_per_key(
            self.updates.entries(schema), [self.key], "update_no"
        ).drop("update_no")


def _append_idempotent(journal: Journal, rows: DataFrame, label: str) -> None:
    if journal.find(label) is None:
        journal.append(rows, label)
    else:
        # A replayed micro-batch has nothing to write, but Spark commits state only for rows that were consumed.
        rows.write.format("noop").mode("append").save()

"""Queries that run the link and file syncs and return their tables, ledgers, metrics and cursors."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.crm import FILES, LINK_TABLE, LINKS, VERSION_TABLE
from tidemark.operators.cursor import advance_cursor, summarize_outcomes
from tidemark.operators.incremental import filter_after_cursor
from tidemark.operators.ledger import (
    DOWNLOAD_FAILED,
    MISSING_DATA,
    STORE_FAILED,
    build_ledger_head,
    validate_changes,
)
from tidemark.operators.ordering import preview_first_n
from tidemark.plans.file_sync import backfill_files
from tidemark.plans.record_sync import recover_late_changes
from tidemark.plans.replica import Replica
from tidemark.plans.scheduled import Deployment, Settings
from tidemark.plans.sync import LEDGER_BATCH_SIZE, SyncOptions, SyncResult
from tidemark.queries.dataset import STORE_URL, TRIAL_SYNC_OPTIONS, Dataset
from tidemark.scratch import new_scratch_path
from tidemark.session import get_parallelism, create_local_df
from tidemark.sources.ranges import DEFAULT_ROWS_PER_RANGE
from tidemark.specs import TableSpec

_BATCHED = replace(TRIAL_SYNC_OPTIONS, batch_size=LEDGER_BATCH_SIZE)
_LOOKBACK = timedelta(days=30)
_MIN_RANGE_ROWS = 100


def run_link_sync(
    data: Dataset, options: SyncOptions = TRIAL_SYNC_OPTIONS
) -> SyncResult:
    return data.replica.link_sync(options).run(data.feed(LINKS), data.replica.state)


def run_file_sync(
    data: Dataset, options: SyncOptions = TRIAL_SYNC_OPTIONS
) -> SyncResult:
    return data.replica.file_sync(data.store, data.downloader, options).run(
        data.feed(FILES), data.replica.state
    )


def create_range_partitioned_replica(data: Dataset, spec: TableSpec) -> Replica:
    """Create a trial replica partitioned by key range, sized so that table `spec` has about one range per task."""
    range_rows = min(
        data.table(spec.name).count() // get_parallelism(data.spark) + _MIN_RANGE_ROWS,
        DEFAULT_ROWS_PER_RANGE,
    )
    return Replica(data.spark, data.replica.root, data.table, range_rows=range_rows)


def sync_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the links changed since the cursor, and return the full table with each row's merge action."""
    return run_link_sync(Dataset(spark, data_dir)).table


def sync_links_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `sync_links`, but merge into a range-partitioned table and rewrite only the affected ranges."""
    data = Dataset(spark, data_dir)
    replica = create_range_partitioned_replica(data, LINK_TABLE)
    return (
        replica.link_sync(TRIAL_SYNC_OPTIONS).run(data.feed(LINKS), replica.state).table
    )


def sync_links_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the link sync and return a ledger entry for every change read."""
    ledger = _with_skip_reason(run_link_sync(Dataset(spark, data_dir), _BATCHED).ledger)
    return ledger.select(
        "arrival_no", "id", "status", "skip_reason", "batch_no", "batch_stamp"
    )


def sync_links_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the link sync and return its record counts, inserted and updated row counts, and committed cursor."""
    data = Dataset(spark, data_dir)
    result = run_link_sync(data)
    totals = {
        "records_seen": result.summary.records_seen,
        "records_valid": result.summary.records_written,
        "rows_inserted": result.rows_inserted,
        "rows_updated": result.rows_updated,
    }
    committed_state = data.replica.state.read().filter(
        F.col("state_name") == LINKS.state_name
    )
    return committed_state.agg(
        *[F.lit(total).cast("bigint").alias(name) for name, total in totals.items()],
        *[
            F.max(name).alias(name)
            for name in ("last_record_id", "last_system_modstamp")
        ],
    )


def sync_links_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the link table, starting from the initial time with no existing table or cursor."""
    replica = Replica(spark, new_scratch_path(spark, "replica"))
    replica.links.create()
    replica.state.create()
    replica.link_sync(TRIAL_SYNC_OPTIONS).run(
        Dataset(spark, data_dir).feed(LINKS), replica.state
    )
    return replica.links.read()


def preview_link_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ledger entries that the next link sync would write."""
    data = Dataset(spark, data_dir)
    outcomes = validate_changes(
        filter_after_cursor(data.feed(LINKS), LINKS.stamp, data.start(LINKS)), LINKS
    )
    ledger_head = _with_skip_reason(
        build_ledger_head(outcomes, LINKS, LEDGER_BATCH_SIZE, rows=5)
    )
    output_columns = [
        "id",
        "linked_entity_id",
        "content_document_id",
        "is_deleted",
        "status",
        "batch_stamp",
        "skip_reason",
    ]
    return preview_first_n(ledger_head, LINKS.order, output_columns, n=5)


def recover_late_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the 30-day lookback window ending at the cursor, and return the links inserted or updated."""
    data = Dataset(spark, data_dir)
    return recover_late_changes(
        data.feed(LINKS), LINKS, data.replica.links, data.replica.state, _LOOKBACK
    )


def sync_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the files changed since the cursor, and return every version's URL and merge action."""
    return run_file_sync(Dataset(spark, data_dir)).table.select(
        "id", "content_document_id", "object_url", "action"
    )


def sync_files_held_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync files twice into a range-partitioned table with the "hold" error policy, and return every version's URL.

    The second run retries only failed files and rewrites no ranges, as reported by `ranges_rewritten`.
    """
    data = Dataset(spark, data_dir)
    replica = create_range_partitioned_replica(data, VERSION_TABLE)
    ranges_by_run = []
    sync = replica.file_sync(
        data.store, data.downloader, replace(TRIAL_SYNC_OPTIONS, on_error="hold")
    )
    for _ in range(2):
        sync.run(data.feed(FILES), replica.state)
        ranges_by_run.append(set(replica.versions.ranges.ranges()))
    ranges_rewritten = F.lit(len(ranges_by_run[1] - ranges_by_run[0])).alias(
        "ranges_rewritten"
    )
    return replica.versions.read().select(
        "id", "content_document_id", "object_url", ranges_rewritten
    )


def sync_files_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file sync and return a ledger entry for every change read."""
    ledger = run_file_sync(Dataset(spark, data_dir), _BATCHED).ledger
    return ledger.select("arrival_no", "id", "status", "object_url", "batch_no")


def preview_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file sync and return its first five ledger entries."""
    ledger = _with_skip_reason(run_file_sync(Dataset(spark, data_dir), _BATCHED).ledger)
    output_columns = [
        "id",
        "title",
        "file_extension",
        "object_url",
        "status",
        "batch_stamp",
        "skip_reason",
    ]
    return preview_first_n(ledger, FILES.order, output_columns, n=5)


def sync_files_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file sync and return counts of failures by type, files copied and version rows updated."""
    result = run_file_sync(Dataset(spark, data_dir))
    failure_statuses = {
        "missing_data": MISSING_DATA,
        "download_failed": DOWNLOAD_FAILED,
        "store_failed": STORE_FAILED,
    }
    return result.ledger.agg(
        F.count("*").alias("records_seen"),
        *[
            F.count_if(F.col("status") == status).alias(name)
            for name, status in failure_statuses.items()
        ],
        F.count("object_url").alias("files_copied"),
        F.lit(result.rows_updated).cast("bigint").alias("rows_updated"),
    )


def advance_file_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt the pending file copies, and return the next cursor under each error policy."""
    data = Dataset(spark, data_dir)
    stored_cursor = data.cursor(FILES)
    start = stored_cursor.start(TRIAL_SYNC_OPTIONS.initial_time)
    sync = data.replica.file_sync(data.store, data.downloader, TRIAL_SYNC_OPTIONS)
    outcomes = sync.prepare(
        filter_after_cursor(data.feed(FILES), FILES.stamp, start), stored_cursor
    )
    summary = summarize_outcomes(outcomes, FILES)
    cursors = {
        policy: advance_cursor(outcomes, summary, FILES, stored_cursor, policy)
        for policy in ("skip", "hold")
    }
    rows = [
        (policy, cursor.start(start), cursor.record_id)
        for policy, cursor in cursors.items()
    ]
    return create_local_df(
        spark, rows, "policy STRING, next_cursor TIMESTAMP_NTZ, last_record_id STRING"
    )


def backfill_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the files of versions that have no stored object, regardless of the cursor."""
    data = Dataset(spark, data_dir)
    return backfill_files(
        data.replica.versions, data.table("stored_objects"), data.store, data.downloader
    )


def hourly_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file sync and the link sync as one scheduled job, and return their shared state table."""
    root = new_scratch_path(spark, "replica")
    settings = Settings(
        root,
        data_dir,
        store_root=f"{root}/store",
        store_url=STORE_URL,
        adopt=data_dir,
        sync=TRIAL_SYNC_OPTIONS,
    )
    deployment = Deployment(spark, settings)
    deployment.run()
    return deployment.replica.state.read()


def _with_skip_reason(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn(
        "skip_reason", F.when(F.col("status") == MISSING_DATA, F.col("error"))
    )

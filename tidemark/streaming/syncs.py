"""Streaming syncs and loads. Progress is tracked by the stream checkpoint instead of a cursor."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.sparse import prefilter_if_large
from tidemark.plans.csv_load import LoadResult, to_text_rows, build_file_log
from tidemark.plans.sync import Sync
from tidemark.scratch import materialize, materialize_counting, scratch_scope
from tidemark.sources.csv_reader import CsvScan
from tidemark.sources.indexes import KeyIndex
from tidemark.sources.ranges import DEFAULT_ROWS_PER_RANGE
from tidemark.sources.tables import AppendTable, Journal
from tidemark.streaming.drop_folder import read_file_arrivals
from tidemark.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)


def stream_sync(changes: DataFrame, sync: Sync, runner: StreamRunner) -> StreamingQuery:
    """Apply each micro-batch of a change stream using a record or file sync.

    Older changes never overwrite newer ones, so late-arriving rows and replays are safe.
    """
    return runner.for_each_increment(sync.narrow(changes), sync.apply)


def stream_load_csv(
    input_dir: str,
    target: AppendTable,
    quarantine: Journal,
    file_log: Journal,
    runner: StreamRunner,
    skip_markers: bool = True,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> StreamingQuery:
    """Load each CSV file that arrives in `input_dir` exactly once and log one summary row per file.

    Files must arrive atomically, e.g. by being moved into place. Each micro-batch writes to the quarantine,
    target table and file log, in that order, under its batch label, so a replay performs only the missing
    writes. Logged files can be moved out to keep the directory listing small; a logged file name is never
    loaded again.

    Existing keys and logged file names are looked up in sorted indexes with `rows_per_range` rows per range.
    Each micro-batch therefore reads only the ranges that may contain its keys or file names, plus any target
    and file log rows that have not been indexed yet.
    """
    spark = file_log.spark
    target_key_index = KeyIndex(
        target.journal, target.spec.key, target.initial, rows_per_range
    )
    file_name_index = KeyIndex(file_log, "file_name", range_rows=rows_per_range)

    def load_batch(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_scope(spark):
            arrivals_df = materialize(batch_df)
            logged_files_df = prefilter_if_large(
                file_name_index.near(arrivals_df), arrivals_df, ["file_name"]
            )
            new_files_df, file_count = materialize_counting(
                arrivals_df.join(logged_files_df, "file_name", "left_anti"), F.lit(True)
            )
            logger.info("%d files have arrived in %s.", file_count, input_dir)
            if not file_count:
                return
            loaded, quarantined = target.journal.find(batch_label), quarantine.find(
                batch_label
            )
            if loaded is None:
                text_rows = to_text_rows(CsvScan(new_files_df), target.spec)
                validated_df = text_rows.judged(
                    target_key_index.near(text_rows.checked)
                )
                quarantined = quarantine.append(
                    text_rows.left_out(validated_df), batch_label
                )
                loaded = target.append(
                    text_rows.typed(text_rows.loadable(validated_df)), batch_label
                )
            file_log.append(
                build_file_log(LoadResult(loaded, quarantined), new_files_df),
                batch_label,
            )

    return runner.for_each_increment(
        read_file_arrivals(
            spark, input_dir, f"{runner.checkpoint}/listings", skip_markers
        ),
        load_batch,
    )

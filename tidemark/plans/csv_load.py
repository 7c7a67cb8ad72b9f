"""Load text rows into a typed, keyed table. Loads append, refreshes upsert, and both validate before writing.

A row is *rejected* if a cell fails type conversion. It is *refused* if it converts but has an empty key,
a conflicting key or an over-length string. Both kinds are quarantined in full with their errors.
Keys are checked separately from their rows, and only the results for conflicting keys are joined back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.cells import COERCION_RULES
from tidemark.functions.sql import quote_identifier
from tidemark.functions.text import is_true, all_non_empty
from tidemark.operators.coercion import (
    conversion_errors,
    coerce_table,
    error_when,
    cells_by_name,
    split_valid_invalid,
)
from tidemark.operators.constraints import (
    cell_length_errors,
    flag_key_conflicts,
    key_errors,
    summarize_keys,
)
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.skew import lookup_join
from tidemark.operators.sparse import prefilter_if_large, sparse_join
from tidemark.plans.record_sync import MergeTarget
from tidemark.scratch import materialize, scratch_scope
from tidemark.sources.csv_reader import CsvScan, scan_csv
from tidemark.sources.tables import Journal, WriteResult
from tidemark.specs import TableSpec

logger = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
REFUSED = "refused"
FILE_POSITION = ("file_name", "record_no")


class LoadTarget(Protocol):
    """A table that supports appends: Parquet, a catalog table or a database table."""

    spec: TableSpec

    def keys(self) -> DataFrame: ...

    def append(self, rows: DataFrame) -> object: ...


@dataclass(frozen=True)
class TextRows:
    """Text rows as returned by `conform_schema`, identified and ordered by the `position` columns."""

    rows: DataFrame
    spec: TableSpec
    position: Sequence[str]

    def __post_init__(self) -> None:
        if not all(column.is_text for column in self.spec.columns if column.is_key):
            raise ValueError(
                f"Loads compare keys as text, so the key of {self.spec.name!r} must be a String."
            )

    @cached_property
    def checked(self) -> DataFrame:
        """The rows with their row-level `errors` and a `rejected` flag. The input is read only here.

        Continuation fragments of a long unclosed record also appear as rows. Their `rejected` flag is null,
        and they are excluded from row counts.
        """
        parse_errors = conversion_errors(self.spec)
        rejected_sql = "size(_unreadable) > 0"
        if "unclosed_record" in self.rows.columns:
            reason = "'The record has a quote that never closes.'"
            unclosed_error = error_when(
                "unclosed_record IS NOT NULL",
                "NULL",
                "unclosed",
                "unclosed_record",
                reason,
            )
            parse_errors = F.concat(
                F.expr(f"array_compact(array({unclosed_error}))"), parse_errors
            )
            rejected_sql = f"IF(piece_no > 1, NULL, {rejected_sql})"
        with_errors = self.rows.withColumns(
            {"_unreadable": parse_errors, "_too_long": cell_length_errors(self.spec)}
        )
        result_exprs = [
            f"{rejected_sql} AS rejected",
            "concat(_unreadable, _too_long) AS errors",
        ]
        return materialize(
            with_errors.drop("unclosed_record").selectExpr(
                "* EXCEPT (_unreadable, _too_long)", *result_exprs
            )
        )

    def judged(self, existing_keys: DataFrame) -> DataFrame:
        """Return the validated rows with `key_exists` set on each key's first valid row and null on the others.

        Wide rows whose key is neither duplicated nor already stored bypass the shuffle, as do `existing_keys`
        that are absent from the input. Join cost therefore scales with the conflicts, not the input or table size.
        """
        key = self.spec.key
        position = F.struct(*self.position)
        is_valid = F.expr("size(errors) = 0") & all_non_empty(key)
        valid_df = self.checked.filter(is_valid)
        key_summary = summarize_keys(
            valid_df,
            key,
            self.position,
            prefilter_if_large(existing_keys, valid_df, [key]),
        )
        conflicts = key_summary.filter("key_repeated OR key_exists").select(
            key, position.alias("_first"), "key_exists"
        )
        joined = sparse_join(
            self.checked, materialize(conflicts), [key], position, reused=True
        )
        key_exists = F.when(
            is_valid & (F.coalesce("_first", position) == position),
            is_true("key_exists"),
        )
        return joined.select(
            *map(quote_identifier, self.checked.columns), key_exists.alias("key_exists")
        )

    def loadable(self, flagged_df: DataFrame) -> DataFrame:
        """Return the position and `cells` of the first valid row for each new key."""
        return flagged_df.filter("key_exists IS FALSE").select(*self.position, "cells")

    def typed(self, rows: DataFrame) -> DataFrame:
        """Convert `cells` to the table's typed columns, followed by the other columns for lineage."""
        return coerce_table(rows, self.spec, keep=rows.drop("cells").columns)

    def left_out(self, flagged_df: DataFrame) -> DataFrame:
        """Return quarantine entries for all rows except the first valid row for each new key."""
        is_duplicate = F.expr(
            "key_exists IS NULL AND size(errors) = 0"
        ) & all_non_empty(self.spec.key)
        return self.entries(
            flagged_df.filter("key_exists IS NOT FALSE").withColumn(
                "key_repeated", is_duplicate
            )
        )

    def entries(self, flagged_df: DataFrame) -> DataFrame:
        """Convert rows flagged with `key_repeated` and `key_exists` to quarantine entries with `outcome` and `errors`."""
        entry_columns = {
            "cells": cells_by_name(self.spec),
            "errors": F.concat("errors", key_errors(self.spec.key)),
            "outcome": F.expr(
                f"CASE rejected WHEN true THEN '{REJECTED}' WHEN false THEN '{REFUSED}' END"
            ),
        }
        return flagged_df.withColumns(entry_columns).drop(
            "rejected", "key_repeated", "key_exists"
        )


class LoadResult(NamedTuple):
    """The position and key of the appended rows, and the quarantine entries for all other rows."""

    loaded: DataFrame
    quarantined: DataFrame


def summarize_load(
    result: LoadResult, group_cols: Sequence[str] = (), groups: DataFrame | None = None
) -> DataFrame:
    """Count rows read, rejected, refused and loaded. Every row of `groups` is included, even if it has no records."""
    outcomes = result.quarantined.select(*group_cols, "outcome").union(
        result.loaded.select(*group_cols, F.lit(LOADED))
    )
    if groups is not None:
        outcomes = outcomes.union(groups.select(*group_cols, F.lit(None)))
    counts = [
        F.expr(f"count_if(outcome = '{outcome}') AS rows_{outcome}")
        for outcome in (REJECTED, REFUSED, LOADED)
    ]
    return outcomes.groupBy(*group_cols).agg(
        F.count("outcome").alias("rows_read"), *counts
    )


def quarantine_rejects(text_rows: TextRows, quarantine: Journal) -> DataFrame:
    """Quarantine rows that fail type conversion and log the row counts, without loading anything."""
    read_metrics = Observation()
    rejected_metrics = Observation()
    row_count = F.count("*").alias("rows")
    _, rejected_df = split_valid_invalid(
        text_rows.rows.observe(read_metrics, row_count), text_rows.spec
    )
    entries = quarantine.append(
        rejected_df.withColumn("cells", cells_by_name(text_rows.spec)).observe(
            rejected_metrics, row_count
        )
    )
    total = read_metrics.get["rows"]
    num_rejected = rejected_metrics.get["rows"]
    logger.info(
        "%s: %d rows read, %d accepted, %d rejected.",
        text_rows.spec.name,
        total,
        total - num_rejected,
        num_rejected,
    )
    return entries


def load_rows(
    text_rows: TextRows, target: LoadTarget, quarantine: Journal
) -> LoadResult:
    """Append every loadable row. If several rows share a new key, the first by position is loaded."""
    flagged_df = text_rows.judged(target.keys())
    quarantined = quarantine.append(text_rows.left_out(flagged_df))
    target.append(text_rows.typed(text_rows.loadable(flagged_df)))
    return LoadResult(
        flagged_df.filter("key_exists IS FALSE").select(
            text_rows.spec.key, *text_rows.position
        ),
        quarantined,
    )


def refresh_rows(
    text_rows: TextRows, target: MergeTarget, version_col: str, quarantine: Journal
) -> WriteResult:
    """Upsert a later export into a table: insert new keys and replace rows that are strictly older.

    Rows are deduplicated by key, keeping the greatest `version_col`. Nulls count as oldest, and ties go to
    the first row by position. An existing key does not cause a row to be refused. The upsert is idempotent.
    """
    spec = text_rows.spec
    is_valid = F.expr("size(errors) = 0") & all_non_empty(spec.key)
    no_conflict_flags = dict.fromkeys(["key_repeated", "key_exists"], F.lit(False))
    quarantine.append(
        text_rows.entries(
            text_rows.checked.filter(~is_valid).withColumns(no_conflict_flags)
        )
    )

    version_index = spec.names.index(version_col)
    version = F.expr(
        COERCION_RULES[spec.columns[version_index].data_type](f"cells[{version_index}]")
    ).alias("_version")
    valid_df = text_rows.checked.filter(is_valid).select(
        spec.key, version, *text_rows.position, "cells"
    )
    latest_df = get_latest_per_key(valid_df, [spec.key], "_version", text_rows.position)
    result = target.merge_newer(materialize(coerce_table(latest_df, spec)), version_col)
    if result.failures is not None:
        raise RuntimeError(
            f"A batch for {spec.name} was rolled back: {result.failures.first().write_error}"
        )
    counts = (
        text_rows.checked.filter("rejected IS NOT NULL").count(),
        result.rows_inserted,
        result.rows_updated,
    )
    logger.info("%s: %d rows read, %d inserted, %d updated.", spec.name, *counts)
    return result


def to_text_rows(scan: CsvScan, spec: TableSpec) -> TextRows:
    """Conform CSV records to `spec`, positioned in file-name order. Headers may differ between files."""
    return TextRows(scan.conformed(spec), spec, FILE_POSITION)


def load_csv(
    paths: str | Sequence[str],
    target: LoadTarget,
    quarantine: Journal,
    log: Journal,
    skip_markers: bool = True,
) -> DataFrame:
    """Load the files that `list_files` finds, and log one summary row per file.

    A file without records gets an `error` in the log and does not stop the others.
    """
    with scratch_scope(log.spark):
        scan = scan_csv(log.spark, paths, skip_markers)
        if not isinstance(paths, str):
            _require_distinct_names(scan.files)
        return log.append(
            build_file_log(
                load_rows(to_text_rows(scan, target.spec), target, quarantine),
                scan.files,
            )
        )


def build_file_log(result: LoadResult, files: DataFrame) -> DataFrame:
    """Return the `summarize_load` counts for each file, with an `error` for files without records."""
    error = F.expr("IF(rows_read = 0, 'The file has no records.', NULL)")
    return summarize_load(result, ["file_name"], files).withColumn("error", error)


def load_files_strictly(
    text_rows: TextRows, target: LoadTarget, quarantine: Journal
) -> DataFrame:
    """Load each `file_name` on an all-or-nothing basis, and return one summary row per file.

    The whole file is refused if any of its converted rows has an over-length string or a key that is empty,
    already in the target, or shared with a converted row of any file. Rejected rows do not block a file.
    """
    key = text_rows.spec.key
    position = list(text_rows.position)
    converted_df = text_rows.checked.filter("NOT rejected")
    flagged_df = flag_key_conflicts(converted_df, key, position, target.keys())
    violations_df = flagged_df.filter(
        F.expr("size(errors) > 0 OR key_repeated OR key_exists") | ~all_non_empty(key)
    )
    invalid_df = violations_df.unionByName(
        text_rows.checked.filter("rejected IS NOT FALSE"), allowMissingColumns=True
    )
    quarantined = quarantine.append(text_rows.entries(invalid_df))

    violation_counts = (
        quarantined.filter(F.col("outcome") == REFUSED).groupBy("file_name").count()
    )
    summary = materialize(
        text_rows.checked.groupBy("file_name")
        .agg(
            F.count("rejected").alias("rows_read"),
            F.count_if("rejected").alias("rows_rejected"),
        )
        .join(violation_counts, "file_name", "left")
        .selectExpr(
            "* EXCEPT (count)",
            "coalesce(count, 0) AS rows_violating",
            "IF(count IS NULL, rows_read - rows_rejected, 0) AS rows_loaded",
            f"IF(count IS NULL, '{LOADED}', '{REFUSED}') AS outcome",
        )
    )
    valid_files = summary.filter(F.col("outcome") == LOADED).select("file_name")
    rows = lookup_join(
        converted_df, valid_files, ["file_name"], F.struct(*position), "left_semi"
    )
    target.append(text_rows.typed(rows.select(*position, "cells")))
    return summary


def _require_distinct_names(files: DataFrame) -> None:
    """Raise on duplicate file names. Records are identified by file name, which is unique only within a folder."""
    duplicate = files.groupBy("file_name").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"Several files are named {duplicate.file_name!r}; load them one at a time."
        )

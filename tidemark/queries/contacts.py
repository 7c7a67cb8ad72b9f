"""Validate and load contact exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier
from tidemark.operators.constraints import check_constraints
from tidemark.plans.csv_load import (
    load_files_strictly,
    load_rows,
    summarize_load,
    quarantine_rejects,
    refresh_rows,
)
from tidemark.queries.dataset import CONTACT_TABLE, Dataset
from tidemark.reports import contacts, exports

# Contact columns shown in results, including at least one of each data type.
SHOWN_COLUMNS = (
    "id",
    "is_deleted",
    "last_name",
    "mailing_postal_code",
    "mailing_latitude",
    "birthdate",
    "description",
    "active_tracker_count",
    "system_modstamp",
)


def select_display_columns(table: DataFrame, *also: str) -> DataFrame:
    """Select `SHOWN_COLUMNS`, the non-null count across all contact columns, and the extra columns in `also`."""
    null_checks = ", ".join(
        f"{quote_identifier(name)} IS NULL" for name in table.drop(*also).columns
    )
    return table.select(
        *SHOWN_COLUMNS,
        F.expr(f"size(array_remove(array({null_checks}), true)) AS filled_cells"),
        *also,
    )


def load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's valid contacts, quarantine the rest, and return row counts per file."""
    data = Dataset(spark, data_dir)
    export = data.contact_export()
    result = load_rows(
        export,
        data.replica.append_table(export.spec),
        data.replica.journal("contact_quarantine"),
    )
    return summarize_load(result, ["file_name"])


def refresh_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the contact table, keeping the newer row, and return the table with each row's action."""
    data = Dataset(spark, data_dir)
    export = data.contact_export()
    table = data.replica.snapshot_table(export.spec)
    quarantine = data.replica.journal("contact_quarantine")
    return select_display_columns(
        refresh_rows(export, table, "system_modstamp", quarantine).rows, "action"
    )


def load_contacts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export file on an all-or-nothing basis and return row counts per file."""
    data = Dataset(spark, data_dir)
    export = data.contact_export()
    table = data.replica.append_table(export.spec)
    return load_files_strictly(
        export, table, data.replica.journal("contact_quarantine")
    )


def load_contacts_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail type conversion and return one row per invalid cell."""
    data = Dataset(spark, data_dir)
    quarantined = quarantine_rejects(
        data.contact_export(), data.replica.journal("contact_rejects")
    )
    invalid_cells = quarantined.select("row_no", "id", F.inline("errors"))
    return invalid_cells.select("row_no", "column_name", "id", "cell_value", "message")


def check_contact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the export for empty, duplicate or existing keys and for strings that exceed their maximum length."""
    data = Dataset(spark, data_dir)
    export = data.contact_export()
    return check_constraints(
        export.rows, export.spec, ["row_no"], data.table(CONTACT_TABLE)
    )


def coerce_contact_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and converted value of each boolean, numeric and datetime cell in the export."""
    export = Dataset(spark, data_dir).contact_export()
    return exports.convert_cells(export.rows, export.spec, ["row_no"])


def profile_contact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: empty, invalid and distinct value counts, and maximum length."""
    export = Dataset(spark, data_dir).contact_export()
    return exports.profile_columns(export.rows, export.spec)


def diff_contact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell-level changes the export would make to existing contacts."""
    data = Dataset(spark, data_dir)
    export = data.contact_export()
    return exports.diff_cells(
        export.rows, data.table(CONTACT_TABLE), export.spec, ["row_no"]
    )


def conform_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contact file's header with the contact table schema."""
    data = Dataset(spark, data_dir)
    files = data.table("csv_files").filter(F.col("target_table") == CONTACT_TABLE)
    return exports.compare_headers(files, data.specs[CONTACT_TABLE])


def resolve_merged_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged contact to its surviving record and count active links that still reference the old one."""
    data = Dataset(spark, data_dir)
    return contacts.find_merge_survivors(
        data.table(CONTACT_TABLE), data.table("link_replica")
    )


def contact_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign load waves in dependency order, so each contact loads after its manager and its merge target."""
    return contacts.assign_load_waves(Dataset(spark, data_dir).table(CONTACT_TABLE))

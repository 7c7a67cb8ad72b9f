"""Command-line interface. Each command runs one Spark job and exits with a non-zero status on failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.crm import FILES, LINKS
from tidemark.operators.ordering import preview_first_n
from tidemark.plans.csv_load import load_csv
from tidemark.plans.csv_split import CHUNK_RECORDS, normalize_csv, split_csv
from tidemark.plans.retry_queue import DEAD
from tidemark.plans.scheduled import SYNC_NAMES, Deployment, Settings
from tidemark.plans.setup import create_tables, prepare_database
from tidemark.queries import audits, contacts, feeds, syncs, tables
from tidemark.session import build_session, create_local_df
from tidemark.sources.state import STATE_TABLE
from tidemark.sources.tables import Journal
from tidemark.specs import parse_table_specs
from tidemark.streaming.runner import StreamRunner, read_feed_stream
from tidemark.streaming.syncs import stream_load_csv, stream_sync

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tidemark: {error}") from error


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Incrementally replicate changes since the stored cursors. Schedule this hourly."""
    for name, result in (
        _load_deployment(spark, arguments).run(arguments.only or SYNC_NAMES).items()
    ):
        print(
            f"{name}: {result.summary.records_seen} records seen, cursor at {result.cursor.stamp}"
        )
        preview_first_n(
            result.ledger, LINKS.order, ["id", "status", "batch_stamp", "error"]
        ).show(truncate=False)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream change files from a landing directory into the replica."""
    deployment = _load_deployment(spark, arguments)
    sync = deployment.sync(arguments.sync)
    runner = StreamRunner(
        deployment.replica.path(f"{arguments.sync}_checkpoint"), arguments.every
    )
    stream_sync(
        read_feed_stream(spark, sync.feed, arguments.folder), sync, runner
    ).awaitTermination()


def _cursors(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the cursors, optionally seeding or resetting them first."""
    state = _load_deployment(spark, arguments).state
    if arguments.seed:
        state.seed([FILES.state_name, LINKS.state_name])
    if arguments.reset:
        state.reset(
            {
                name: datetime.fromisoformat(timestamp)
                for name, timestamp in arguments.reset
            }
        )
    create_local_df(spark, state.rows(), STATE_TABLE.schema).show(truncate=False)


def _queue(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count a sync's retry queue entries by outcome and show the most recent dead letters."""
    queue_df = _load_deployment(spark, arguments).sync(arguments.sync).queue.read()
    queue_df.groupBy("outcome").count().show()
    dead_letter_df = queue_df.filter(queue_df.outcome == DEAD).orderBy(
        queue_df.last_run.desc(), "id"
    )
    dead_letter_df.select("id", "first_run", "last_run", "attempts", "last_error").show(
        truncate=False
    )


def _retry(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Retry a sync's queued changes without reading the feed. That sync must not run concurrently."""
    deployment = _load_deployment(spark, arguments)
    dead_letter_filter = F.expr(arguments.dead) if arguments.dead else None
    summary = (
        deployment.sync(arguments.sync)
        .retry(deployment.state, dead_letter_filter)
        .summary
    )
    print(
        f"{summary.records_written} of {summary.records_seen} queued changes recovered"
    )


def _compact_ledger(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact all file sync ledgers into the table of latest copies. Syncs must not run concurrently."""
    copies = _load_deployment(spark, arguments).sync("files").copies
    copies.fold()
    print(f"{copies.objects().count()} objects are on record")


def _repair_objects(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Verify stored files against their versions' size and checksum, and replace corrupt ones."""
    inventory_df = (
        spark.read.parquet(arguments.inventory) if arguments.inventory else None
    )
    _load_deployment(spark, arguments).repair(inventory_df).groupBy(
        "outcome"
    ).count().show()


def _stream_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load each CSV file that arrives in a landing directory exactly once."""
    deployment = _load_deployment(spark, arguments)
    replica = deployment.replica
    if deployment.settings.database:
        raise ValueError(
            "A stream of CSV files loads Parquet tables only; use load-csv for a database."
        )
    spec = parse_table_specs(spark.read.parquet(arguments.specs))[arguments.table]
    journals = (
        replica.journal(f"{spec.name}_{suffix}")
        for suffix in ("quarantine", "load_log")
    )
    runner = StreamRunner(replica.path(f"{spec.name}_checkpoint"), arguments.every)
    table = replica.append_table(spec)
    stream_load_csv(
        arguments.folder, table, *journals, runner, not arguments.all_files
    ).awaitTermination()


def _load_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append CSV files to a typed replica table and quarantine invalid rows."""
    deployment = _load_deployment(spark, arguments)
    spec = parse_table_specs(spark.read.parquet(arguments.specs))[arguments.table]
    journals = (
        deployment.replica.journal(f"{spec.name}_{suffix}")
        for suffix in ("quarantine", "load_log")
    )
    load_log_df = load_csv(
        arguments.paths,
        deployment.load_target(spec),
        *journals,
        not arguments.all_files,
    )
    load_log_df.orderBy("file_name").show(truncate=False)
    if load_log_df.filter("error IS NULL").isEmpty():
        raise SystemExit("No file has any records.")


def _split_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Split CSV files into numbered chunks next to the source files, repeating the header in each chunk."""
    quarantine = Journal(spark, arguments.quarantine) if arguments.quarantine else None
    manifest_df = split_csv(
        spark,
        arguments.paths,
        arguments.max_records,
        quarantine,
        not arguments.all_files,
    )
    manifest_df.orderBy("file_name", "chunk_no").select(
        "chunk_path", "record_count"
    ).show(truncate=False)
    print(f"{manifest_df.count()} chunks written")


def _normalize_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite hand-edited CSV files as well-formed UTF-8 and show record counts by status."""
    quarantine = Journal(spark, arguments.quarantine)
    records_df = normalize_csv(
        arguments.path,
        arguments.output,
        quarantine,
        skip_markers=not arguments.all_files,
    )
    records_df.groupBy("status").count().show()


def _set_up_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create any missing tables, columns and cursor in the deployment's database."""
    database = Settings.from_file(arguments.settings).database
    if database is None:
        raise ValueError("Missing settings: database.")
    prepare_database(
        database, parse_table_specs(spark.read.parquet(arguments.specs)).values()
    )


def _create_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the declared tables in the Spark catalog if they do not exist."""
    specs = parse_table_specs(spark.read.parquet(arguments.specs))
    create_tables(spark, arguments.database, arguments.location, specs.values())


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report or a job dry run on a directory of tables without modifying them."""
    result_df = _discover_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _load_deployment(spark: SparkSession, arguments: argparse.Namespace) -> Deployment:
    return Deployment(spark, Settings.from_file(arguments.settings))


def _discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (syncs, tables, feeds, contacts, audits)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    settings_options = argparse.ArgumentParser(add_help=False)
    settings_options.add_argument(
        "--settings", required=True, help="TOML file that describes the deployment"
    )
    specs_options = argparse.ArgumentParser(add_help=False)
    specs_options.add_argument(
        "--specs", required=True, help="Parquet table with one row per declared column"
    )
    listing_options = argparse.ArgumentParser(add_help=False)
    listing_options.add_argument(
        "--all-files",
        action="store_true",
        help="read names like _SUCCESS and .x.crc too",
    )
    trigger_options = argparse.ArgumentParser(add_help=False)
    trigger_options.add_argument(
        "--every",
        help="an interval such as '1 hour'; without it, stop once the folder is drained",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    sync_parser = add_command("sync", _sync, settings_options)
    sync_parser.add_argument(
        "--only", choices=SYNC_NAMES, action="append", help="run this sync alone"
    )

    stream_parser = add_command("stream", _stream, settings_options, trigger_options)
    stream_parser.add_argument("sync", choices=SYNC_NAMES)
    stream_parser.add_argument("folder", help="where Parquet files of changes arrive")

    cursors_parser = add_command("cursors", _cursors, settings_options)
    cursors_parser.add_argument(
        "--seed",
        action="store_true",
        help="add an empty cursor for each feed without one",
    )
    cursors_parser.add_argument(
        "--reset",
        nargs=2,
        action="append",
        metavar=("NAME", "TIME"),
        help="set a cursor",
    )

    add_command("queue", _queue, settings_options).add_argument(
        "sync", choices=SYNC_NAMES
    )
    add_command("compact-ledger", _compact_ledger, settings_options)

    retry_parser = add_command("retry", _retry, settings_options)
    retry_parser.add_argument("sync", choices=SYNC_NAMES)
    retry_parser.add_argument(
        "--dead",
        nargs="?",
        const="true",
        metavar="WHERE",
        help="also all dead letters, or those WHERE",
    )

    repair_parser = add_command("repair-objects", _repair_objects, settings_options)
    repair_parser.add_argument(
        "--inventory",
        help="Parquet table with an object_key column; without it, list the store",
    )

    stream_csv_parser = add_command(
        "stream-csv",
        _stream_csv,
        settings_options,
        specs_options,
        listing_options,
        trigger_options,
    )
    stream_csv_parser.add_argument("table", help="a table that --specs declares")
    stream_csv_parser.add_argument("folder", help="where CSV files arrive")

    load_parser = add_command(
        "load-csv", _load_csv, settings_options, specs_options, listing_options
    )
    load_parser.add_argument("table", help="a table that --specs declares")
    load_parser.add_argument("paths", nargs="+", help="files, or folders of files")

    split_parser = add_command("split-csv", _split_csv, listing_options)
    split_parser.add_argument("paths", nargs="+", help="files, or folders of files")
    split_parser.add_argument("--max-records", type=int, default=CHUNK_RECORDS)
    split_parser.add_argument(
        "--quarantine",
        help="a folder for records whose quotes never close, which else stop the job",
    )

    normalize_parser = add_command("normalize-csv", _normalize_csv, listing_options)
    normalize_parser.add_argument("path", help="a file, or a folder of files")
    normalize_parser.add_argument("output", help="the folder of the rewritten files")
    normalize_parser.add_argument(
        "--quarantine",
        required=True,
        help="a folder for records whose quotes never close",
    )

    add_command("set-up-database", _set_up_database, settings_options, specs_options)

    create_parser = add_command("create-tables", _create_tables, specs_options)
    create_parser.add_argument("database")
    create_parser.add_argument("location", help="the folder of the database's tables")

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(_discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser

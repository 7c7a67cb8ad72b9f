"""Copy files from the source system to the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.crm import FILES, URL_COLUMN
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize, materialize_counting
from tidemark.sources.downloads import Downloader
from tidemark.sources.object_store import ObjectStore

# A transfer is identified by its destination object key and its download URL.
TRANSFER_COLUMNS = ["object_key", URL_COLUMN]
_RANKING_COLUMNS = [*TRANSFER_COLUMNS, FILES.stamp, FILES.arrival]
_RESPONSE_COLUMNS = ["http_status", "size_bytes", "md5"]


def copy_latest_files(
    changes: DataFrame,
    history: DataFrame | None,
    downloader: Downloader,
    store: ObjectStore,
) -> DataFrame:
    """Run each distinct transfer in `changes` once, storing the latest successful download for each object key.

    Only the latest transfer per key writes, which avoids write conflicts between tasks, and none writes if
    `history` has a newer one. `history` has one row per previous transfer, with `is_stored` (its file is stored
    under the key) and `is_reusable` flags. A transfer is skipped if it has a reusable result with the same or
    a newer timestamp, unless its file still needs to be stored.
    Returns one row per transfer, like `Downloader.copy_into`.
    """
    transfers = materialize(
        get_latest_per_key(
            changes.select(*_RANKING_COLUMNS),
            TRANSFER_COLUMNS,
            FILES.stamp,
            [FILES.arrival],
        )
    )
    pending = _mark_writers(transfers, history)
    reused = None
    if history is not None:
        previous_copy = F.struct(FILES.stamp, "is_stored", *_RESPONSE_COLUMNS).alias(
            "copied"
        )
        joined = materialize(
            pending.join(
                history.filter("is_reusable").select(*TRANSFER_COLUMNS, previous_copy),
                TRANSFER_COLUMNS,
                "left",
            )
        )
        is_up_to_date = F.expr(
            f"(copied.{FILES.stamp} >= {FILES.stamp} AND (copied.is_stored OR NOT writes)) IS TRUE"
        )
        pending = joined.filter(~is_up_to_date).drop("copied")
        reused = joined.filter(is_up_to_date).select(*TRANSFER_COLUMNS, "copied.*")

    attempts = downloader.copy_into(store, pending, URL_COLUMN)
    results, unwritten_count = materialize_counting(
        attempts, F.expr("download_error IS NULL AND NOT writes")
    )
    if unwritten_count:
        results = _replace_failed_writers(results, history, downloader, store)
    if reused is not None:
        results = results.unionByName(reused, allowMissingColumns=True)
    return results.select(
        *TRANSFER_COLUMNS, *_RESPONSE_COLUMNS, "download_error", "store_error"
    )


def _mark_writers(transfers: DataFrame, history: DataFrame | None) -> DataFrame:
    """Add a `writes` flag that is true for the latest transfer of each object key."""
    candidates = transfers.select(*_RANKING_COLUMNS)
    candidates = (
        candidates
        if history is None
        else candidates.union(history.select(*_RANKING_COLUMNS))
    )
    latest = get_latest_per_key(
        candidates, ["object_key"], FILES.stamp, [FILES.arrival]
    )
    return transfers.join(
        latest.selectExpr(*TRANSFER_COLUMNS, "true AS writes"), TRANSFER_COLUMNS, "left"
    ).fillna({"writes": False})


def _replace_failed_writers(
    results: DataFrame,
    history: DataFrame | None,
    downloader: Downloader,
    store: ObjectStore,
) -> DataFrame:
    """Fall back to the latest successful download for each key whose writer failed to download.

    The fallback is downloaded again and stored. If a key's object still cannot be written, the error is
    propagated to every transfer for that key.
    """
    downloaded = results.filter("download_error IS NULL")
    conflicting_keys = materialize(
        downloaded.filter("NOT writes").select("object_key").distinct()
    )
    candidates = downloaded.selectExpr(*_RANKING_COLUMNS, "writes AS wrote").join(
        conflicting_keys, "object_key", "left_semi"
    )
    flagged = _mark_writers(
        candidates,
        (
            None
            if history is None
            else history.join(conflicting_keys, "object_key", "left_semi")
        ),
    )
    fallbacks, fallback_count = materialize_counting(
        flagged.filter("writes AND NOT wrote").drop("wrote"), F.lit(True)
    )
    write_attempts = downloaded.filter("writes")
    if fallback_count:
        write_attempts = write_attempts.unionByName(
            materialize(downloader.copy_into(store, fallbacks, URL_COLUMN))
        )
    write_errors = write_attempts.selectExpr(
        "object_key", "coalesce(download_error, store_error) AS fault"
    ).dropna()
    with_errors = lookup_join(
        results, materialize(write_errors), ["object_key"], URL_COLUMN
    )
    return with_errors.withColumn("store_error", F.coalesce("store_error", "fault"))

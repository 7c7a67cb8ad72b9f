"""Build and parse object keys, object URLs and CSV chunk file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import blank_as_null

MAX_KEY_BYTES = 255


def object_key(
    record_id: Column | str, title: Column | str, extension: Column | str
) -> Column:
    """Build the key `<id>_<title>.<extension>`, sanitizing the title to letters, numbers and '._-'.

    A missing title defaults to the ID and a missing extension to 'bin'. Spaces become '_'.
    The ID and extension are not sanitized, so validate the result with `is_valid_object_key`.
    """
    stem = F.trim(
        F.regexp_replace(
            F.coalesce(blank_as_null(title), record_id), r"[^\p{L}\p{N} ._-]", ""
        )
    )
    file_name = F.concat(
        stem, F.lit("."), F.coalesce(blank_as_null(extension), F.lit("bin"))
    )
    return F.concat(record_id, F.lit("_"), F.replace(file_name, F.lit(" "), F.lit("_")))


def is_valid_object_key(key: Column | str) -> Column:
    """Check whether a key is valid for a flat object store. '/' is rejected to prevent path traversal."""
    return (F.instr(key, "/") == 0) & F.octet_length(key).between(1, MAX_KEY_BYTES)


def record_id_from_key(key: Column | str) -> Column:
    """Extract the record ID prefix from a key, or null if the key has no '_'."""
    return F.when(F.instr(key, "_") > 0, F.substring_index(key, "_", 1))


def object_url(base_url: str, key: Column | str) -> Column:
    """Append the key to the store's base URL, without URL encoding."""
    return F.concat(F.lit(base_url), key)


def object_key_from_url(base_url: str, url: Column) -> Column:
    """Extract the key from a URL built by `object_url`, or null if it does not start with `base_url`."""
    return F.when(url.startswith(base_url), F.substr(url, F.lit(len(base_url) + 1)))


def file_stem(file_name: Column | str) -> Column:
    """Strip the last extension from a file name, if it has one."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def chunk_file_name(
    stem: Column, chunk_no: Column | str, stem_occurrence: Column | int = 1
) -> Column:
    """Build the path `<stem>_chunks/<stem>_chunk_001.csv`, zero-padding the number to at least three digits.

    To avoid collisions, the second file with the same stem uses the directory `<stem>_chunks_2`, and so on.
    """
    suffix = F.when(
        F.lit(stem_occurrence) > 1, F.format_string("_%d", F.lit(stem_occurrence))
    ).otherwise("")
    return F.format_string(
        "%s_chunks%s/%s_chunk_%03d.csv", stem, suffix, stem, chunk_no
    )

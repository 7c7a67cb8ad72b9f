"""Tests for writing and reading objects in a directory shared by concurrent tasks."""

from __future__ import annotations

import errno
import os

import pytest
from pyspark.sql import functions as F

from tidemark.session import get_parallelism
from tidemark.sources.object_store import ObjectStore


def read_folder_contents(folder) -> dict[str, bytes | None]:
    return {
        path.name: path.read_bytes() if path.is_file() else None
        for path in folder.iterdir()
    }


def test_measure_objects_uses_full_parallelism_after_aggregation(spark, tmp_path):
    keys = spark.range(200).selectExpr("string(id) AS object_key").distinct()
    measured = ObjectStore(str(tmp_path), "at/").measure_objects(keys)
    assert len(
        set(measured.select(F.spark_partition_id()).collect())
    ) == get_parallelism(spark)

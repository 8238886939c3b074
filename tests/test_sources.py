"""Readers and sinks: declared schemas, CSV modes, lossless round trips, overwrite guard, partitions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import bag
from widewright.sources import (
    OverwriteOfInputError,
    write_parquet,
)
from widewright.sources.object_store import object_store_settings


def test_object_store_settings_hold_no_secret():
    conf = object_store_settings(endpoint="http://store.example:9000", path_style=True)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert not any("secret" in k.lower() or "access.key" in k.lower() for k in conf)


def test_overwrite_guard_knows_a_folder_by_any_name(spark, scratch):
    from widewright.sources import write_parquet

    spark.range(3).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    for name in (f"file:{scratch}/t", f"file://{scratch}//t", f"{scratch}/x/../t", scratch):
        with pytest.raises(OverwriteOfInputError):
            write_parquet(df, name, "overwrite")
    write_parquet(df, f"{scratch}/t2", "overwrite")


def test_partitioned_write_does_not_sort_rows_for_a_few_folders(spark, scratch):
    rows = spark.range(100).selectExpr("id % 3 AS k", "id")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_parquet(rows, f"{scratch}/out", partition_by=["k"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.apply(runs.size() - 1).physicalPlanDescription()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    assert bag(spark.read.parquet(f"{scratch}/out").select("k", "id").collect()) == bag(rows.collect())

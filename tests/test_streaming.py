"""Streams in several batches, with a restart, end equal to the batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import bag
from widewright.operators.aggregates import count_above
from widewright.plans import  shop


def split_table(src: str, name: str, dest: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in stored order; return their paths (not yet visible to the stream)."""
    t = pq.read_table(f"{src}/{name}.parquet")
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def part_files(src: str, name: str, dest: str) -> str:
    """A copy of a table as a folder of three part files; returns the tables' folder."""
    os.makedirs(os.path.join(dest, f"{name}.parquet"))
    split_table(src, name, os.path.join(dest, f"{name}.parquet"), 3)
    return dest


def test_idempotent_receipts_load(spark, odd, scratch):
    table = os.path.join(scratch, "receipts")
    receipts = shop._receipts(spark, odd)
    half = receipts.where("date < '2021-06-01'")
    shop.load_receipts(half, table)
    shop.load_receipts(receipts, table)
    shop.load_receipts(receipts, table)
    got = spark.read.parquet(table)
    assert bag(got.collect()) == bag(receipts.distinct().collect())

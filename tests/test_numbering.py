"""Row numbers and running sums against plain Python, over several files and blocks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from widewright.operators.numbering import number_rows, number_rows_within, running_sum


@pytest.fixture(autouse=True)
def many_files(spark):
    """Keep the sorted ranges of small tables in files of their own."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [(i, rng.choice(["a", "b", "b", "b", None]), rng.choice([None, -5, 7, 11])) for i in range(3000)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id long, kind string, amount int").repartition(7)


def test_numbers_have_no_gaps_over_many_files(table, rows):
    numbered = number_rows(table, [F.desc("id")], "n")
    assert len(numbered.inputFiles()) > 1
    assert sorted((r.n, r.id) for r in numbered.collect()) == [(i + 1, 2999 - i) for i in range(3000)]


def test_numbers_within_keys(table, rows):
    got = number_rows_within(table, ["kind"], ["id"], "n", size="size", first="first").collect()
    first = 1
    for kind in (None, "a", "b"):
        ids = [i for i, k, _ in rows if k == kind]
        mine = sorted((r.n, r.id, r.size, r.first) for r in got if r.kind == kind)
        assert mine == [(n, i, len(ids), first) for n, i in enumerate(ids, 1)]
        first += len(ids)


@pytest.mark.parametrize("block_rows", [1, 100, 10_000])
def test_running_sum_over_blocks(table, rows, block_rows):
    got = running_sum(number_rows(table, ["id"], "n"), "n", "amount", "balance", block_rows)
    balance, want = 0, []
    for i, _, amount in rows:
        balance += amount or 0
        want.append((i + 1, balance))
    assert sorted((r.n, r.balance) for r in got.collect()) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id long, day date, amount int")
    assert running_sum(number_rows(empty, ["id"], "n"), "n", "amount", "balance").collect() == []
    assert number_rows_within(empty, ["day"], ["id"], "n").collect() == []


def test_no_task_takes_the_whole_table(table):
    from tests.conftest import plan_text

    plan = plan_text(running_sum(number_rows(table, ["id"], "n"), "n", "amount", "balance"))
    # What meets in a single partition is counts per file and sums per block.
    single = [node for node in plan.split("\n\n") if "SinglePartition" in node]
    assert single and not any("amount" in node for node in single)


def test_dates_sort_with_missing_ones_last(spark):
    days = [(1, None), (2, dt.date(2021, 1, 2)), (3, dt.date(1900, 1, 1)), (4, None)]
    numbered = number_rows(spark.createDataFrame(days, "id long, day date"), [F.asc_nulls_last("day"), "id"], "n")
    assert {r.id: r.n for r in numbered.collect()} == {3: 1, 2: 2, 1: 3, 4: 4}

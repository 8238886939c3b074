"""Newest version per key and role history, independent of input order."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import bag, plan_text
from widewright.operators.versions import current_roles, newest_per_key, roles_history
from widewright.sources.tables import AGREEMENT_ROLES

D = dt.date.fromisoformat

ROLE_ROWS = [
    (1, "AG1", "P1", "CLIENT", D("2020-01-01"), None, D("2022-01-31")),
    (1, "AG1", "P1", "CLIENT", D("2020-01-01"), D("2022-06-30"), D("2022-02-28")),
    (1, "AG1", "P1", "CLIENT", D("2020-01-01"), D("2022-06-30"), D("2022-03-31")),
    (1, "AG1", "P1", "CLIENT", D("2020-01-01"), None, D("2022-04-30")),
    (1, "AG1", "P1", "CLIENT", D("2020-01-01"), D("2023-01-01"), D("2022-04-30")),
    (1, "AG1", "P1", "CLIENT", D("2020-01-01"), None, D("2022-04-30")),
    (1, "AG1", "P2", "AGENT", None, None, D("2022-01-31")),
    (1, "AG1", "P2", "AGENT", D("2021-01-01"), None, D("2022-01-31")),
    (None, "AG1", "P3", "AGENT", D("2021-01-01"), None, D("2022-01-31")),
]


def test_current_roles_pick_newest_whatever_the_order(spark):
    expected = {
        (1, "AG1", "P1", "CLIENT", D("2020-01-01"), None, D("2022-04-30")),
        (1, "AG1", "P2", "AGENT", D("2021-01-01"), None, D("2022-01-31")),
    }
    for seed in range(3):
        rows = ROLE_ROWS[:]
        random.Random(seed).shuffle(rows)
        got = current_roles(spark.createDataFrame(rows, AGREEMENT_ROLES))
        assert {tuple(r) for r in got.collect()} == expected


def test_history_versions(spark):
    got = roles_history(spark.createDataFrame(ROLE_ROWS, AGREEMENT_ROLES)).where(F.col("c_part_refer") == "P1")
    assert [tuple(r)[4:] for r in got.orderBy("valid_from").collect()] == [
        (D("2020-01-01"), None, D("2022-01-31"), D("2022-02-28")),
        (D("2020-01-01"), D("2022-06-30"), D("2022-02-28"), D("2022-04-30")),
        (D("2020-01-01"), None, D("2022-04-30"), None),
    ]


def test_newest_per_key_is_a_grouped_reduction(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", None, "z"), ("b", 2, None)], "k STRING, r INT, v STRING")
    out = newest_per_key(df, ["k"], [F.col("r")])
    assert bag(out.collect()) == bag([("a", 3, "y"), ("b", 2, None)])
    assert "Window" not in plan_text(out)

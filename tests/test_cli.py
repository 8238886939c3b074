"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from tests.conftest import bag
from widewright import cli
from widewright.plans import shop


def test_run_writes_the_result(spark, odd, scratch):
    out = os.path.join(scratch, "totals")
    assert cli.main(["run", "receipts_total_by_city", odd, out]) == 0
    assert bag(spark.read.parquet(out).collect()) == bag(shop.receipts_total_by_city(spark, odd).collect())


def test_run_refuses_the_input_folder(spark, odd):
    with pytest.raises(Exception):
        cli.main(["run", "receipts_total_by_city", odd, odd, "--mode", "overwrite"])

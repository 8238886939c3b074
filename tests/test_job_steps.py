"""What jobs write besides what they return: reruns, refusals, clean/quarantine splits, checks."""

from __future__ import annotations

import os

import pytest

from tests.conftest import bag
from widewright.plans import master, shop


def test_agreement_quarantine_splits_the_input(spark, odd, scratch):
    out = os.path.join(scratch, "q")
    quarantined = master.agreement_quarantine(spark, odd, out)
    clean = spark.read.parquet(os.path.join(out, "outcome=clean"))
    assert clean.where("size(failed_rules) > 0").count() == 0
    assert quarantined.where("size(failed_rules) = 0").count() == 0
    inputs = master._master(spark, odd)
    together = clean.select(*inputs.columns).unionByName(quarantined.select(*inputs.columns))
    assert bag(together.collect()) == bag(inputs.collect())


def test_order_quarantine_and_clean_table(spark, odd, scratch):
    out = os.path.join(scratch, "orders")
    quarantined = shop.order_date_quarantine(spark, odd, out)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    assert clean.schema["order_date"].dataType.simpleString() == "date"
    assert clean.count() + quarantined.count() == shop._orders(spark, odd).count()


def test_orders_report_writes_csv_and_checks(spark, odd, scratch):
    out = os.path.join(scratch, "report")
    rows = shop.orders_report(spark, odd, 1, out).collect()
    part = [f for f in os.listdir(os.path.join(out, "repeat_customers")) if f.endswith(".csv")]
    assert part and all(open(os.path.join(out, "repeat_customers", f)).readline() == "customer_id,total_orders\n" for f in part)
    checks = {(r.rule, r.column_name): r for r in spark.read.parquet(os.path.join(out, "checks")).collect()}
    assert set(checks) == {("expect_column_values_to_not_be_null", "total_amount"),
                           ("expect_column_values_to_be_between", "order_date")}
    assert all(r.total_orders > 1 for r in rows)


def test_sink_modes_last_error_changes_nothing(spark, odd, scratch):
    out = os.path.join(scratch, "modes")
    got = shop.parquet_sink_modes(spark, odd, out)
    years = {r.date.year for r in got.collect()}
    assert years <= {2020, 2021}

"""Quality rules: one scan, report shape, mostly, empty input, failing rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.conftest import plan_text
from widewright.operators.quality import between, failed_rules, not_null, validate, violations

D = dt.date.fromisoformat


@pytest.fixture
def sales(spark):
    rows = [(1, D("2021-01-01"), 100, "Paris"), (2, D("2021-02-15"), 50, "London"),
            (3, D("2021-03-10"), 200, "New York"), (4, D("2021-04-05"), 30, "Paris")]
    return spark.createDataFrame(rows, "id INT, date DATE, total_amount INT, city STRING")


def report(df, rules):
    return {(r.rule, r.column_name): r for r in validate(df, rules).collect()}


def test_not_null_passes(sales):
    r = report(sales, [not_null("total_amount")])[("not_null", "total_amount")]
    assert (r.element_count, r.missing_count, r.unexpected_count, r.unexpected_percent, r.success) == (4, 0, 0, 0.0, True)


def test_inclusive_date_window_fails_on_two_rows(sales):
    r = report(sales, [between("date", "2021-01-01", "2021-03-09")])[("between", "date")]
    assert (r.unexpected_count, r.unexpected_percent, r.success) == (2, 50.0, False)
    assert sorted(x.id for x in violations(sales, between("date", "2021-01-01", "2021-03-09")).collect()) == [3, 4]
    assert report(sales, [between("date", "2021-01-01", "2021-12-31")])[("between", "date")].success


def test_mostly_and_missing(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (500,)], "v INT")
    rules = [between("v", 1, 100, mostly=0.5, label="range"), not_null("v", mostly=0.75, label="nn")]
    r = report(df, rules)
    assert (r[("range", "v")].missing_count, r[("range", "v")].unexpected_count) == (1, 1)
    assert r[("range", "v")].success
    assert r[("nn", "v")].unexpected_count == 1 and r[("nn", "v")].success


def test_empty_input_succeeds_with_null_percent(spark):
    df = spark.createDataFrame([], "v INT")
    r = report(df, [not_null("v"), between("v", 0, 1)])
    assert r[("not_null", "v")].element_count == 0
    assert r[("not_null", "v")].unexpected_percent is None and r[("not_null", "v")].success
    assert r[("between", "v")].unexpected_percent is None and r[("between", "v")].success


def test_timestamp_column_compares_by_day(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 9, 18, 0),)], "t TIMESTAMP_NTZ")
    assert report(df, [between("t", "2021-01-01", "2021-03-09")])[("between", "t")].success


def test_all_rules_in_one_aggregate(sales):
    plan = validate(sales, [not_null("city"), not_null("id"), between("date", "2021-01-01", "2021-12-31")])
    scans = [line for line in plan_text(plan).splitlines() if re.match(r"^\(\d+\) Scan", line)]
    assert len(scans) == 1


def test_text_null_word_is_not_null(spark):
    # made-up dirty rows where NULL arrived as the word null
    df = spark.createDataFrame([(105, "null"), (106, "null")], "order_id INT, customer_id STRING")
    assert report(df, [not_null("customer_id")])[("not_null", "customer_id")].success


def test_failed_rules_sorted(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(None, None), (1, "x")], "a INT, b STRING")
    out = df.select(failed_rules(df, [("z_b", F.col("b").isNull()), ("a_a", F.col("a").isNull())]).alias("f"))
    assert [r.f for r in out.collect()] == [["a_a", "z_b"], []]


def test_rule_failures_match_each_rules_violations(spark, odd):
    from collections import Counter

    from widewright.plans import master

    df = master._master(spark, odd)
    failures = master.agreement_rule_failures(spark, odd)
    counts = Counter((r.rule, r.column_name) for r in failures.select("rule", "column_name").collect())
    report = {(r.rule, r.column_name): r.unexpected_count for r in master.agreement_quality_report(spark, odd).collect()}
    assert {k: counts.get(k, 0) for k in report} == report
    for rule in master.AGREEMENT_SUITE:
        got = failures.where((failures.rule == rule.rule_name) & (failures.column_name == rule.column)).drop("rule", "column_name")
        assert got.exceptAll(violations(df, rule)).count() == 0

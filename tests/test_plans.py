"""Physical plans: filters reach the scan, columns are pruned, reductions stay hash-based."""

from __future__ import annotations

import re

from tests.conftest import plan_text
from widewright.plans import amounts, master, shop


def node_names(text: str) -> list[str]:
    return [m.group(1).strip() for m in re.finditer(r"^\(\d+\) ([A-Za-z ]+)", text, re.M)]


def test_threshold_filter_is_pushed(spark, sf01):
    text = plan_text(shop.receipts_above_amount(spark, sf01))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,50)]" in text


def test_year_filter_pushes_both_bounds(spark, sf01):
    text = plan_text(master.agreements_approved_in_year(spark, sf01))
    assert "GreaterThanOrEqual(d_crdt_committee_aprv,2021-01-01)" in text
    assert "LessThan(d_crdt_committee_aprv,2022-01-01)" in text


def test_two_column_projection_reads_two_columns(spark, sf01):
    text = plan_text(shop.order_customer_names(spark, sf01))
    assert "ReadSchema: struct<customer_id:bigint>" in text


def test_rule_suite_scans_once(spark, sf01):
    names = node_names(plan_text(master.agreement_not_null_check(spark, sf01)))
    assert names.count("Scan parquet") == 1


def test_top_k_is_distributed(spark, sf01):
    assert "TakeOrderedAndProject" in node_names(plan_text(master.first_agreements(spark, sf01)))
    assert "TakeOrderedAndProject" in node_names(plan_text(amounts.top_agreements_by_amount(spark, sf01)))


def test_city_normalization_runs_after_pre_aggregation(spark, sf01):
    text = plan_text(shop.city_monthly_rank(spark, sf01))
    assert "ArrowEvalPython" in text
    tree = text.split("\n\n")[0]
    python_at = tree.index("ArrowEvalPython")
    assert "HashAggregate" in tree[python_at:]

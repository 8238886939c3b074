"""Approximate results checked against exact ones, and the sampling and outlier jobs."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from widewright.plans import amounts, master


def table(path, name):
    return pd.read_parquet(f"{path}/{name}.parquet")


@pytest.fixture(params=["sf01", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_within_one_percent_of_rank(spark, tables_dir):
    a = table(tables_dir, "agreement_amounts")
    a = a[a.m_orig.notna()].assign(code=a.c_m.str.strip().str.upper())
    got = {r.code: r for r in amounts.amount_quantiles_by_code(spark, tables_dir).collect()}
    for code, grp in a.groupby("code", dropna=False):
        key = None if (isinstance(code, float) and math.isnan(code)) else code
        values = np.sort(grp.m_orig.to_numpy())
        n = len(values)
        row = got[key]
        assert row.n_amounts == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_frequent_refs(spark, tables_dir):
    a = table(tables_dir, "agreement_amounts")
    counts = Counter(a.c_mast_agrem_refer.where(a.c_mast_agrem_refer.notna(), None))
    n = len(a)
    got = {r.c_mast_agrem_refer: r.n_rows_approx for r in amounts.frequent_agreement_refs(spark, tables_dir).collect()}
    for ref, c in counts.items():
        if c >= 0.01 * n:
            assert ref in got
        if c < 0.009 * n:
            assert ref not in got
    for ref, c in got.items():
        assert abs(c - counts[ref]) <= 0.001 * n


def test_stratified_sample(spark, sf01):
    a = master.stratified_agreement_sample(spark, sf01, 0.01, 11).collect()
    b = master.stratified_agreement_sample(spark, sf01, 0.01, 11).collect()
    assert a == b
    m = table(sf01, "master_agreements")
    strata = m.c_act_type.str.strip().str.upper().fillna("<null>").value_counts()
    got = Counter((r.c_act_type.strip().upper() if r.c_act_type is not None else "<null>") for r in a)
    f = 0.01
    for s, n in strata.items():
        assert abs(got.get(s, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert set(map(tuple, a)) <= set(map(tuple, m.astype(object).where(m.notna(), None).itertuples(index=False)))


def test_outlier_scores(spark, odd):
    got = amounts.amount_outlier_scores(spark, odd).toPandas()
    a = table(odd, "agreement_amounts")
    assert len(got) == len(a)
    scored = got[got.score.notna() & np.isfinite(got.score)]
    assert (scored.score >= 0).all()
    for (code, act), grp in scored.groupby(["code", "act_type"], dropna=False):
        y = np.sign(grp.m_orig) * np.log1p(np.abs(grp.m_orig))
        if len(grp) > 20:
            assert (grp.score[(y - np.median(y)).abs() < 1e-9] < 0.5).all()
    flagged = got[got.score.notna()]
    assert (flagged.is_outlier == (flagged.score > 3.5)).all()
    assert (got.score[got.m_orig.isna()].isna()).all()


def test_sample_does_not_depend_on_the_split_into_tasks(spark):
    from widewright.operators.reshape import bernoulli_sample

    rows = spark.range(4000).selectExpr("id % 1000 AS a", "'x' AS b")
    few, many = (sorted(map(tuple, bernoulli_sample(rows.repartition(n), 0.1, 5).collect())) for n in (2, 16))
    assert few == many and 300 < len(few) < 500
    assert len(set(few)) < len(few) < 4 * len(set(few))

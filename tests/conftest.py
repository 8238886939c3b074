"""Shared fixtures: one local Spark session, the input-table folders, DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from widewright.sources.tables import SCHEMAS

TABLES = [
    "master_agreements", "activity_types", "agreement_roles", "agreement_amounts", "third_parties",
    "receipts", "shop_customers", "shop_orders", "risk_reason_lines", "new_agreement_roles", "new_agreement_amounts",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("widewright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="widewright-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="widewright-test-")


@pytest.fixture
def agreement_tables(spark):
    """Small agreement extracts: a fan-out, an unmatched label, a NULL key, a cross-application amount."""
    master = [
        ("LOAN", dt.date.fromisoformat("2015-06-01"), 10, "First", "OPEN", "AG1", 1, 12),
        ("LEASE", dt.date.fromisoformat("2016-07-02"), 20, "Second", "DONE", "AG2", 1, 24),
        ("LOAN", None, 30, "Third", "OPEN", None, 1, 36),
    ]
    act = [("LOAN", "Crédit", 1), ("LEASE", "Leasing", 2)]
    roles = [
        (1, "AG1", "P1", "CLIENT", dt.date.fromisoformat("2015-06-01"), None, dt.date.fromisoformat("2020-01-31")),
        (1, "AG1", "P2", "AGENT", dt.date.fromisoformat("2015-07-01"), dt.date.fromisoformat("2018-01-01"), dt.date.fromisoformat("2020-01-31")),
        (1, None, "P1", "CLIENT", dt.date.fromisoformat("2017-01-01"), None, dt.date.fromisoformat("2020-01-31")),
    ]
    amounts = [("CAP", 1000, 500, "AG1", 1), ("FEE", None, None, "AG1", 1), ("CAP", 3000000000, 70, "AG2", 2)]
    parties = [("P1", "Party one", 1), ("P2", "Party two", 2)]
    data = {
        "master_agreements": master, "activity_types": act, "agreement_roles": roles,
        "agreement_amounts": amounts, "third_parties": parties,
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return norm(list(v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    """``df`` and the DuckDB result of ``sql`` have the same column names and the same bag of rows."""
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = bag(df.collect())
    want = bag(expected)
    assert got == want, f"only in result: {list((got - want).items())[:3]}; only in SQL: {list((want - got).items())[:3]}"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def moved_rows(spark) -> int:
    """Rows that all stages of the session so far have shuffled."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark.sparkContext._jvm
    sc.listenerBus().waitUntilEmpty()
    none = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = sc.statusStore().stageList(None, False, False, none, jvm.java.util.ArrayList())
    return sum(stages.apply(i).shuffleWriteRecords() for i in range(stages.size()))

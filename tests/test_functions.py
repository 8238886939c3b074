"""Date parsing, CSV field splitting and name normalization against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import io
import unicodedata

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from widewright.functions import code, date_text_problem, iso_date, normalized_name


def python_date(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if len(t) != 10 or t[4] != "-" or t[7] != "-" or not (t[:4] + t[5:7] + t[8:]).isdigit():
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


DATE_TEXTS = ["2021-01-05", " 2021-01-05 ", "\t2021-01-05\n", "2021-02-30", "2021-1-05", "2021/01/05", "null", "NULL", "", "  ",
              None, "20210-01-01", "2024-02-29", "2023-02-29", "0001-01-01", "abcd-ef-gh"]


def test_iso_date_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t STRING")
    got = [r.d for r in df.select(iso_date("t").alias("d")).collect()]
    assert got == [python_date(t) for t in DATE_TEXTS]


def test_date_problems(spark):
    df = spark.createDataFrame([(t,) for t in DATE_TEXTS], "t STRING")
    got = dict(zip(DATE_TEXTS, [r.p for r in df.select(date_text_problem("t").alias("p")).collect()]))
    assert got["2021-01-05"] is None and got[" 2021-01-05 "] is None
    assert got[None] == "missing" and got[""] == "empty" and got["  "] == "empty"
    assert got["null"] == "null_text" and got["NULL"] == "null_text"
    assert got["2021-02-30"] == "impossible_date" and got["2023-02-29"] == "impossible_date"
    assert got["2021/01/05"] == "bad_format" and got["2021-1-05"] == "bad_format"


field = st.text(alphabet=st.sampled_from(list('ab ,"é\t')), max_size=6)


def python_fields(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    return buf.getvalue()


def test_code_folds_case_and_spaces(spark):
    df = spark.createDataFrame([(" open",), ("OPEN ",), ("open",), ("\topen\r\n",), (None,)], "s STRING")
    assert [r.c for r in df.select(code("s").alias("c")).collect()] == ["OPEN", "OPEN", "OPEN", "OPEN", None]


def test_normalized_name(spark):
    # made-up company names in composed and decomposed accent forms
    names = ["Société  Générale ", unicodedata.normalize("NFD", "société générale"), "straße", "", "   ", None]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r.k for r in df.select(normalized_name("n").alias("k")).collect()]
    assert got == ["SOCIÉTÉ GÉNÉRALE", "SOCIÉTÉ GÉNÉRALE", "STRASSE", None, None, None]

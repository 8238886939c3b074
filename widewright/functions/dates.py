"""Date parsing and date predicates that Catalyst can push into scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from widewright.functions.text import strip_ws

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """DATE of text that, without surrounding white space, is a real date written YYYY-MM-DD; else NULL.

    Never raises: NULL, empty text, other layouts and impossible dates such as
    2021-02-30 all give NULL.
    """
    t = strip_ws(_col(c))
    return F.when(t.rlike(ISO_DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def date_text_problem(c: Column | str) -> Column:
    """Why a date text cannot be read, or NULL when it is a valid YYYY-MM-DD date.

    Reasons: missing (NULL), empty, null_text (the word null in any case),
    impossible_date (right layout, no such day), bad_format.
    """
    raw = _col(c)
    t = strip_ws(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(t == "", F.lit("empty"))
        .when(F.lower(t) == "null", F.lit("null_text"))
        .when(t.rlike(ISO_DATE_SHAPE) & F.try_to_date(t, "yyyy-MM-dd").isNull(), F.lit("impossible_date"))
        .when(~t.rlike(ISO_DATE_SHAPE), F.lit("bad_format"))
    )


def in_year(c: Column | str, year: int) -> Column:
    """True for dates in calendar ``year``, written as a half-open range so the scan can skip row groups.

    ``year(c) = y`` only pushes ``IsNotNull`` into Parquet; two literal bounds
    push both comparisons.
    """
    col = _col(c)
    return (col >= F.lit(dt.date(year, 1, 1))) & (col < F.lit(dt.date(year + 1, 1, 1)))

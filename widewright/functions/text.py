"""Text normalization.

Codes (stages, roles, amount codes, activity types) arrive with stray case and
spaces; :func:`code` folds them with built-in expressions that stay in
whole-stage codegen.  Spark has no Unicode normalization function, so NFC and
name normalization are Arrow-batched pandas UDFs; callers apply them to
pre-aggregated or distinct values where they can.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# The ASCII white-space characters removed around codes, dates and names.
WHITESPACE = " \t\n\r\f\v"


def strip_ws(c: Column | str) -> Column:
    """Text without surrounding white space (space, tab, line breaks, form feed, vertical tab)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def code(c: Column | str) -> Column:
    """Upper-case code with surrounding white space removed; NULL stays NULL.

    Spark's ``upper`` applies full, locale-independent Unicode case mapping
    (``ß`` becomes ``SS``).
    """
    return F.upper(strip_ws(c))


def _nfc(value):
    return None if value is None else unicodedata.normalize("NFC", value)


def _name_key(value):
    if value is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", value).upper().split())
    return key or None


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (composed accents)."""
    return s.map(_nfc, na_action="ignore")


@F.pandas_udf(StringType())
def normalized_name(s: pd.Series) -> pd.Series:
    """Name key: NFC, full upper-case mapping, trimmed, inner white space collapsed; empty gives NULL."""
    return s.map(_name_key, na_action="ignore")

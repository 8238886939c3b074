"""Grouped sums and counts, row counts and ordered limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """One sum per key combination (NULL keys form a group); an INT sum is BIGINT."""
    return df.groupBy(*keys).agg(F.sum(column).alias(name))


def count_above(df: DataFrame, keys: Sequence[str], name: str, threshold: int) -> DataFrame:
    """Row count per group, keeping groups whose count is strictly above ``threshold``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > F.lit(threshold))


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One-row table with the number of rows, without pulling anything to the driver."""
    return df.agg(F.count(F.lit(1)).alias(name))


def first_n(df: DataFrame, n: int, order: Sequence) -> DataFrame:
    """The first ``n`` rows in the given order; planned as a distributed top-k."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return df.orderBy(*order).limit(n)

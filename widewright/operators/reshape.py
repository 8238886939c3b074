"""Distinct rows, running totals, fixed-column pivots and Bernoulli sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, partition: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Add the cumulative sum of ``value`` over ``order`` within each partition.

    Meant for already-aggregated input (one row per period), so a partition
    holds one row per period rather than raw rows.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def count_pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot: Column,
    values: Mapping[str, str],
    other: str | None = "other",
) -> DataFrame:
    """One row per key, one count column per listed pivot value, and one for the rest.

    The pivot values are fixed, so this is a single conditional aggregation
    (no pass to discover values); empty cells are 0.
    """
    aggs = [F.count_if(pivot == F.lit(v)).alias(col) for col, v in values.items()]
    if other is not None:
        listed = F.lit(False)
        for v in values.values():
            listed = listed | (pivot == F.lit(v))
        aggs.append(F.count_if(pivot.isNull() | ~listed).alias(other))
    return df.groupBy(*keys).agg(*aggs)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, per_stratum: Mapping[object, float] | None = None,
                     stratum: Column | None = None) -> DataFrame:
    """Take each row independently with probability ``fraction`` (or its stratum's own fraction).

    The decision is a hash of the seed, the row's values and the number of the
    copy among equal rows, so the same seed and rows give the same sample
    however the input is split into tasks, and repeated rows are drawn
    independently.
    """
    p = F.lit(float(fraction))
    if per_stratum and stratum is not None:
        for value, f in per_stratum.items():
            p = F.when(stratum.eqNullSafe(F.lit(value)), F.lit(float(f))).otherwise(p)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    numbered = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *df.columns, "__copy"), F.lit(1 << 53)) / float(1 << 53)
    return numbered.where(drawn < p).select(*df.columns)

"""As-of join: to every row on the left, the newest row on the right that was there at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str) -> DataFrame:
    """``left`` with the columns of the ``right`` row of the same keys that has the latest ``right_time`` not after ``left_time``.

    Both tables go through one sorted pass, in which every left row takes the
    last right row before it.  A join on a range of times would pair each left
    row with all right rows of its key first.

    Left rows without a match, a time or a key part get NULLs; right rows
    without a time or a key part never match.  Among right rows of one key and
    time one is taken, the same in every run: the one with the largest other
    columns.  The rows of a key are sorted in one task, so where a key has very
    many left rows, join its distinct times and then the rows to those.
    """
    added = [c for c in right.columns if c not in keys]
    other = [c for c in left.columns if c not in keys]
    if set(added) & set(other):
        raise ValueError(f"both tables have the columns {sorted(set(added) & set(other))}")
    sides = [
        right.where(F.col(right_time).isNotNull()).select(
            *keys, F.col(right_time).alias("__time"), F.lit(0).alias("__side"),
            F.struct(*added).alias("__right"), F.lit(None).cast(left.select(F.struct(*other)).schema[0].dataType).alias("__left"),
        ),
        left.select(
            *keys, F.col(left_time).alias("__time"), F.lit(1).alias("__side"),
            F.lit(None).cast(right.select(F.struct(*added)).schema[0].dataType).alias("__right"), F.struct(*other).alias("__left"),
        ),
    ]
    before = Window.partitionBy(*keys).orderBy("__time", "__side", "__right").rowsBetween(Window.unboundedPreceding, 0)
    known = sides[0].unionByName(sides[1]).withColumn("__known", F.last("__right", ignorenulls=True).over(before))
    whole = F.lit(True)
    for key in keys:
        whole = whole & F.col(key).isNotNull()
    return known.where("__side = 1").select(
        *keys, *[F.col(f"__left.{c}").alias(c) for c in other],
        *[F.when(whole, F.col(f"__known.{c}")).alias(c) for c in added],
    )

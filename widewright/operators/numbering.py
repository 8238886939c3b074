"""Gap-free row numbers and running sums over a table of any size.

A window without a partition sorts its whole table in one task, and a window
per key does so for its largest key.  Here Spark sorts the table by range over
many tasks and writes it.  Each file then holds one stretch of the order, so a
row's number is the number of rows in earlier files plus its place in its own
file.  Only one count per file, or per block of rows, ever meets in one task.

The written copy also fixes the order: a lost task that is run again can't give
its rows other numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widewright.session import fresh_location, stored_copy

BLOCK_ROWS = 1_000_000

_FILE, _PLACE, _BEFORE = "__file", "__place", "__before"


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` with a BIGINT column ``name``: each row's place in ``order``, from 1 without gaps.

    Rows that tie on ``order`` are numbered in no fixed order, so give enough
    columns to tell rows apart wherever that matters.
    """
    spark = df.sparkSession
    location = fresh_location(spark, "numbered_rows")
    df.orderBy(*order).write.parquet(location)
    rows = spark.read.schema(df.schema).parquet(location).select(
        "*", F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_PLACE)
    )
    # Spark names its files by task, in the order of the sorted ranges: part-<task>-<id>-c<part of the task>.
    in_order = Window.orderBy(
        F.regexp_extract(_FILE, r"^part-(\d+)", 1).cast("int"), F.regexp_extract(_FILE, r"-c(\d+)\.", 1).cast("int")
    )
    counts = rows.groupBy(_FILE).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(_FILE, (F.sum("n").over(in_order) - F.col("n")).alias(_BEFORE))
    numbered = rows.join(F.broadcast(before), _FILE).withColumn(name, F.col(_BEFORE) + F.col(_PLACE) + 1)
    return numbered.drop(_FILE, _PLACE, _BEFORE)


def number_rows_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str,
                       size: str | None = None, first: str | None = None) -> DataFrame:
    """Number the rows of each key (NULLs are one key) from 1 without gaps, whatever share of the rows a key holds.

    ``size`` names a column for the number of rows of the key.  ``first`` names
    one for the place of the key's first row in the whole table, which tells
    keys apart and sorts them, NULL first.
    """
    numbered = number_rows(df, [F.asc_nulls_first(k) for k in keys] + list(order), "__at")
    # Written before the join: adaptive execution splits a hot key only when both sides come straight from a shuffle.
    groups = stored_copy(
        numbered.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
        .agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__group_size")), "key_starts",
    )
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
    extra = {alias: F.col(column) for column, alias in (("__group_size", size), ("__first", first)) if alias}
    placed = numbered.join(groups, same).withColumns({name: F.col("__at") - F.col("__first") + 1, **extra})
    return placed.drop("__at", "__first", "__group_size", *[f"__k{i}" for i in range(len(keys))])


def running_sum(numbered: DataFrame, number: str, column: str, name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: the sum of ``column`` over this and all rows with a smaller ``number``.

    ``numbered`` comes from :func:`number_rows`.  NULLs add nothing, and the sum
    is 0 before the first value.  Sums within a block of ``block_rows`` rows are
    added to the total of all earlier blocks.
    """
    block = F.floor((F.col(number) - 1) / F.lit(block_rows))
    rows = numbered.withColumn("__block", block)
    totals = rows.groupBy("__block").agg(F.coalesce(F.sum(column), F.lit(0)).alias("__total"))
    earlier = totals.select("__block", (F.sum("__total").over(Window.orderBy("__block")) - F.col("__total")).alias(_BEFORE))
    within = F.sum(column).over(Window.partitionBy("__block").orderBy(number))
    summed = rows.withColumn("__within", F.coalesce(within, F.lit(0)))
    total = F.col("__within") + F.col(_BEFORE)
    return summed.join(F.broadcast(earlier), "__block").withColumn(name, total).drop("__block", "__within", _BEFORE)

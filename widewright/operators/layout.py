"""Data placement and reuse: partitioning by key, files that filters can skip, and scoped caching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widewright.operators.numbering import number_rows, number_rows_within


def by_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share a partition.

    Written out, each partition becomes one part file, so every key lands in
    exactly one file (different keys may share one).
    """
    return df.repartition(n, *keys)


# Groups of keys dealt per partition; more make the partitions more even.
_SHARES = 50


def by_key_evenly(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Like :func:`by_key`, with about equally many rows in every partition.

    Keys with many rows stand alone, the others are gathered by hash into at
    most ``50 * n`` groups; then all are dealt by size, the largest first, each to
    the partition that has the fewest rows.  So the number of groups to deal
    doesn't grow with the number of keys.
    """
    shares = n * _SHARES
    share = F.pmod(F.xxhash64(*keys), F.lit(shares)).cast("int")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    large = max(1, df.count() // shares)
    alone = [tuple(r) for r in counts.where(F.col("__rows") > large).select(*keys, "__rows").collect()]
    shared = counts.where(F.col("__rows") <= large).groupBy(share.alias("share")).agg(F.sum("__rows")).collect()
    filled = [0] * n
    place = {}
    for rows, unit in sorted([(r[-1], ("key", i)) for i, r in enumerate(alone)] + [(r[1], ("share", r[0])) for r in shared], reverse=True):
        place[unit] = filled.index(min(filled))
        filled[place[unit]] += rows
    target = F.element_at(F.lit([place.get(("share", i), 0) for i in range(shares)]), share + 1)
    if alone:
        fields = ", ".join(f"`__k{i}` {df.schema[k].dataType.simpleString()}" for i, k in enumerate(keys))
        lone = df.sparkSession.createDataFrame([(*r[:-1], place["key", i]) for i, r in enumerate(alone)], f"{fields}, `__own` int")
        same = F.lit(True)
        for i, k in enumerate(keys):
            same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
        df_placed = df.join(F.broadcast(lone), same, "left")
        target = F.coalesce("__own", target)
    else:
        df_placed = df
    return df_placed.repartitionById(n, target.cast("int")).select(*df.columns)


def skippable_files(df: DataFrame, first: str, second: str, side: int = 8) -> DataFrame:
    """Deal rows to ``side * side`` equal partitions that a filter on ``first`` or on ``second`` can mostly skip.

    The rows are cut into ``side`` strips by ``first`` and every strip into
    ``side`` pieces by ``second``, all of equal size by row number, so neither a
    common value nor NULLs make a large piece.  A value that a share p of the rows
    holds lies within the ranges of at most ``side * side * p + 2 * side`` pieces,
    in either column.  Written out, each partition becomes one file.
    """
    rows = number_rows(df, [first, second], "__n")
    strip = F.floor((F.col("__n") - 1) * side / F.lit(max(1, rows.count())))
    strips = number_rows_within(rows.withColumn("__strip", strip), ["__strip"], [second, first], "__place", size="__size")
    piece = F.floor((F.col("__place") - 1) * side / F.col("__size"))
    return strips.repartitionById(side * side, (F.col("__strip") * side + piece).cast("int")).select(*df.columns)


def kept_by_key(df: DataFrame, key: str) -> AbstractContextManager[DataFrame]:
    """Keep ``df`` dealt and sorted by ``key`` for the block: joins on ``key`` then move and sort the other side only."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cached(df.repartition(parts, key).sortWithinPartitions(key))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the actions inside the block, then release it.

    For a plan read by several actions (two aggregates written from one
    join); spills to local disk rather than failing when memory is short.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()

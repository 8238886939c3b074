"""Newest version per key, and change history, for snapshot-delivered tables.

Role snapshots repeat the same role every month, sometimes with a new end date,
and rows may arrive out of order.  The newest version of a key is the row with
the largest ranking tuple; :func:`newest_per_key` finds it with one grouped
``max`` over a struct, a partially aggregated reduction that gives the same
answer whatever the input order.

Spark aggregates a struct by sorting each partition.  A role version is fully
determined by its key and three dates, so for roles the ranking tuple is
packed into one DECIMAL(38,0), whose ``max`` Spark computes with a hash
aggregate, and the dates are decoded from the winner (:func:`newest_by_dates`).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_KEY = ["n_applic_infq", "c_mast_agrem_refer", "c_part_refer", "c_role"]


def keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def newest_per_key(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``ranking`` tuple is largest (NULL ranks lowest).

    Ties on the ranking are broken by the remaining columns, so the result is
    deterministic.  Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[r.alias(f"__r{i}") for i, r in enumerate(ranking)],
        *[F.col(c).alias(c) for c in rest],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in df.columns])


# Each date takes ten digits of the packed ranking: its day number shifted to
# 1 .. 2^32, with 0 standing for NULL (which therefore ranks lowest).
_DAY_DIGITS = 10
_DAY_SHIFT = 2**31 + 1
_FLAG = "flag"
_DATE = "date"


def _code(c: Column, kind: str) -> Column:
    if kind == _FLAG:
        return F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,0)")
    return F.when(c.isNull(), F.lit(0)).otherwise(F.unix_date(c) + F.lit(_DAY_SHIFT)).cast("decimal(38,0)")


def _width(kind: str) -> int:
    return 1 if kind == _FLAG else _DAY_DIGITS


def newest_by_dates(df: DataFrame, keys: Sequence[str], ranking: Sequence[tuple[Column, str, str | None]]) -> DataFrame:
    """One row per key with the largest ranking, for rows made of keys and dates only.

    ``ranking`` lists (expression, "date" | "flag", output column or None) in
    priority order.  Every non-key column of ``df`` must be the output of a
    plain ``date`` part, so the winning row can be rebuilt from the packed
    value.  NULL dates rank lowest.
    """
    kinds = [kind for _, kind, _ in ranking]
    widths = [_width(k) for k in kinds]
    if sum(widths) > 38:
        raise ValueError("ranking does not fit in 38 digits")
    packed = F.lit(Decimal(0)).cast("decimal(38,0)")
    for (expr, kind, _), width in zip(ranking, widths):
        packed = (packed * F.lit(Decimal(10**width)) + _code(expr, kind)).cast("decimal(38,0)")
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    digits = F.lpad(F.col("__best").cast("string"), sum(widths), "0")
    starts = [sum(widths[:i]) + 1 for i in range(len(widths))]
    decoded = {}
    for i, (_, _, name) in enumerate(ranking):
        if name is None:
            continue
        code = F.substring(digits, starts[i], widths[i]).cast("bigint")
        decoded[name] = F.when(code == 0, F.lit(None).cast("date")).otherwise(
            F.date_from_unix_date((code - F.lit(_DAY_SHIFT)).cast("int"))
        )
    return best.select(*[F.col(c) if c in keys else decoded[c].alias(c) for c in df.columns])


def _role_parts(with_snapshot: bool) -> list[tuple[Column, str, str | None]]:
    end = F.col("d_end_actr_agrem")
    parts = [
        (end.isNull(), _FLAG, None),
        (end, _DATE, "d_end_actr_agrem"),
        (F.col("d_str_actr_agrem"), _DATE, "d_str_actr_agrem"),
    ]
    return ([(F.col("eventdate"), _DATE, "eventdate")] if with_snapshot else []) + parts


_ROLE_DATES = ["d_str_actr_agrem", "d_end_actr_agrem", "eventdate"]


def current_roles(roles: DataFrame) -> DataFrame:
    """Newest version of each role key; rows with a NULL key part are dropped.

    Latest snapshot first, then an open role (NULL end), then the latest end,
    then the latest start (NULL lowest).
    """
    rows = roles.select(*ROLE_KEY, *_ROLE_DATES).where(keys_present(ROLE_KEY))
    out = newest_by_dates(rows, ROLE_KEY, _role_parts(True))
    return out.select(*[c for c in roles.columns if c in ROLE_KEY + _ROLE_DATES])


def roles_per_snapshot(roles: DataFrame) -> DataFrame:
    """One row per role key and snapshot date: an open end first, then the latest end, then the latest start."""
    rows = roles.select(*ROLE_KEY, *_ROLE_DATES).where(keys_present(ROLE_KEY))
    return newest_by_dates(rows, ROLE_KEY + ["eventdate"], _role_parts(False))


def roles_history(roles: DataFrame) -> DataFrame:
    """One row per version of a role: a new version starts where (start, end) changes.

    Per key and snapshot date one row is kept (open end first, then latest end,
    then latest start).  ``valid_from`` is the version's first snapshot date,
    ``valid_to`` the next version's ``valid_from`` (NULL for the last).  A role
    has at most one row per snapshot, so each window partition is bounded by
    the number of snapshot dates, not by the data size.
    """
    per_snapshot = roles_per_snapshot(roles)
    by_time = Window.partitionBy(*ROLE_KEY).orderBy("eventdate")
    start, end = F.col("d_str_actr_agrem"), F.col("d_end_actr_agrem")
    changed = (
        F.lag("eventdate").over(by_time).isNull()
        | ~start.eqNullSafe(F.lag(start).over(by_time))
        | ~end.eqNullSafe(F.lag(end).over(by_time))
    )
    versions = per_snapshot.withColumn("__new", changed).where("__new")
    return versions.select(
        *ROLE_KEY,
        "d_str_actr_agrem",
        "d_end_actr_agrem",
        F.col("eventdate").alias("valid_from"),
        F.lead("eventdate").over(by_time).alias("valid_to"),
    )

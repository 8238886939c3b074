"""Data-quality rules evaluated in one pass, with a report row per rule.

A rule is a value: its kind (``not_null`` or ``between``), column, ``mostly``
share and bounds.  :func:`validate` folds every rule into a single aggregate
over the table, so N rules cost one scan, and reshapes the totals into one
report row per rule.  :func:`violations` gives the failing rows of a rule as a
lazy DataFrame; nothing is collected.  A failing rule is reported, never
raised.

Report columns: rule, column_name, element_count (all rows), missing_count
(NULLs, for range rules; 0 for not-null rules), unexpected_count,
unexpected_percent (100 x unexpected / evaluated, NULL when nothing is
evaluated) and success (unexpected <= (1 - mostly) x evaluated).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

NOT_NULL = "not_null"
BETWEEN = "between"
COUNTS = ("element_count", "missing_count", "unexpected_count")


@dataclass(frozen=True)
class Rule:
    kind: str
    column: str
    mostly: Decimal = Decimal(1)
    lo: object = None
    hi: object = None
    label: str | None = None

    @property
    def rule_name(self) -> str:
        return self.label or self.kind


def not_null(column: str, mostly=1, label: str | None = None) -> Rule:
    return Rule(NOT_NULL, column, Decimal(str(mostly)), label=label)


def between(column: str, lo, hi, mostly=1, label: str | None = None) -> Rule:
    """Inclusive range rule; NULLs are counted as missing, not as unexpected."""
    return Rule(BETWEEN, column, Decimal(str(mostly)), lo, hi, label)


def _as_date(v):
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def _range_check(df: DataFrame, rule: Rule) -> Column:
    c = F.col(rule.column)
    dtype = df.schema[rule.column].dataType
    lo, hi = rule.lo, rule.hi
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        lo, hi = _as_date(lo), _as_date(hi)
        if not isinstance(dtype, DateType):
            c = F.to_date(c)  # date bounds on a timestamp compare by calendar day
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def missing(df: DataFrame, rule: Rule) -> Column:
    """Rows the rule does not evaluate (NULL values of a range rule)."""
    if rule.kind == BETWEEN:
        return F.col(rule.column).isNull()
    return F.lit(False)


def unexpected(df: DataFrame, rule: Rule) -> Column:
    """Rows that break the rule."""
    if rule.kind == NOT_NULL:
        return F.col(rule.column).isNull()
    if rule.kind == BETWEEN:
        return F.col(rule.column).isNotNull() & ~_range_check(df, rule)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows of ``df`` that break ``rule``, as a lazy filter."""
    return df.where(unexpected(df, rule))


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    """Aggregates over ``df``: ``__n`` (rows) and, for rule ``i``, ``__m{i}`` (missing) and ``__u{i}`` (unexpected)."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(missing(df, rule)).alias(f"__m{i}"))
        aggs.append(F.count_if(unexpected(df, rule)).alias(f"__u{i}"))
    return aggs


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One report row per rule, from a single aggregate over ``df``."""
    return report_from_totals(df.agg(*rule_counts(df, rules)), rules)


def _count_names(rules: Sequence[Rule]) -> list[str]:
    return ["__n", *[f"__{kind}{i}" for i in range(len(rules)) for kind in "mu"]]


def observe_counts(counted: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, Observation]:
    """Add up the :func:`rule_counts` of grouped rows while a job writes them.

    ``counted`` has the counts of each group as columns.  Write the returned
    DataFrame, then pass the observation to :func:`observed_report`: the rows are
    written and checked in one pass.  The sums are taken in the tasks that write
    the result, and Spark counts such a task once even when it ran twice.
    """
    observation = Observation()
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in _count_names(rules)]
    return counted.observe(observation, *sums), observation


def observed_report(spark: SparkSession, observation: Observation, rules: Sequence[Rule]) -> DataFrame:
    """Report rows of the checks that a finished write has counted."""
    names = _count_names(rules)
    found = observation.get
    totals = spark.createDataFrame([tuple(found.get(n, 0) for n in names)], ", ".join(f"{n} long" for n in names))
    return report_from_totals(totals, rules)


def group_counts(df: DataFrame, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    """Counts of every rule for each group of rows: ``by, rule, column_name, element_count, missing_count, unexpected_count, tolerance``.

    Counts of different rows add up, so they can be stored and merged later.
    """
    return _rows_per_rule(df.groupBy(*by).agg(*rule_counts(df, rules)), rules, by)


def report_by_group(counts: DataFrame, by: str) -> DataFrame:
    """Outcome of every rule per group, and its counts over this and all earlier groups, from stored :func:`group_counts`.

    ``by`` orders the groups, such as snapshots by date.
    """
    summed = counts.groupBy(by, "rule", "column_name").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("tolerance").alias("tolerance")
    )
    so_far = Window.partitionBy("rule", "column_name").orderBy(by)
    passes = F.col("unexpected_count") <= F.col("tolerance") * (F.col("element_count") - F.col("missing_count"))
    return summed.select(
        by, "rule", "column_name", *COUNTS, passes.alias("success"), *[F.sum(c).over(so_far).alias(f"total_{c}") for c in COUNTS]
    )


def _rows_per_rule(totals: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    rows = F.array(*[
        F.struct(
            F.lit(rule.rule_name).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            F.col("__n").alias("element_count"),
            F.col(f"__m{i}").alias("missing_count"),
            F.col(f"__u{i}").alias("unexpected_count"),
            F.lit(Decimal(1) - rule.mostly).alias("tolerance"),
        )
        for i, rule in enumerate(rules)
    ])
    return totals.select(*by, F.inline(rows))


def report_from_totals(totals: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report rows from a one-row table of :func:`rule_counts`.

    Jobs that can count without materializing the rows they check (for example
    over a join's fan-out) build that row themselves.
    """
    evaluated = F.col("element_count") - F.col("missing_count")
    return _rows_per_rule(totals, rules).select(
        "rule",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        F.when(evaluated > 0, F.lit(100.0) * F.col("unexpected_count") / evaluated)
        .cast("double")
        .alias("unexpected_percent"),
        (F.col("unexpected_count") <= F.col("tolerance") * evaluated).alias("success"),
    )


def failed_rules(df: DataFrame, named_checks: Sequence[tuple[str, Column]]) -> Column:
    """ARRAY<STRING> of the names whose check is true for the row, in alphabetical order."""
    flags = F.array(*[F.when(check, F.lit(name)) for name, check in named_checks])
    return F.array_sort(F.array_compact(flags))


def rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every (row, broken rule) pair of ``df``, from one pass: the row's columns, then rule and column_name."""
    tags = F.array(*[
        F.when(unexpected(df, r), F.struct(F.lit(r.rule_name).alias("rule"), F.lit(r.column).alias("column_name")))
        for r in rules
    ])
    return df.select(*df.columns, F.explode(F.array_compact(tags)).alias("__failure")).select(
        *df.columns, "__failure.rule", "__failure.column_name"
    )

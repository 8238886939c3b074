"""Jobs over role snapshots as they are delivered, month by month: checks, exposure, and roles as they were known.

Results are stored as one published part per delivery.  A new delivery adds a
part computed from what it touches, parts add up, and applying a delivery again
changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widewright.operators.asof import asof_join
from widewright.operators.quality import between, group_counts, not_null, report_by_group
from widewright.operators.versions import ROLE_KEY, roles_per_snapshot
from widewright.plans.deliveries import load_delivery
from widewright.plans.risk import parse_flags
from widewright.session import fresh_location, stored_copy
from widewright.sources.releases import publish, published_versions, read_all_releases
from widewright.sources.tables import load_table

ROLE_RULES = [*[not_null(c) for c in ROLE_KEY], between("d_str_actr_agrem", "2005-01-01", "2023-12-31")]


def check_snapshots(rows: DataFrame, table: str, delivery: int) -> None:
    """Check newly delivered role rows and store the counts of every snapshot they belong to."""
    publish(group_counts(rows, ROLE_RULES, ["eventdate"]), table, delivery)


def role_snapshot_quality(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every rule's outcome per role snapshot and over all snapshots so far, from stored counts.

    Each delivery is scanned once, when it arrives; late rows count for their own snapshot.
    """
    table = table or fresh_location(spark, "role_snapshot_checks")
    new_roles, _ = load_delivery(spark, tables_dir)
    check_snapshots(load_table(spark, tables_dir, "agreement_roles"), table, 1)
    check_snapshots(new_roles, table, 2)
    return report_by_group(read_all_releases(spark, table), "eventdate")


# Snapshots that one BIGINT marks, a bit for each.
_MARKED = 60


def _in_force(roles: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Distinct ``snapshot, n_applic_infq, c_mast_agrem_refer`` with a role in force, of the given snapshot dates.

    A role version holds for a stretch of snapshots, kept as the bits of a
    number; an agreement's stretches are joined by OR before any is written out.
    """
    dates = F.lit(snapshots).cast("array<date>")

    def earlier(bound: Column, inclusive: bool) -> Column:
        return F.size(F.filter(dates, (lambda s: s <= bound) if inclusive else (lambda s: s < bound)))

    following = F.lead("eventdate").over(Window.partitionBy(*ROLE_KEY).orderBy("eventdate"))
    versions = roles_per_snapshot(roles).where("eventdate IS NOT NULL").withColumn("next", following)
    first = earlier(F.greatest("eventdate", "d_str_actr_agrem"), False)
    # The next version ends this one on the day before; without an end it lasts to the newest snapshot.
    last = F.least(
        F.when(F.col("next").isNull(), F.lit(len(snapshots))).otherwise(earlier(F.col("next"), False)),
        F.when(F.col("d_end_actr_agrem").isNull(), F.lit(len(snapshots))).otherwise(earlier(F.col("d_end_actr_agrem"), True)),
    ) - 1
    held = versions.where("d_str_actr_agrem IS NOT NULL").select(
        "n_applic_infq", "c_mast_agrem_refer", first.alias("first"), last.alias("last")
    ).where("first <= last")
    part = F.explode(F.sequence(F.floor(F.col("first") / _MARKED), F.floor(F.col("last") / _MARKED)))
    low, high = (f"greatest(first - part * {_MARKED}, 0)", f"least(last - part * {_MARKED}, {_MARKED - 1})")
    bits = F.expr(f"shiftleft(1L, cast({high} + 1 as int)) - shiftleft(1L, cast({low} as int))")
    marks = held.withColumn("part", part).groupBy("n_applic_infq", "c_mast_agrem_refer", "part").agg(F.bit_or(bits).alias("bits"))
    marked = F.expr(f"filter(sequence(0, {_MARKED - 1}), b -> (shiftright(bits, b) & 1L) = 1L)")
    places = marks.select("n_applic_infq", "c_mast_agrem_refer", "part", F.explode(marked).alias("bit"))
    return places.select(
        F.element_at(dates, (F.col("part") * _MARKED + F.col("bit") + 1).cast("int")).alias("snapshot"),
        "n_applic_infq", "c_mast_agrem_refer",
    )


def _exposure(roles: DataFrame, amounts: DataFrame, snapshots: list[dt.date]) -> DataFrame:
    """Agreements with a role in force and their amounts, per snapshot and application."""
    totals = amounts.where("c_mast_agrem_refer IS NOT NULL").groupBy("c_mast_agrem_refer").agg(
        F.count("m_orig").alias("n_amounts"), F.sum(F.col("m_orig").cast("decimal(38,0)")).alias("total")
    )
    return _in_force(roles, snapshots).join(totals, "c_mast_agrem_refer", "left").groupBy("snapshot", "n_applic_infq").agg(
        F.count(F.lit(1)).alias("n_agreements"), F.coalesce(F.sum("n_amounts"), F.lit(0)).alias("n_amounts"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,0)").alias("total_m_orig"),
    )


FIGURES = ("n_agreements", "n_amounts", "total_m_orig")


def _snapshot_dates(rows: DataFrame, column: str = "eventdate") -> list[dt.date]:
    return sorted(r[0] for r in rows.select(column).where(F.col(column).isNotNull()).distinct().collect())


def add_month_end_figures(roles: DataFrame, amounts: DataFrame, new_roles: DataFrame, new_amounts: DataFrame,
                          table: str, delivery: int) -> None:
    """Correct the stored month-end figures of ``table`` by a delivery of new role and amount rows.

    ``roles`` and ``amounts`` are the rows of all earlier deliveries.  What a
    touched agreement added to earlier months is taken away and added anew;
    months that had no snapshot yet are computed from all agreements.
    """
    spark = roles.sparkSession
    if delivery in published_versions(spark, table):
        return
    stored = read_all_releases(spark, table)
    old_dates = [] if stored is None else _snapshot_dates(stored, "snapshot")
    new_dates = sorted({*_snapshot_dates(new_roles if old_dates else roles.unionByName(new_roles))} - {*old_dates})
    all_roles, all_amounts = roles.unionByName(new_roles), amounts.unionByName(new_amounts)
    change = _exposure(all_roles, all_amounts, new_dates)
    if old_dates:
        touched = stored_copy(new_roles.select("c_mast_agrem_refer").union(new_amounts.select("c_mast_agrem_refer")).distinct(),
                              "touched_references")

        def figures(role_rows: DataFrame, amount_rows: DataFrame) -> DataFrame:
            rows = [t.join(touched, "c_mast_agrem_refer", "left_semi").select(*t.columns) for t in (role_rows, amount_rows)]
            return _exposure(*rows, old_dates)

        before = figures(roles, amounts)
        taken = before.select("snapshot", "n_applic_infq", *[(-F.col(c)).cast(before.schema[c].dataType).alias(c) for c in FIGURES])
        change = change.unionByName(figures(all_roles, all_amounts)).unionByName(taken)
    publish(change, table, delivery)


def month_end_figures(spark: SparkSession, table: str) -> DataFrame:
    """The stored month-end figures after all deliveries so far."""
    summed = read_all_releases(spark, table).groupBy("snapshot", "n_applic_infq").agg(*[F.sum(c).alias(c) for c in FIGURES])
    return summed.where("n_agreements > 0").select(
        "snapshot", "n_applic_infq", "n_agreements",
        F.when(F.col("n_amounts") > 0, F.col("total_m_orig")).cast("decimal(38,0)").alias("total_m_orig"),
    )


def month_end_exposure(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Agreements in force and their amounts per month end and application, from the roles known at each snapshot.

    The figures of the older tables are stored, then corrected by the new
    delivery, whose late rows and changed roles reach back into earlier months.
    """
    table = table or fresh_location(spark, "month_end_figures")
    roles, amounts = load_table(spark, tables_dir, "agreement_roles"), load_table(spark, tables_dir, "agreement_amounts")
    new_roles, new_amounts = load_delivery(spark, tables_dir)
    add_month_end_figures(roles.limit(0), amounts.limit(0), roles, amounts, table, 1)
    add_month_end_figures(roles, amounts, new_roles, new_amounts, table, 2)
    return month_end_figures(spark, table)


def flagged_roles_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every flagged transaction, the roles on its agreement as the snapshots up to the day of the flag told them.

    Roles are looked up once per agreement and day, however many flags it had
    that day.  A flag without a known role gives one row without role columns.
    """
    flags = parse_flags(load_table(spark, tables_dir, "risk_reason_lines")).select(
        "txn_ref", "agreement_ref", F.to_date("flagged_at").alias("flag_day")
    ).distinct()
    versions = roles_per_snapshot(load_table(spark, tables_dir, "agreement_roles"))
    held = versions.select(*ROLE_KEY).distinct()
    days = flags.select(F.col("agreement_ref").alias("c_mast_agrem_refer"), "flag_day").distinct()
    known = asof_join(days.join(held, "c_mast_agrem_refer"), versions, ROLE_KEY, "flag_day", "eventdate")
    known = known.where("eventdate IS NOT NULL").withColumnRenamed("c_mast_agrem_refer", "agreement_ref")
    return flags.join(known, ["agreement_ref", "flag_day"], "left").select(
        "txn_ref", "agreement_ref", "flag_day", "n_applic_infq", "c_part_refer", "c_role",
        "d_str_actr_agrem", "d_end_actr_agrem", "eventdate",
    )


_ALL_ROLES = "(SELECT * FROM agreement_roles UNION ALL BY NAME SELECT * FROM new_agreement_roles)"
_KEY = "n_applic_infq, c_mast_agrem_refer, c_part_refer, c_role"
_WHOLE_KEY = " AND ".join(f"{c} IS NOT NULL" for c in ROLE_KEY)
_NEWEST = """eventdate DESC, (d_end_actr_agrem IS NULL) DESC, d_end_actr_agrem DESC NULLS LAST,
       d_str_actr_agrem DESC NULLS LAST"""


def _rule_sql(rule: str, column: str, missing: str, unexpected: str) -> str:
    return f"""SELECT eventdate, '{rule}' AS rule, '{column}' AS column_name, count(*) AS n,
       count(*) FILTER (WHERE {missing}) AS m, count(*) FILTER (WHERE {unexpected}) AS u FROM {_ALL_ROLES} GROUP BY eventdate"""


# Reference SQL (DuckDB): all role rows checked at once.
ROLE_SNAPSHOT_QUALITY_SQL = f"""
WITH c AS ({" UNION ALL ".join(_rule_sql("not_null", c, "false", f"{c} IS NULL") for c in ROLE_KEY)} UNION ALL
  {_rule_sql("between", "d_str_actr_agrem", "d_str_actr_agrem IS NULL",
             "d_str_actr_agrem NOT BETWEEN DATE '2005-01-01' AND DATE '2023-12-31'")})
SELECT eventdate, rule, column_name, n AS element_count, m AS missing_count, u AS unexpected_count, u = 0 AS success,
       sum(n) OVER w AS total_element_count, sum(m) OVER w AS total_missing_count, sum(u) OVER w AS total_unexpected_count
FROM c WINDOW w AS (PARTITION BY rule, column_name ORDER BY eventdate)
"""

# Reference SQL (DuckDB): every snapshot's newest roles found anew from all rows.
MONTH_END_EXPOSURE_SQL = f"""
WITH r AS (SELECT * FROM {_ALL_ROLES} WHERE {_WHOLE_KEY}),
s AS (SELECT DISTINCT eventdate AS snapshot FROM {_ALL_ROLES}),
known AS (
  SELECT * FROM (SELECT s.snapshot, r.*, row_number() OVER (PARTITION BY snapshot, {_KEY} ORDER BY {_NEWEST}) AS rn
                 FROM s JOIN r ON r.eventdate <= s.snapshot) WHERE rn = 1),
held AS (SELECT DISTINCT snapshot, n_applic_infq, c_mast_agrem_refer FROM known
         WHERE d_str_actr_agrem <= snapshot AND (d_end_actr_agrem IS NULL OR d_end_actr_agrem >= snapshot)),
t AS (SELECT c_mast_agrem_refer, sum(m_orig) AS total
      FROM (SELECT * FROM agreement_amounts UNION ALL BY NAME SELECT * FROM new_agreement_amounts) GROUP BY 1)
SELECT snapshot, n_applic_infq, count(*) AS n_agreements, sum(total)::DECIMAL(38,0) AS total_m_orig
FROM held LEFT JOIN t USING (c_mast_agrem_refer) GROUP BY 1, 2
"""

"""Jobs over the agreements extract alone: scans, filters, checks, clean-up and reshapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widewright.functions.dates import in_year
from widewright.functions.text import code, strip_ws
from widewright.operators.aggregates import first_n
from widewright.operators.joins import left_join
from widewright.operators.layout import skippable_files
from widewright.operators.quality import between, failed_rules, not_null, rule_failures, validate
from widewright.operators.reshape import bernoulli_sample, count_pivot, running_total
from widewright.session import fresh_location, table_path
from widewright.sources.readers import from_rows, read_parquet
from widewright.sources.sinks import write_parquet
from widewright.sources.tables import MASTER_AGREEMENTS, load_table

AGREEMENT_COLUMNS = [f.name for f in MASTER_AGREEMENTS.fields]


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "master_agreements")


# Declared schema that reorders, widens n_applic_infq to BIGINT and adds a column the files lack.
DECLARED_AGREEMENT_SCHEMA = "c_mast_agrem_refer STRING, n_applic_infq BIGINT, c_act_type STRING, " \
    "d_crdt_committee_aprv DATE, l_comment STRING"


def agreements_declared_scan(spark: SparkSession, tables_dir: str, schema: str = DECLARED_AGREEMENT_SCHEMA) -> DataFrame:
    """Read agreements through a declared schema: columns bind by name ignoring case, absent ones are NULL."""
    return read_parquet(spark, table_path(tables_dir, "master_agreements"), schema)


def agreements_approved_in_year(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Agreements approved by the credit committee in ``year`` (range predicate pushed to the scan)."""
    return _master(spark, tables_dir).where(in_year("d_crdt_committee_aprv", year))


def first_agreements(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` agreements by reference, application, then the other columns, NULLs last."""
    order = ["c_mast_agrem_refer", "n_applic_infq"] + [
        c for c in AGREEMENT_COLUMNS if c not in ("c_mast_agrem_refer", "n_applic_infq")
    ]
    return first_n(_master(spark, tables_dir), n, [F.col(c).asc_nulls_last() for c in order])


# Stage labels for the inline lookup: stage code and its display label.
STAGE_LABELS = [("OPEN", "Open"), ("DONE", "Done"), ("CLOSED", "Closed"), ("PENDING", "Pending")]


def agreement_stage_lookup_inline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label management stages from a lookup defined in the job, matched exactly."""
    lookup = from_rows(spark, STAGE_LABELS, "c_act_mng_stg STRING, stage_label STRING")
    agreements = _master(spark, tables_dir).select("c_mast_agrem_refer", "n_applic_infq", "c_act_mng_stg")
    # The lookup is built from a constant list, so its size is known: broadcast it.
    joined = left_join(agreements, F.broadcast(lookup), ["c_act_mng_stg"])
    return joined.select("c_mast_agrem_refer", "n_applic_infq", "c_act_mng_stg", "stage_label")


NOT_NULL_RULE = "expect_column_values_to_not_be_null"
BETWEEN_RULE = "expect_column_values_to_be_between"


def agreement_not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null outcome for every agreements column, all in one pass."""
    return validate(_master(spark, tables_dir), [not_null(c, 1, NOT_NULL_RULE) for c in AGREEMENT_COLUMNS])


def approval_date_range_check(
    spark: SparkSession, tables_dir: str, lo: str = "2021-01-01", hi: str = "2021-12-31", mostly=1
) -> DataFrame:
    """Approval dates within an inclusive window."""
    return validate(_master(spark, tables_dir), [between("d_crdt_committee_aprv", lo, hi, mostly, BETWEEN_RULE)])


AGREEMENT_SUITE = [
    not_null("c_mast_agrem_refer", 1),
    not_null("d_crdt_committee_aprv", 0.95),
    between("d_crdt_committee_aprv", "2005-01-01", "2023-12-31", 1),
    between("n_mast_agrem_vali_per", 1, 480, 1),
]


def agreement_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreements rule suite, one report row per rule (failing rows: :func:`agreement_rule_failures`)."""
    return validate(_master(spark, tables_dir), AGREEMENT_SUITE)


def agreement_rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The agreement rows breaking each rule of the suite, tagged with the rule, in one pass."""
    return rule_failures(_master(spark, tables_dir), AGREEMENT_SUITE)


def _blank(column: str):
    return F.col(column).isNull() | (strip_ws(column) == "")


def quarantine_checks():
    """Named row checks of the agreements quarantine, each true when the row breaks it."""
    blank = _blank
    period = F.col("n_mast_agrem_vali_per")
    return [
        ("ref_missing", blank("c_mast_agrem_refer")),
        ("date_missing", F.col("d_crdt_committee_aprv").isNull()),
        ("period_out_of_range", period.isNull() | (period < 1) | (period > 480)),
        ("type_missing", blank("c_act_type")),
    ]


def split_agreements(df: DataFrame) -> DataFrame:
    """Agreements with ``failed_rules``: the sorted names of the checks each row breaks."""
    return df.withColumn("failed_rules", failed_rules(df, quarantine_checks()))


def agreement_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write clean agreements and quarantined ones (with the rules they break); return the quarantine.

    Rows are classified once and written in one job into ``outcome=clean`` and
    ``outcome=quarantine`` folders, so the input is scanned a single time and
    the two tables always add up to the input.
    """
    output = output or fresh_location(spark, "agreement_quarantine")
    classified = split_agreements(_master(spark, tables_dir)).withColumn(
        "outcome", F.when(F.size("failed_rules") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    write_parquet(classified, output, "overwrite", partition_by=["outcome"],
                  inputs=[table_path(tables_dir, "master_agreements")])
    quarantined = spark.read.parquet(f"{output}/outcome=quarantine")
    return quarantined.select(*AGREEMENT_COLUMNS, "failed_rules")


def agreements_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreements with exact repeated rows removed."""
    return _master(spark, tables_dir).distinct()


def duplicate_agreement_refers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References with two or more distinct agreement rows, and in how many applications."""
    rows = _master(spark, tables_dir).where(F.col("c_mast_agrem_refer").isNotNull()).distinct()
    return (
        rows.groupBy("c_mast_agrem_refer")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.countDistinct("n_applic_infq").alias("n_applications"))
        .where(F.col("n_versions") >= 2)
    )


def stage_counts_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreements and distinct rows per management stage, ignoring case and surrounding spaces."""
    rows = _master(spark, tables_dir).distinct().withColumn("stage", code("c_act_mng_stg"))
    agreement = F.when(
        F.col("c_mast_agrem_refer").isNotNull(), F.struct("n_applic_infq", "c_mast_agrem_refer")
    )
    return rows.groupBy("stage").agg(
        F.countDistinct(agreement).alias("n_agreements"), F.count(F.lit(1)).alias("n_rows")
    )


def agreement_expiry_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreements per year their validity ends (approval date plus the validity period in months)."""
    rows = _master(spark, tables_dir).where(
        F.col("d_crdt_committee_aprv").isNotNull()
        & F.col("n_mast_agrem_vali_per").isNotNull()
        & F.col("c_mast_agrem_refer").isNotNull()
    )
    expiry = rows.select(
        F.year(F.add_months("d_crdt_committee_aprv", F.col("n_mast_agrem_vali_per"))).alias("expiry_year"),
        "n_applic_infq",
        "c_mast_agrem_refer",
    ).distinct()
    return expiry.groupBy("expiry_year").agg(F.count(F.lit(1)).alias("n_agreements"))


def approvals_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly approvals per activity type with the running total over months."""
    rows = _master(spark, tables_dir).distinct().where(F.col("d_crdt_committee_aprv").isNotNull())
    monthly = rows.groupBy(
        code("c_act_type").alias("act_type"),
        F.trunc("d_crdt_committee_aprv", "month").alias("approval_month"),
    ).agg(F.count(F.lit(1)).alias("n_approved"))
    return running_total(monthly, ["act_type"], "approval_month", "n_approved", "running_total")


# Management stages that get their own column, as (column, stage code).
STAGE_COLUMNS = {
    "open": "OPEN",
    "done": "DONE",
    "pending": "PENDING",
    "closed": "CLOSED",
    "default": "DEFAULT",
    "restruct": "RESTRUCT",
    "cancelled": "CANCELLED",
}


def stage_mix_by_approval_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct agreements per approval year, one count column per management stage."""
    rows = _master(spark, tables_dir).distinct().where(F.col("d_crdt_committee_aprv").isNotNull())
    rows = rows.withColumn("approval_year", F.year("d_crdt_committee_aprv"))
    return count_pivot(rows, ["approval_year"], code("c_act_mng_stg"), STAGE_COLUMNS, "other")


def stratified_agreement_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240601
) -> DataFrame:
    """About ``fraction`` of the agreements of every activity type, each row drawn independently.

    Sampling every row with the same probability samples every stratum with
    it; ``bernoulli_sample`` also takes per-stratum fractions.
    """
    return bernoulli_sample(_master(spark, tables_dir), fraction, seed)


def agreements_skipping_layout(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write agreements to 64 files that a filter on approval date or business centre alone can mostly skip.

    One row per file with its rows and the ranges of both columns, read back from the files.
    """
    output = output or fresh_location(spark, "agreements_skipping_layout")
    write_parquet(skippable_files(_master(spark, tables_dir), "d_crdt_committee_aprv", "cenmes"), output, "overwrite",
                  inputs=[table_path(tables_dir, "master_agreements")])
    stored = spark.read.schema(MASTER_AGREEMENTS).parquet(output)
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in ("d_crdt_committee_aprv", "cenmes") for f in (F.min, F.max)]
    return stored.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("n_rows"), *ranges)


def object_store_round_trip(spark: SparkSession, tables_dir: str, uri: str | None = None) -> DataFrame:
    """Write agreements as Parquet under ``uri`` (any Hadoop file-system URI) and read them back.

    Credentials are never passed here: the deployment's Hadoop settings supply
    them (see :func:`widewright.sources.object_store.object_store_settings`).
    """
    uri = uri or fresh_location(spark, "object_store_round_trip")
    df = _master(spark, tables_dir)
    write_parquet(df, uri, "overwrite", inputs=[table_path(tables_dir, "master_agreements")])
    return read_parquet(spark, uri, MASTER_AGREEMENTS)


AGREEMENTS_DECLARED_SCAN_SQL = """
SELECT c_mast_agrem_refer, n_applic_infq::BIGINT AS n_applic_infq, c_act_type, d_crdt_committee_aprv,
       NULL::VARCHAR AS l_comment
FROM master_agreements
"""

AGREEMENTS_APPROVED_IN_YEAR_SQL = """
SELECT * FROM master_agreements
WHERE d_crdt_committee_aprv >= DATE '2021-01-01' AND d_crdt_committee_aprv < DATE '2022-01-01'
"""

FIRST_AGREEMENTS_SQL = """
SELECT * FROM master_agreements
ORDER BY c_mast_agrem_refer NULLS LAST, n_applic_infq NULLS LAST, c_act_type NULLS LAST,
         d_crdt_committee_aprv NULLS LAST, cenmes NULLS LAST, l_mast_agrem_name NULLS LAST,
         c_act_mng_stg NULLS LAST, n_mast_agrem_vali_per NULLS LAST
LIMIT 20
"""

AGREEMENT_STAGE_LOOKUP_INLINE_SQL = """
SELECT m.c_mast_agrem_refer, m.n_applic_infq, m.c_act_mng_stg, l.stage_label
FROM master_agreements m
LEFT JOIN (VALUES ('OPEN', 'Open'), ('DONE', 'Done'), ('CLOSED', 'Closed'), ('PENDING', 'Pending'))
  AS l(stage, stage_label) ON l.stage = m.c_act_mng_stg
"""


def _not_null_sql(column: str) -> str:
    return (
        f"SELECT 'expect_column_values_to_not_be_null' AS rule, '{column}' AS column_name, "
        f"count(*)::BIGINT AS element_count, 0::BIGINT AS missing_count, "
        f"count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS unexpected_count, "
        f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {column} IS NULL) / count(*) END::DOUBLE "
        f"AS unexpected_percent, count(*) FILTER (WHERE {column} IS NULL) = 0 AS success FROM master_agreements"
    )


AGREEMENT_NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(_not_null_sql(c) for c in AGREEMENT_COLUMNS)

APPROVAL_DATE_RANGE_CHECK_SQL = """
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE d_crdt_committee_aprv IS NULL) AS m,
         count(*) FILTER (WHERE d_crdt_committee_aprv < DATE '2021-01-01'
                             OR d_crdt_committee_aprv > DATE '2021-12-31') AS u
  FROM master_agreements)
SELECT 'expect_column_values_to_be_between' AS rule, 'd_crdt_committee_aprv' AS column_name,
       n::BIGINT AS element_count, m::BIGINT AS missing_count, u::BIGINT AS unexpected_count,
       CASE WHEN n - m > 0 THEN 100.0 * u / (n - m) END::DOUBLE AS unexpected_percent,
       u <= 0 * (n - m) AS success
FROM t
"""

AGREEMENT_QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE c_mast_agrem_refer IS NULL) AS u1,
         count(*) FILTER (WHERE d_crdt_committee_aprv IS NULL) AS u2,
         count(*) FILTER (WHERE d_crdt_committee_aprv < DATE '2005-01-01'
                             OR d_crdt_committee_aprv > DATE '2023-12-31') AS u3,
         count(*) FILTER (WHERE n_mast_agrem_vali_per IS NULL) AS m4,
         count(*) FILTER (WHERE n_mast_agrem_vali_per < 1 OR n_mast_agrem_vali_per > 480) AS u4
  FROM master_agreements),
r AS (
  SELECT 'not_null' AS rule, 'c_mast_agrem_refer' AS column_name, n, 0 AS m, u1 AS u, 0.0 AS tol FROM t
  UNION ALL SELECT 'not_null', 'd_crdt_committee_aprv', n, 0, u2, 0.05 FROM t
  UNION ALL SELECT 'between', 'd_crdt_committee_aprv', n, u2, u3, 0.0 FROM t
  UNION ALL SELECT 'between', 'n_mast_agrem_vali_per', n, m4, u4, 0.0 FROM t)
SELECT rule, column_name, n::BIGINT AS element_count, m::BIGINT AS missing_count,
       u::BIGINT AS unexpected_count,
       CASE WHEN n - m > 0 THEN 100.0 * u / (n - m) END::DOUBLE AS unexpected_percent,
       u <= tol * (n - m) AS success
FROM r
"""

AGREEMENT_QUARANTINE_SQL = """
WITH f AS (
  SELECT *, list_filter([
      CASE WHEN c_act_type IS NULL OR trim(c_act_type) = '' THEN 'type_missing' END,
      CASE WHEN d_crdt_committee_aprv IS NULL THEN 'date_missing' END,
      CASE WHEN n_mast_agrem_vali_per IS NULL OR n_mast_agrem_vali_per NOT BETWEEN 1 AND 480
           THEN 'period_out_of_range' END,
      CASE WHEN c_mast_agrem_refer IS NULL OR trim(c_mast_agrem_refer) = '' THEN 'ref_missing' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM master_agreements)
SELECT c_act_type, d_crdt_committee_aprv, cenmes, l_mast_agrem_name, c_act_mng_stg, c_mast_agrem_refer,
       n_applic_infq, n_mast_agrem_vali_per, list_sort(failed) AS failed_rules
FROM f WHERE len(failed) > 0
"""

AGREEMENTS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM master_agreements"

DUPLICATE_AGREEMENT_REFERS_SQL = """
SELECT c_mast_agrem_refer, count(*)::BIGINT AS n_versions, count(DISTINCT n_applic_infq)::BIGINT AS n_applications
FROM (SELECT DISTINCT * FROM master_agreements WHERE c_mast_agrem_refer IS NOT NULL)
GROUP BY c_mast_agrem_refer HAVING count(*) >= 2
"""

STAGE_COUNTS_NORMALIZED_SQL = """
SELECT upper(trim(c_act_mng_stg)) AS stage,
       count(DISTINCT CASE WHEN c_mast_agrem_refer IS NOT NULL
                           THEN (n_applic_infq, c_mast_agrem_refer) END)::BIGINT AS n_agreements,
       count(*)::BIGINT AS n_rows
FROM (SELECT DISTINCT * FROM master_agreements)
GROUP BY 1
"""

AGREEMENT_EXPIRY_BY_YEAR_SQL = """
SELECT year(d_crdt_committee_aprv + to_months(n_mast_agrem_vali_per))::INTEGER AS expiry_year,
       count(DISTINCT (n_applic_infq, c_mast_agrem_refer))::BIGINT AS n_agreements
FROM master_agreements
WHERE d_crdt_committee_aprv IS NOT NULL AND n_mast_agrem_vali_per IS NOT NULL AND c_mast_agrem_refer IS NOT NULL
GROUP BY 1
"""

APPROVALS_RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT upper(trim(c_act_type)) AS act_type, date_trunc('month', d_crdt_committee_aprv)::DATE AS approval_month,
         count(*)::BIGINT AS n_approved
  FROM (SELECT DISTINCT * FROM master_agreements WHERE d_crdt_committee_aprv IS NOT NULL)
  GROUP BY 1, 2)
SELECT act_type, approval_month, n_approved,
       sum(n_approved) OVER (PARTITION BY act_type ORDER BY approval_month)::BIGINT AS running_total
FROM m
"""

STAGE_MIX_BY_APPROVAL_YEAR_SQL = """
WITH d AS (
  SELECT year(d_crdt_committee_aprv)::INTEGER AS approval_year, upper(trim(c_act_mng_stg)) AS s
  FROM (SELECT DISTINCT * FROM master_agreements WHERE d_crdt_committee_aprv IS NOT NULL))
SELECT approval_year,
       count(*) FILTER (WHERE s = 'OPEN')::BIGINT AS open,
       count(*) FILTER (WHERE s = 'DONE')::BIGINT AS done,
       count(*) FILTER (WHERE s = 'PENDING')::BIGINT AS pending,
       count(*) FILTER (WHERE s = 'CLOSED')::BIGINT AS closed,
       count(*) FILTER (WHERE s = 'DEFAULT')::BIGINT AS "default",
       count(*) FILTER (WHERE s = 'RESTRUCT')::BIGINT AS restruct,
       count(*) FILTER (WHERE s = 'CANCELLED')::BIGINT AS cancelled,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('OPEN','DONE','PENDING','CLOSED','DEFAULT','RESTRUCT','CANCELLED'))::BIGINT AS other
FROM d GROUP BY approval_year
"""

OBJECT_STORE_ROUND_TRIP_SQL = "SELECT * FROM master_agreements"


OPEN_STAGES = ("OPEN", "PENDING")


def agreements_overdue_open(spark: SparkSession, tables_dir: str, on: str = "2023-12-31") -> DataFrame:
    """Agreements still open or pending although their validity ended before date ``on``, per activity type.

    Over distinct rows with an approval date, a validity period and a
    reference; the validity ends at the approval date plus the period in
    months.  Stage and activity type are compared trimmed and upper-cased.
    ``n_agreements`` counts distinct (application, reference), ``n_rows``
    distinct rows.
    """
    d = F.lit(dt.date.fromisoformat(on))
    rows = _master(spark, tables_dir).distinct().where(
        F.col("d_crdt_committee_aprv").isNotNull()
        & F.col("n_mast_agrem_vali_per").isNotNull()
        & F.col("c_mast_agrem_refer").isNotNull()
        & code("c_act_mng_stg").isin(*OPEN_STAGES)
        & (F.add_months("d_crdt_committee_aprv", F.col("n_mast_agrem_vali_per")) < d)
    )
    return rows.groupBy(code("c_act_type").alias("act_type")).agg(
        F.countDistinct("n_applic_infq", "c_mast_agrem_refer").alias("n_agreements"),
        F.count(F.lit(1)).alias("n_rows"),
    )


AGREEMENTS_OVERDUE_OPEN_SQL = """
SELECT upper(trim(c_act_type)) AS act_type,
       count(DISTINCT (n_applic_infq, c_mast_agrem_refer))::BIGINT AS n_agreements,
       count(*)::BIGINT AS n_rows
FROM (SELECT DISTINCT * FROM master_agreements)
WHERE d_crdt_committee_aprv IS NOT NULL AND n_mast_agrem_vali_per IS NOT NULL AND c_mast_agrem_refer IS NOT NULL
  AND upper(trim(c_act_mng_stg)) IN ('OPEN', 'PENDING')
  AND d_crdt_committee_aprv + to_months(n_mast_agrem_vali_per) < DATE '2023-12-31'
GROUP BY 1
"""

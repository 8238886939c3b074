"""Jobs over agreement amounts: totals, orphans, cross-application matches, rankings, sketches, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widewright.functions.text import code
from widewright.operators.joins import broadcast_if_small
from widewright.operators.sketches import frequent_values, quantiles
from widewright.session import fresh_location, stored_copy
from widewright.sources.tables import load_table

EXACT = "decimal(38,0)"


def _amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "agreement_amounts")


def agreement_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and exact sums of original amounts and shares per (reference, amount code)."""
    a = _amounts(spark, tables_dir)
    return a.groupBy("c_mast_agrem_refer", code("c_m").alias("code")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("m_orig").cast(EXACT)).alias("total_m_orig"),
        F.sum(F.col("m_orig_shar").cast(EXACT)).alias("total_m_orig_shar"),
    )


def orphan_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount rows whose reference matches no agreement in any application."""
    refs = load_table(spark, tables_dir, "master_agreements").select("c_mast_agrem_refer")
    a = _amounts(spark, tables_dir).where(F.col("c_mast_agrem_refer").isNotNull())
    return a.join(refs, "c_mast_agrem_refer", "left_anti").select(*a.columns)


def amounts_cross_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(amount, agreement) pairs of the reference-only join whose applications differ, per application pair.

    Both sides are first counted per (reference, application); pairs are the
    products of those counts, so a reference holding many rows is one row on
    each side of the join.
    """
    a = (
        _amounts(spark, tables_dir).where(F.col("c_mast_agrem_refer").isNotNull())
        .groupBy("c_mast_agrem_refer", F.col("n_applic_infq").alias("amount_applic"))
        .agg(F.count(F.lit(1)).alias("n_a"))
    )
    m = (
        load_table(spark, tables_dir, "master_agreements").where(F.col("c_mast_agrem_refer").isNotNull())
        .groupBy("c_mast_agrem_refer", F.col("n_applic_infq").alias("agreement_applic"))
        .agg(F.count(F.lit(1)).alias("n_m"))
    )
    pairs = a.join(m, "c_mast_agrem_refer").where(
        F.col("amount_applic").isNull() | ~F.col("amount_applic").eqNullSafe(F.col("agreement_applic"))
    )
    return pairs.groupBy("amount_applic", "agreement_applic").agg(
        F.sum(F.col("n_a") * F.col("n_m")).alias("n_pairs")
    )


def top_agreements_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` references with the largest total original amount (ties by reference)."""
    totals = (
        _amounts(spark, tables_dir).where(F.col("c_mast_agrem_refer").isNotNull())
        .groupBy("c_mast_agrem_refer")
        .agg(F.sum(F.col("m_orig").cast(EXACT)).alias("total_m_orig"))
        .where(F.col("total_m_orig").isNotNull())
    )
    order = [F.col("total_m_orig").desc(), F.col("c_mast_agrem_refer").asc()]
    top = totals.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    return top.withColumn("amount_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def amount_quantiles_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of original amounts per code."""
    q = quantiles(
        _amounts(spark, tables_dir).withColumn("code", code("c_m")),
        ["code"], "m_orig", [0.5, 0.9, 0.99], ["p50", "p90", "p99"],
    )
    return q.select("code", F.col("n").alias("n_amounts"), "p50", "p90", "p99")


def frequent_agreement_refs(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """References holding at least ``min_share`` of the amount rows (NULL counts as a value)."""
    f = frequent_values(_amounts(spark, tables_dir), "c_mast_agrem_refer", min_share)
    return f.select("c_mast_agrem_refer", F.col("n_rows").alias("n_rows_approx"))


def amount_outlier_scores(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each amount within its (amount code, activity type) group.

    The model is fitted on the data: per group, the median and the median
    absolute deviation (MAD) of the signed log amount ``sign(m) * ln(1 + |m|)``,
    both from mergeable quantile sketches.  ``score = |y - median| / (1.4826 *
    MAD)``; a group with MAD 0 scores 0 for its median value and is flagged
    otherwise.  ``is_outlier`` marks scores above ``threshold``.  The activity
    type is that of the agreement with the amount's own application and
    reference (the smallest normalized type when an agreement has several).

    The amounts joined to their activity type are written once under the
    shared folder and read by the three passes (median, deviation, scoring),
    so the shuffle join with the agreements runs once.
    """
    amounts = _amounts(spark, tables_dir)
    # Written before the join, so that adaptive execution can split an agreement with very many amounts.
    types = stored_copy(
        load_table(spark, tables_dir, "master_agreements")
        .groupBy("n_applic_infq", "c_mast_agrem_refer")
        .agg(F.min(code("c_act_type")).alias("act_type")),
        "agreement_types",
    )
    m = F.col("m_orig")
    y = F.signum(m) * F.log1p(F.abs(m))
    enriched = fresh_location(spark, "amounts_with_type")
    (
        amounts.join(types, ["n_applic_infq", "c_mast_agrem_refer"], "left")
        .select(*amounts.columns, code("c_m").alias("code"), "act_type")
        .withColumn("__y", y)
        .write.parquet(enriched)
    )
    rows = spark.read.parquet(enriched)
    group = ["code", "act_type"]
    centre = rows.where(F.col("__y").isNotNull()).groupBy(*group).agg(
        F.percentile_approx("__y", 0.5, 10_000).alias("__median")
    )
    centre = broadcast_if_small(centre)
    with_centre = rows.alias("r").join(
        centre.alias("c"), [F.col(f"r.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group], "left"
    ).select("r.*", "c.__median")
    spread = with_centre.where(F.col("__y").isNotNull()).groupBy(*group).agg(
        F.first("__median").alias("__median"),
        F.percentile_approx(F.abs(F.col("__y") - F.col("__median")), 0.5, 10_000).alias("__mad"),
    )
    spread = broadcast_if_small(spread)
    scored = rows.alias("r").join(
        spread.alias("s"), [F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}")) for g in group], "left"
    )
    dist = F.abs(F.col("r.__y") - F.col("s.__median"))
    score = (
        F.when(F.col("r.__y").isNull(), F.lit(None).cast("double"))
        .when(F.col("s.__mad") > 0, dist / (F.lit(1.4826) * F.col("s.__mad")))
        .when(dist == 0, F.lit(0.0))
        .otherwise(F.lit(float("inf")))
    )
    return scored.select(
        *[F.col(f"r.{c}").alias(c) for c in amounts.columns],
        F.col("r.code").alias("code"),
        F.col("r.act_type").alias("act_type"),
        score.alias("score"),
        (score > F.lit(threshold)).alias("is_outlier"),
    )


AGREEMENT_AMOUNT_TOTALS_SQL = """
SELECT c_mast_agrem_refer, upper(trim(c_m)) AS code, count(*)::BIGINT AS n_rows,
       sum(m_orig)::DECIMAL(38,0) AS total_m_orig, sum(m_orig_shar)::DECIMAL(38,0) AS total_m_orig_shar
FROM agreement_amounts GROUP BY 1, 2
"""

ORPHAN_AMOUNTS_SQL = """
SELECT * FROM agreement_amounts a
WHERE a.c_mast_agrem_refer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM master_agreements m WHERE m.c_mast_agrem_refer = a.c_mast_agrem_refer)
"""

AMOUNTS_CROSS_APPLICATION_SQL = """
SELECT a.n_applic_infq AS amount_applic, m.n_applic_infq AS agreement_applic, count(*)::BIGINT AS n_pairs
FROM agreement_amounts a JOIN master_agreements m ON a.c_mast_agrem_refer = m.c_mast_agrem_refer
WHERE a.n_applic_infq IS NULL OR a.n_applic_infq IS DISTINCT FROM m.n_applic_infq
GROUP BY 1, 2
"""

TOP_AGREEMENTS_BY_AMOUNT_SQL = """
SELECT c_mast_agrem_refer, total_m_orig,
       row_number() OVER (ORDER BY total_m_orig DESC, c_mast_agrem_refer)::INTEGER AS amount_rank
FROM (SELECT c_mast_agrem_refer, sum(m_orig)::DECIMAL(38,0) AS total_m_orig
      FROM agreement_amounts WHERE c_mast_agrem_refer IS NOT NULL
      GROUP BY 1 HAVING sum(m_orig) IS NOT NULL)
ORDER BY total_m_orig DESC, c_mast_agrem_refer LIMIT 10
"""


INT32_MAX = 2**31 - 1


def amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious amount rows per (amount code, application), all counted in one pass.

    ``n_null_amount``: no original amount; ``n_negative``: negative amount;
    ``n_share_above_amount``: share larger than the amount; ``n_above_int32``:
    amount too large for a 32-bit integer (a sign of a unit or type error
    upstream).  ``n_rows`` counts all rows, repeats included.
    """
    m, share = F.col("m_orig"), F.col("m_orig_shar")
    return _amounts(spark, tables_dir).groupBy(code("c_m").alias("code"), "n_applic_infq").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(m.isNull()).alias("n_null_amount"),
        F.count_if(m < 0).alias("n_negative"),
        F.count_if(share > m).alias("n_share_above_amount"),
        F.count_if(m > F.lit(INT32_MAX)).alias("n_above_int32"),
    )


AMOUNT_ANOMALIES_SQL = """
SELECT upper(trim(c_m)) AS code, n_applic_infq, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE m_orig IS NULL)::BIGINT AS n_null_amount,
       count(*) FILTER (WHERE m_orig < 0)::BIGINT AS n_negative,
       count(*) FILTER (WHERE m_orig_shar > m_orig)::BIGINT AS n_share_above_amount,
       count(*) FILTER (WHERE m_orig > 2147483647)::BIGINT AS n_above_int32
FROM agreement_amounts GROUP BY 1, 2
"""

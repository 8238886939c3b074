"""Agreements as nested records, for consumers that read one agreement at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widewright.operators.joins import broadcast_if_small
from widewright.operators.versions import current_roles
from widewright.plans.agreements import ACT_TYPE_KEYS, AMOUNT_KEYS, CURRENT_ROLES_SQL, ROLE_KEYS
from widewright.sources.tables import load_tables


def agreement_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per distinct agreement row, with lists of its labels, current roles and amounts.

    The wide table repeats an agreement for every pair of a role and an amount;
    here each list is reduced on its own before it is joined.  Amounts are
    summed per code first, so an agreement with very many amount rows adds one
    entry per code.  A list without matches is empty.
    """
    tables = load_tables(spark, tables_dir)
    labels = (
        tables["activity_types"].where(F.col("l_act_type").isNotNull())
        .groupBy(*ACT_TYPE_KEYS).agg(F.sort_array(F.collect_set("l_act_type")).alias("labels"))
    )
    role = F.struct("c_role", "c_part_refer", "d_str_actr_agrem", "d_end_actr_agrem")
    roles = current_roles(tables["agreement_roles"]).groupBy(*ROLE_KEYS).agg(F.sort_array(F.collect_list(role)).alias("roles"))
    amounts = (
        tables["agreement_amounts"].where(F.col("c_mast_agrem_refer").isNotNull())
        .groupBy(*AMOUNT_KEYS, "c_m")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("m_orig").cast("decimal(38,0)")).alias("total_m_orig"))
        .groupBy(*AMOUNT_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("c_m", "n_rows", "total_m_orig"))).alias("amounts"))
    )
    agreements = tables["master_agreements"]
    joined = (
        agreements.distinct().join(broadcast_if_small(labels), ACT_TYPE_KEYS, "left")
        .join(roles, ROLE_KEYS, "left").join(amounts, AMOUNT_KEYS, "left")
    )
    return joined.select(
        *agreements.columns, *[F.coalesce(c, F.array().cast(joined.schema[c].dataType)).alias(c) for c in ("labels", "roles", "amounts")]
    )


# Reference SQL (DuckDB): one nested record per distinct agreement.
AGREEMENT_DOCUMENTS_SQL = f"""
WITH labels AS (
  SELECT c_act_type, n_applic_infq, list(DISTINCT l_act_type ORDER BY l_act_type) AS labels
  FROM activity_types WHERE l_act_type IS NOT NULL GROUP BY ALL),
roles AS (
  SELECT n_applic_infq, c_mast_agrem_refer,
         list(struct_pack(c_role := c_role, c_part_refer := c_part_refer, d_str_actr_agrem := d_str_actr_agrem,
                          d_end_actr_agrem := d_end_actr_agrem) ORDER BY c_role, c_part_refer) AS roles
  FROM ({CURRENT_ROLES_SQL}) GROUP BY ALL),
sums AS (
  SELECT c_mast_agrem_refer, c_m, count(*)::BIGINT AS n_rows, sum(m_orig)::DECIMAL(38,0) AS total_m_orig
  FROM agreement_amounts GROUP BY ALL),
amounts AS (
  SELECT c_mast_agrem_refer,
         list(struct_pack(c_m := c_m, n_rows := n_rows, total_m_orig := total_m_orig) ORDER BY c_m NULLS FIRST) AS amounts
  FROM sums GROUP BY ALL)
SELECT m.c_act_type, m.d_crdt_committee_aprv, m.cenmes, m.l_mast_agrem_name, m.c_act_mng_stg, m.c_mast_agrem_refer,
       m.n_applic_infq, m.n_mast_agrem_vali_per,
       coalesce(l.labels, []) AS labels, coalesce(r.roles, []) AS roles, coalesce(a.amounts, []) AS amounts
FROM (SELECT DISTINCT * FROM master_agreements) m
LEFT JOIN labels l ON l.c_act_type = m.c_act_type AND l.n_applic_infq = m.n_applic_infq
LEFT JOIN roles r ON r.n_applic_infq = m.n_applic_infq AND r.c_mast_agrem_refer = m.c_mast_agrem_refer
LEFT JOIN amounts a ON a.c_mast_agrem_refer = m.c_mast_agrem_refer
"""

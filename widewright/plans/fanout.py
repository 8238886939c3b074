"""Where the wide agreement table loses matches and multiplies rows, join by join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widewright.operators.versions import keys_present
from widewright.plans.agreements import ACT_TYPE_KEYS, AMOUNT_KEYS, PARTY_KEYS, ROLE_KEYS
from widewright.session import fresh_location, table_path
from widewright.sources.tables import load_tables


def wide_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join of the wide table: rows before, rows without a match, most matches of one row, rows after.

    The joins are never carried out.  Rows that agree in all keys still needed
    are one row with their number ``n``, and each joined table is reduced to the
    number ``k`` of its rows per key, so a hot key is one row on both sides.
    Every step is written once and read by its summary and by the next step.
    """
    tables = load_tables(spark, tables_dir)
    tables["third_parties"] = tables["third_parties"].withColumnRenamed("c_thir_part_refer", "c_part_refer")
    work = fresh_location(spark, "join_fanout")
    summaries = []
    after = F.col("n") * F.coalesce("k", F.lit(1))

    def matched(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
        counts = tables[table].where(keys_present(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("k"))
        path = table_path(work, table)
        rows.join(counts, keys, "left").write.parquet(path)
        joined = spark.read.parquet(path)
        summaries.append(joined.agg(
            F.lit(len(summaries) + 1).alias("step"),
            F.lit(table).alias("joined_table"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("rows_unmatched"),
            F.coalesce(F.max("k"), F.lit(0)).alias("max_matches"),
            F.coalesce(F.sum(after), F.lit(0)).alias("rows_out"),
        ))
        return joined

    rows = tables["master_agreements"].groupBy("c_act_type", *ROLE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    rows = matched(rows, "activity_types", ACT_TYPE_KEYS).groupBy(*ROLE_KEYS).agg(F.sum(after).alias("n"))
    holders = tables["agreement_roles"].groupBy(*ROLE_KEYS, "c_part_refer").agg(F.count(F.lit(1)).alias("k"))
    rows = matched(rows, "agreement_roles", ROLE_KEYS).drop("k").join(holders, ROLE_KEYS, "left")
    rows = rows.select(*ROLE_KEYS, "c_part_refer", after.alias("n"))
    rows = matched(rows, "agreement_amounts", AMOUNT_KEYS).groupBy(*PARTY_KEYS).agg(F.sum(after).alias("n"))
    matched(rows, "third_parties", PARTY_KEYS)
    return reduce(DataFrame.unionByName, summaries)


# Reference SQL (DuckDB): the joins carried out one after the other.
WIDE_JOIN_FANOUT_SQL = """
WITH a AS (SELECT c_act_type, n_applic_infq, count(*) AS k FROM activity_types GROUP BY ALL),
r AS (SELECT n_applic_infq, c_mast_agrem_refer, count(*) AS k FROM agreement_roles GROUP BY ALL),
x AS (SELECT c_mast_agrem_refer, count(*) AS k FROM agreement_amounts GROUP BY ALL),
t AS (SELECT n_applic_infq, c_thir_part_refer AS c_part_refer, count(*) AS k FROM third_parties GROUP BY ALL),
j1 AS (SELECT m.* FROM master_agreements m LEFT JOIN activity_types USING (c_act_type, n_applic_infq)),
j2 AS (SELECT j1.*, c_part_refer FROM j1 LEFT JOIN agreement_roles USING (n_applic_infq, c_mast_agrem_refer)),
j3 AS (SELECT j2.* FROM j2 LEFT JOIN agreement_amounts USING (c_mast_agrem_refer)),
s AS (
  SELECT 1 AS step, 'activity_types' AS joined_table, k FROM master_agreements LEFT JOIN a USING (c_act_type, n_applic_infq)
  UNION ALL SELECT 2, 'agreement_roles', k FROM j1 LEFT JOIN r USING (n_applic_infq, c_mast_agrem_refer)
  UNION ALL SELECT 3, 'agreement_amounts', k FROM j2 LEFT JOIN x USING (c_mast_agrem_refer)
  UNION ALL SELECT 4, 'third_parties', k FROM j3 LEFT JOIN t USING (n_applic_infq, c_part_refer))
SELECT step, joined_table, count(*) AS rows_in, count(*) - count(k) AS rows_unmatched,
       coalesce(max(k), 0) AS max_matches, sum(coalesce(k, 1))::BIGINT AS rows_out
FROM s GROUP BY step, joined_table
"""

"""The wide agreement table from inputs stored in buckets by agreement reference.

Joining roles and amounts to the agreements shuffles all three tables by
reference, in every build.  Stored in buckets, they are shuffled once: later
builds join bucket to bucket.  Roles are stored with the names of their parties,
which need another key.

A bucket can't be split, so references with very many rows, and agreements
without one, are stored apart and joined by the salted join of
:mod:`widewright.operators.joins`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widewright.operators.joins import HOT_SHARE, broadcast_if_small, left_join_left_wins
from widewright.plans.agreements import ACT_TYPE_KEYS, AMOUNT_KEYS, HOT_AMOUNT_ROWS, PARTY_KEYS, ROLE_KEYS, WIDE_COLUMNS, parties_by_key
from widewright.session import fresh_location, stored_copy
from widewright.sources.tables import load_tables

REFERENCE = AMOUNT_KEYS[0]
BUCKETED = ("master_agreements", "agreement_roles", "agreement_amounts")


def _crowded_references(tables: dict[str, DataFrame], hot_rows: int) -> DataFrame:
    """References with more than ``hot_rows`` rows, and a fixed share of all, in any table: a few thousand at most."""
    found = None
    for name in BUCKETED:
        least = max(hot_rows, int(tables[name].count() * HOT_SHARE))
        counts = tables[name].where(F.col(REFERENCE).isNotNull()).groupBy(REFERENCE).agg(F.count(F.lit(1)).alias("n"))
        hot = counts.where(F.col("n") > least).select(REFERENCE)
        found = hot if found is None else found.union(hot)
    return stored_copy(found.distinct(), "crowded_references")


def store_in_buckets(tables: dict[str, DataFrame], prefix: str, location: str, buckets: int = 64,
                     hot_rows: int = HOT_AMOUNT_ROWS) -> None:
    """Store agreements, roles and amounts as the catalog tables ``<prefix>_<name>``, in buckets by reference.

    ``<prefix>_<name>_apart`` holds the rows of crowded references and those
    without a reference.  Choose ``buckets`` so that one fits in a task's memory.
    """
    crowded = F.broadcast(_crowded_references(tables, hot_rows).withColumn("crowded", F.lit(True)))
    named = left_join_left_wins(tables["agreement_roles"], parties_by_key(tables["third_parties"]), PARTY_KEYS, skew_safe=True)
    for name, rows in (tables | {"agreement_roles": named}).items():
        if name not in BUCKETED:
            continue
        marked = rows.join(crowded, REFERENCE, "left")
        apart = F.col("crowded").isNotNull() | F.col(REFERENCE).isNull()
        dealt = marked.where(~apart).select(*rows.columns).repartition(buckets, REFERENCE)
        dealt.write.bucketBy(buckets, REFERENCE).option("path", f"{location}/{name}").saveAsTable(f"{prefix}_{name}")
        marked.where(apart).select(*rows.columns).write.option("path", f"{location}/{name}_apart").saveAsTable(f"{prefix}_{name}_apart")


def join_buckets(spark: SparkSession, prefix: str, types: DataFrame) -> DataFrame:
    """The wide rows of the agreements stored in buckets, without a shuffle."""
    agreements, roles, amounts = (spark.table(f"{prefix}_{name}") for name in BUCKETED)
    roles = roles.withColumnsRenamed({REFERENCE: "role_reference", "n_applic_infq": "role_application"})
    # As an equality, the application would be part of the join's key, and the buckets are by reference alone.
    same_application = (F.col("n_applic_infq") >= F.col("role_application")) & (F.col("n_applic_infq") <= F.col("role_application"))
    amounts = amounts.drop("n_applic_infq").withColumnRenamed(REFERENCE, "amount_reference")
    return (
        left_join_left_wins(agreements, types, ACT_TYPE_KEYS)
        .join(roles, (F.col(REFERENCE) == F.col("role_reference")) & same_application, "left")
        .join(amounts, F.col(REFERENCE) == F.col("amount_reference"), "left")
        .select(*WIDE_COLUMNS)
    )


def build_from_buckets(spark: SparkSession, prefix: str, activity_types: DataFrame) -> DataFrame:
    """The wide table from stored buckets and the rows stored apart."""
    types = broadcast_if_small(activity_types)
    agreements, roles, amounts = (spark.table(f"{prefix}_{name}_apart") for name in BUCKETED)
    apart = left_join_left_wins(agreements, types, ACT_TYPE_KEYS)
    for side, keys in ((roles, ROLE_KEYS), (amounts, AMOUNT_KEYS)):
        apart = left_join_left_wins(apart, side, keys, skew_safe=True)
    return join_buckets(spark, prefix, types).unionByName(apart.select(*WIDE_COLUMNS))


def wide_table_from_buckets(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Store the inputs in buckets by agreement reference and build the wide table from them."""
    tables = load_tables(spark, tables_dir)
    prefix = f"wide_{uuid.uuid4().hex}"
    store_in_buckets(tables, prefix, fresh_location(spark, "wide_buckets"), buckets)
    return build_from_buckets(spark, prefix, tables["activity_types"])

"""Declared schemas of the input tables and a loader that applies them.

Parquet binds a declared schema to stored columns by name, ignoring case, so
the lower-case stored names match the upper-case names of the original source
schemas.  Declaring the schema pins types (a stored INT read as BIGINT widens;
a type that cannot be read fails at scan time) and lets Catalyst prune columns
before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from widewright.session import table_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Agreements: one row per agreement and application.
MASTER_AGREEMENTS = _schema(
    ("c_act_type", StringType()),
    ("d_crdt_committee_aprv", DateType()),
    ("cenmes", IntegerType()),
    ("l_mast_agrem_name", StringType()),
    ("c_act_mng_stg", StringType()),
    ("c_mast_agrem_refer", StringType()),
    ("n_applic_infq", IntegerType()),
    ("n_mast_agrem_vali_per", IntegerType()),
)

# Activity-type labels per application.
ACTIVITY_TYPES = _schema(
    ("c_act_type", StringType()),
    ("l_act_type", StringType()),
    ("n_applic_infq", IntegerType()),
)

# Party roles on agreements, one snapshot per month end.
AGREEMENT_ROLES = _schema(
    ("n_applic_infq", IntegerType()),
    ("c_mast_agrem_refer", StringType()),
    ("c_part_refer", StringType()),
    ("c_role", StringType()),
    ("d_str_actr_agrem", DateType()),
    ("d_end_actr_agrem", DateType()),
    ("eventdate", DateType()),
)

# Amounts per agreement.
AGREEMENT_AMOUNTS = _schema(
    ("c_m", StringType()),
    ("m_orig", LongType()),
    ("m_orig_shar", LongType()),
    ("c_mast_agrem_refer", StringType()),
    ("n_applic_infq", IntegerType()),
)

# Party names per application.
THIRD_PARTIES = _schema(
    ("c_thir_part_refer", StringType()),
    ("l_thir_part_name", StringType()),
    ("n_applic_infq", IntegerType()),
)

RECEIPTS = _schema(
    ("id", LongType()),
    ("date", DateType()),
    ("amount", IntegerType()),
    ("city", StringType()),
)

SHOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("customer_country", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", StringType()),
)

RISK_REASON_LINES = _schema(
    ("eventdate", DateType()),
    ("sig", StringType()),
    ("line", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "master_agreements": MASTER_AGREEMENTS,
    "activity_types": ACTIVITY_TYPES,
    "agreement_roles": AGREEMENT_ROLES,
    "agreement_amounts": AGREEMENT_AMOUNTS,
    "third_parties": THIRD_PARTIES,
    "receipts": RECEIPTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "risk_reason_lines": RISK_REASON_LINES,
}

AGREEMENT_TABLES = (
    "master_agreements",
    "activity_types",
    "agreement_roles",
    "agreement_amounts",
    "third_parties",
)

ALL_TABLES = tuple(SCHEMAS)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir`` through its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, names=AGREEMENT_TABLES) -> dict[str, DataFrame]:
    return {name: load_table(spark, tables_dir, name) for name in names}

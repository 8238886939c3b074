"""File audits: inferred column types and missing values of CSV extracts, and a date window."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widewright.operators.quality import between, validate
from widewright.sources.readers import read_csv

# Quotes are doubled inside a quoted field, which may span lines.
CSV_DIALECT = {"escape": '"', "multiLine": "true"}

BETWEEN_RULE = "expect_column_values_to_be_between"


def audit_file(
    spark: SparkSession,
    path: str,
    column: str,
    lo: str,
    hi: str,
    *,
    mostly=1,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """One report row for ``column`` of the CSV files at ``path`` against the inclusive window [lo, hi].

    With ``schema`` the file binds by position to the declared columns;
    without, names come from the header and types are inferred (one extra
    pass over the file).  ``options`` go to the CSV reader.
    """
    df = read_csv(spark, path, schema, infer=schema is None, **options)
    return validate(df, [between(column, lo, hi, mostly, BETWEEN_RULE)])


def column_types(df: DataFrame) -> DataFrame:
    """Per text column of ``df``: ``column_name, inferred_type, n_rows, n_missing``, all from one pass.

    The type is the first of INT, BIGINT, DATE and STRING that every non-empty
    field fits.  Surrounding white space makes a field text, and so does the
    word null; a column without any value is STRING.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, inferred_type string, n_rows long, n_missing long")
    totals, rows = [F.count(F.lit(1)).alias("n")], []
    for i, name in enumerate(df.columns):
        field = F.col("`" + name.replace("`", "``") + "`")
        value = F.when(field != "", field)
        whole, day = value.rlike(r"^[+-]?[0-9]+\z"), value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        totals += [
            F.count(value).alias(f"filled{i}"),
            F.count_if(whole & value.try_cast("int").isNotNull()).alias(f"int{i}"),
            F.count_if(whole & value.try_cast("bigint").isNotNull()).alias(f"bigint{i}"),
            F.count_if(day & value.try_cast("date").isNotNull()).alias(f"date{i}"),
        ]
        filled = F.col(f"filled{i}")
        kind = F.when(filled == 0, "STRING")
        for type_name in ("int", "bigint", "date"):
            kind = kind.when(F.col(f"{type_name}{i}") == filled, type_name.upper())
        rows.append(F.struct(
            F.lit(name).alias("column_name"), kind.otherwise("STRING").alias("inferred_type"),
            F.col("n").alias("n_rows"), (F.col("n") - filled).alias("n_missing"),
        ))
    return df.agg(*totals).select(F.inline(F.array(*rows)))


def audit_files(
    spark: SparkSession, files: dict[str, str], output: str, *, dated: str, column: str, lo: str, hi: str
) -> DataFrame:
    """Types and missing values of every column of several CSV files, read without a declared schema.

    ``files`` maps a table name to the location of its files.  The check that
    ``column`` of the table ``dated`` lies in [lo, hi] is written to ``output``
    as Parquet; a failing check is reported there and never stops the job.
    """
    audit_file(spark, files[dated], column, lo, hi, **CSV_DIALECT).write.parquet(output)
    reports = [
        column_types(read_csv(spark, path, **CSV_DIALECT)).select(F.lit(name).alias("table_name"), "*")
        for name, path in files.items()
    ]
    return reduce(DataFrame.unionByName, reports)

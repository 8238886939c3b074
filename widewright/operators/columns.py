"""Projection, renaming, casting and per-column transforms that keep column positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep the listed columns in that order; duplicate rows stay."""
    return df.select(*columns)


def drop(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    return df.drop(*columns)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in place; a name that is absent is ignored."""
    return df.withColumnsRenamed(dict(mapping))


def cast(df: DataFrame, types: Mapping[str, DataType | str], *, lenient: bool = False) -> DataFrame:
    """Replace columns by their cast, keeping names and positions.

    Strict casts raise on unreadable values under ANSI mode; ``lenient=True``
    turns them into NULL instead.
    """
    return df.withColumns(
        {name: (F.col(name).try_cast(t) if lenient else F.col(name).cast(t)) for name, t in types.items()}
    )


def with_year(df: DataFrame, name: str, date_column: str) -> DataFrame:
    """Append (or replace) an INT column holding the calendar year of ``date_column``."""
    return df.withColumn(name, F.year(F.col(date_column)))


def upper(df: DataFrame, name: str) -> DataFrame:
    """Upper-case a text column in place (full Unicode mapping, same in every locale)."""
    return df.withColumn(name, F.upper(F.col(name)))

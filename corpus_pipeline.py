"""Prepare a document table for language-model training, stage by stage.

Every stage takes what its predecessor kept and returns a table with the same
columns; the last one adds token ids.  Each result is written as Parquet and
read back before the next stage, so a stage can be rerun alone.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widewright.llm.decontamination import remove_passages
from widewright.llm.languages import UNDETERMINED, identify, train
from widewright.llm.near_duplicates import drop_near_duplicates
from widewright.llm.personal_data import mask_personal_data
from widewright.llm.pieces import encode_pieces
from widewright.session import fresh_location, table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The columns of documents that the stages work with.
_USED = ("doc_id", "text", "lang", "n_chars")


def _keeps_columns(stage: Stage) -> Stage:
    """Hide all other columns from ``stage`` under plain names, so that it can't mistake or overwrite one.

    A column that the stage adds replaces one of the same name.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {c if c in _USED else f"carried_{i}": c for i, c in enumerate(docs.columns)}
        result = stage(spark, docs.toDF(*names), tables_dir)
        added = {c.lower() for c in result.columns if c not in names}
        kept = [c for c in result.columns if names.get(c, c) == c or names[c].lower() not in added]
        return result.select(*kept).toDF(*[names.get(c, c) for c in kept])
    return run


@_keeps_columns
def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str, min_known: float = 0.3) -> DataFrame:
    """Drop texts without letters, and those in none of the table's languages, however many a text mixes.

    A text is in none of them when the labelled texts teach less than
    ``min_known`` of its letter features.  With fewer than two languages to tell
    apart, every text with letters is kept.
    """
    field = train(docs)
    if field is None or len(field.languages) < 2:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, field, known="__known")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("__known") >= min_known)).select(*docs.columns)


@_keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@_keeps_columns
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return remove_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


@_keeps_columns
def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


@_keeps_columns
def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's piece ids with their byte spans."""
    return encode_pieces(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_identifiers),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the session's shared folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    work = fresh_location(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs

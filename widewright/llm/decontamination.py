"""Find and remove passages of benchmark items in training documents, with Spark SQL functions only.

An item's passage is any ten consecutive words of it, or the whole item when
it is shorter.  A document holds a passage only if it also holds some shorter
run of words of it at a position that is a multiple of a fixed stride, so only
every fifth position is hashed and looked up in the set of the benchmark's
runs.  Around each hit the words themselves are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widewright.llm.batches import all_columns
from widewright.session import table_path

WINDOW = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # every ASCII character but letters and digits
_BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters (A-Z lower-cased) and non-ASCII characters; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, f"[{_BETWEEN}]+"), "")


def _run(parts: Column, start: Column, length: Column) -> Column:
    """Hash of the word run at ``start`` that stands for passages of ``length`` words."""
    return F.xxhash64(length, F.slice(parts, start, F.floor(length / 2).cast("int") + 1))


def _runs(w: Column, length: int) -> Column:
    """The runs of a document that stand for passages of ``length`` words, with the words of those passages."""
    step, size = -(-length // 2), F.size(w)

    def entry(i: Column) -> Column:
        first = F.greatest(i - step + 1, F.lit(1))
        around = F.array_join(F.slice(w, first, i - first + length), " ")
        return F.struct(F.lit(length).alias("length"), first.alias("first"), _run(w, i, F.lit(length)).alias("run"), around.alias("around"))

    places = F.sequence(F.lit(1), F.greatest(size - length + step, F.lit(1)), F.lit(step))
    return F.transform(F.when(size >= length, places).otherwise(F.array().cast("array<int>")), entry)


def _sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """Send a table to every task if it is small; Spark joins larger ones by shuffling."""
    most = _BROADCAST_BYTES // row_bytes
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def passages(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct passages of all items: ``item, length, passage``, the words joined by spaces."""
    size = F.size("w")
    split = items.select(F.col(key).alias("item"), words(F.col(text)).alias("w")).where(size > 0)
    starts = F.sequence(F.lit(1), F.greatest(size - WINDOW + 1, F.lit(1)))
    return split.select("item", F.least(size, F.lit(WINDOW)).alias("length"), "w", F.explode(starts).alias("at")).select(
        "item", "length", F.array_join(F.slice("w", F.col("at"), F.col("length")), " ").alias("passage")
    ).distinct()


def passage_hits(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document the words that lie in benchmark passages and the items they belong to.

    Returns ``key, n_words, hits, items``: ``hits`` are word positions from 1,
    ``items`` the item keys as sorted text.  A text without words, or NULL, has
    none; repeated items count as one.  ``key`` must be unique.
    """
    known = passages(items, item_key, item_text)
    lengths = [r[0] for r in known.select("length").distinct().collect()]  # at most WINDOW values
    parts = F.split("passage", " ")
    steps = F.sequence(F.lit(1), F.ceil(F.col("length") / 2).cast("int"))
    runs = known.select(F.explode(F.transform(steps, lambda i: _run(parts, i, F.col("length")))).alias("run")).distinct()
    split = docs.select(F.col(key).alias("doc"), words(F.col(text)).alias("w"))
    size = F.size("w")
    # One entry without a run carries the number of words, so a single pass over the texts is enough.
    entries = [F.array(F.struct(
        F.lit(0).alias("length"), F.lit(0).alias("first"), F.xxhash64("doc").alias("run"), F.lit("").alias("around")
    ))]
    entries += [_runs(F.col("w"), n) for n in lengths]
    scanned = split.select("doc", size.alias("n_words"), F.explode(F.concat(*entries)).alias("e")).select("doc", "n_words", "e.*")
    marked = _sized(runs, 16).withColumn("in_set", F.lit(True))
    scanned = scanned.join(marked, "run", "left").where("length = 0 OR in_set")
    near = F.split("around", " ")
    inside = scanned.select(
        "doc", "n_words", "length", "first", near.alias("near"),
        F.explode(F.sequence(F.lit(1), F.greatest(F.size(near) - F.col("length") + 1, F.lit(1)))).alias("at"),
    ).select(
        "doc", "n_words", "length", (F.col("first") + F.col("at") - 1).alias("start"),
        F.array_join(F.slice("near", F.col("at"), F.col("length")), " ").alias("passage"),
    )
    hits = inside.join(_sized(known.withColumn("in_item", F.lit(True)), 256), ["length", "passage"], "left")
    hits = hits.where("length = 0 OR in_item")
    covered = F.when(F.col("length") > 0, F.sequence("start", F.col("start") + F.col("length") - 1))
    found = hits.groupBy("doc").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(covered)))).alias("hits"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    return found.withColumnRenamed("doc", key)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those within benchmark passages, and the items that these come from."""
    docs, items = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    n_hit = F.size("hits").cast("long")
    return passage_hits(docs, items).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def remove_passages(docs: DataFrame, items: DataFrame, *, whole_documents: bool = True, key: str = "doc_id", text: str = "text", **names: str) -> DataFrame:
    """Drop the documents that hold benchmark passages, or only the words of these passages.

    With ``whole_documents=False`` a contaminated text loses the words within
    passages and what separates them from the next word.
    """
    found = passage_hits(docs, items, key=key, text=text, **names).where(F.size("hits") > 0).select(key, F.col("hits").alias("__hits"))
    if whole_documents:
        return docs.join(found, key, "left_anti").select(*all_columns(docs))
    start = F.regexp_extract(text, f"^[{_BETWEEN}]*", 0)
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"[^{_BETWEEN}]+[{_BETWEEN}]*"), F.lit(0))
    left = F.concat(start, F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("__hits", i + 1)), ""))
    return docs.join(found, key, "left").withColumn(text, F.when(F.col("__hits").isNull(), F.col(text)).otherwise(left)).select(*all_columns(docs))

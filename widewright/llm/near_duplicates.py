"""Group near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Documents are compared by their sets of word shingles.  Each document gets two
small collections of partial keys, each a hash of three minhashes; a table key
combines one partial key of either collection.  ``n`` partial keys on each side
so give ``n * n`` tables for ``6 * n`` minhashes instead of ``6 * n * n``.  Two
documents become candidates when they share a table key, and are linked when
their full sets are similar enough.

Steps that keep large groups cheap and whole:

* documents with equal sets are one class, represented by its smallest id, so
  exact copies are never compared;
* first every representative is compared with the smallest id that it shares a
  key with, and linked ones are joined into groups;
* then all candidates that still lie in different groups are compared, so no
  link between two groups is missed; documents that have too many shingles of
  their own to be similar to any other are left out, and so are pairs whose
  parity bits prove that their sets differ too much;
* candidates of a crowded key are compared only where they share one of their
  rarest shingles, which similar sets always do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from widewright.llm.batches import all_columns, lists, map_texts, word_hashes
from widewright.operators.graph import connected_components
from widewright.session import fresh_location, table_path

_ROWS = 3  # minhashes in a partial key
_MISS = 1e-3  # chance that a pair at exactly the threshold shares no table key
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PARITY_WORDS = 16  # 64-bit words of parity bits that a set is summed up in
_CROWD = 1024  # candidates outside a key's largest group up to which comparing them costs less than exploding their sets


def partial_keys(percent: int) -> int:
    """Partial keys needed on each side so that pairs at the threshold are found but for ``_MISS``."""
    match, n = (percent / 100) ** _ROWS, 1
    while match < 1 and 2 * (1 - match) ** n > _MISS:
        n += 1
    return n


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and the size of each set.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    rolled = np.full(max(len(hashes), 1), words, np.uint64)
    for i in range(words):
        part = hashes[i:]
        rolled[:len(part)] = (rolled[:len(part)] ^ part) * _MIX
        rolled[:len(part)] ^= rolled[:len(part)] >> np.uint64(31)
    sets, start = [], 0
    for n in counts.tolist():
        if n >= words:
            sets.append(np.unique(rolled[start:start + n - words + 1]))
        elif n:
            whole = hashlib.blake2b(hashes[start:start + n].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
        start += n
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def parity_bits(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1,024 bits per set, each telling whether an odd number of the set's shingles fall on it.

    A shingle that two sets share changes a bit of both, so the bits of two
    sets differ in at most as many places as there are shingles in only one.
    """
    bits = 64 * _PARITY_WORDS
    places = np.repeat(np.arange(len(sizes)) * bits, sizes) + (flat >> np.uint64(40)).astype(np.int64) % bits
    places, counts = np.unique(places, return_counts=True)
    odd = places[counts % 2 == 1]
    out = np.zeros(len(sizes) * _PARITY_WORDS, np.uint64)
    if len(odd):
        cells, starts = np.unique(odd // 64, return_index=True)
        out[cells] = np.bitwise_or.reduceat(np.uint64(1) << (odd % 64).astype(np.uint64), starts)
    return out


def signatures(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: the size of its shingle set, a digest of the set, and both collections of partial keys."""
    n = partial_keys(percent)
    factors = np.random.default_rng(11).integers(1, 1 << 63, 2 * n * _ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(texts: pa.Array) -> list[pa.Array]:
        flat, sizes = shingle_sets(texts, words)
        ends = np.cumsum(sizes)
        digests = [
            hashlib.blake2b(flat[b - s:b].tobytes(), digest_size=16).digest() if s else None
            for s, b in zip(sizes.tolist(), ends.tolist(), strict=True)
        ]
        full = sizes > 0
        keys = np.zeros((int(full.sum()), 2 * n), np.uint64)
        for i, factor in enumerate(factors if full.any() else ()):
            least = np.minimum.reduceat(flat * factor, (ends - sizes)[full])
            keys[:, i // _ROWS] = (keys[:, i // _ROWS] ^ least) * _MIX
            keys[:, i // _ROWS] ^= keys[:, i // _ROWS] >> np.uint64(31)
        return [
            pa.array(sizes), pa.array(digests, pa.binary()),
            *(lists(keys[:, a:a + n].ravel().view(np.int64), full * n, pa.int64()) for a in (0, n)),
        ]

    fields = [
        StructField("n_shingles", LongType()), StructField("set_digest", BinaryType()),
        StructField("left_keys", ArrayType(LongType())), StructField("right_keys", ArrayType(LongType())),
    ]
    return map_texts(docs.select(F.col(key).cast("long").alias("id"), text), run, fields, text=text, keep=["id"])


def sets_of(ids: DataFrame, docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids`` as ``id, shingles, parity``."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi")

    def run(batch: pa.Array) -> list[pa.Array]:
        flat, sizes = shingle_sets(batch, words)
        parity = lists(parity_bits(flat, sizes).view(np.int64), np.full(len(sizes), _PARITY_WORDS), pa.int64())
        return [lists(flat.view(np.int64), sizes, pa.int64()), parity]

    fields = [StructField(name, ArrayType(LongType())) for name in ("shingles", "parity")]
    return map_texts(texts, run, fields, keep=["id"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose full sets reach ``percent`` per cent Jaccard similarity."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    alike = 100 * shared >= percent * (F.size("x") + F.size("y") - shared)
    return pairs.join(first, "a").join(second, "b").where(alike).select("a", "b")


def linkable(sets: DataFrame, percent: int) -> DataFrame:
    """Those sets that could be similar enough to another one: ``id, parity, size, common``.

    ``common`` counts the shingles that some other set holds too.  No
    intersection can be larger, so a set with too few can be linked with nothing.
    """
    lone = (
        sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n = 1")
        .groupBy("id").agg(F.count(F.lit(1)).alias("lone"))
    )
    size = F.size("shingles")
    common = size - F.coalesce("lone", F.lit(0))
    return (
        sets.join(lone, "id", "left").select("id", "parity", size.alias("size"), common.alias("common"))
        .where(100 * F.col("common") >= percent * F.col("size"))
    )


def pairs_between_groups(rows: DataFrame, key: str, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share ``key`` and whose sizes and parity bits allow a link.

    ``largest`` names the largest group under each key; its members only meet the others, never one another.
    """
    left = rows.withColumn("inside", F.col("component") == F.col("largest"))
    right = left.where("NOT inside").select(
        key, F.explode(F.array(F.lit(True), F.lit(False))).alias("inside"),
        *[F.col(c).alias(f"{c}_b") for c in ("id", "component", "size", "common", "parity")],
    )
    most = F.least("common", "common_b")  # shared shingles at most
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(_PARITY_WORDS))
    return (
        left.join(right, [key, "inside"]).where("component <> component_b AND (inside OR id < id_b)")
        .where(100 * most >= percent * (F.col("size") + F.col("size_b") - most))
        .where((100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("size_b")))
        .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"))
    )


def rare_shingles(members: DataFrame, sets: DataFrame, percent: int, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The shingles by which ``members`` (id, component) need to be compared: ``id, shingle, largest``.

    Two similar sets share at least ``percent`` per cent of the larger one, so
    with all shingles in one order, rarest first, they share one among the first
    ``size - percent * size / 100 + 1`` of each.  Shingles of a single group are
    left out; ``largest`` is the group that holds a shingle most often.
    """
    held = written(sets.join(members, "id").select("id", "component", F.explode("shingles").alias("shingle")), "held")
    spread = written(
        held.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "component")).alias("most")
        ).select("shingle", "n", "groups", F.col("most.component").alias("largest")), "spread",
    )
    ranked = held.join(spread, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle", "groups", "largest"))).alias("all"))
    needed = F.size("all") - F.ceil(F.size("all") * percent / 100).cast("int") + 1
    return ranked.select("id", F.explode(F.slice("all", F.lit(1), needed)).alias("rare")).where("rare.groups > 1").select("id", "rare.shingle", "rare.largest")


def near_duplicate_groups(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of every document: ``id, n_shingles, component_id``, the smallest id reachable through links.

    ``key`` must be unique and integer.  NULL texts and texts without words are
    linked with nothing.  Intermediate tables go to the session's shared folder.
    """
    spark = docs.sparkSession
    work = fresh_location(spark, "near_duplicates")
    names = iter(range(1000))

    def written(df: DataFrame, name: str) -> DataFrame:
        path = f"{work}/{next(names)}-{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    signed = written(signatures(docs, key, text, words, percent), "signatures")
    classes = written(
        signed.where("n_shingles > 0").groupBy("set_digest").agg(
            F.min("id").alias("id"), F.min_by(F.struct("left_keys", "right_keys"), "id").alias("keys")
        ), "classes",
    )
    tables = (
        classes.select("id", F.posexplode("keys.left_keys").alias("i", "x"), "keys.right_keys")
        .select("id", "i", "x", F.posexplode("right_keys").alias("j", "y"))
        .select("id", F.xxhash64("i", "x", "j", "y").alias("table_key"))
    )
    shared = tables.groupBy("table_key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = written(tables.join(written(shared.select("table_key", "first"), "shared"), "table_key"), "buckets")

    nearest = buckets.groupBy("id").agg(F.min("first").alias("first")).where("first < id")
    pairs = written(nearest.select(F.col("first").alias("a"), F.col("id").alias("b")), "first_pairs")
    sets = written(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, key, text, words), "sets")
    links = written(confirmed(pairs, sets, percent), "first_links")
    groups = _grouped(buckets.select("id").distinct(), links)

    labelled = written(buckets.join(groups, "id").select("table_key", "id", "component"), "labelled")
    open_keys = written(
        labelled.groupBy("table_key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
        .where("x < y").select("table_key"), "open",
    )
    open_ids = written(labelled.join(open_keys, "table_key"), "open_buckets")
    sets = written(sets_of(open_ids.select("id").distinct(), docs, key, text, words), "open_sets")
    able = written(linkable(sets, percent), "linkable")
    left = written(open_ids.join(able, "id"), "candidates")
    largest = F.max(F.struct("n", "component")).alias("most")
    keys = written(
        left.groupBy("table_key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("table_key").agg(F.sum("n").alias("n"), largest)
        .select("table_key", F.col("most.component").alias("largest"), (F.col("n") - F.col("most.n")).alias("others")).where("others > 0"), "keys",
    )
    crowded = keys.where(F.col("others") > _CROWD).select("table_key")
    rest = pairs_between_groups(left.join(keys.where(F.col("others") <= _CROWD), "table_key"), "table_key", percent)
    if not crowded.isEmpty():
        ids = left.join(crowded, "table_key", "left_semi").select("id", "component").distinct()
        members = written(ids.join(able, "id"), "members")
        rare = rare_shingles(members.select("id", "component"), sets, percent, written)
        rest = rest.unionByName(pairs_between_groups(written(rare.join(members, "id"), "rare"), "shingle", percent))
    rest = rest.distinct().join(pairs, ["a", "b"], "left_anti")
    more = written(confirmed(written(rest, "more_pairs"), sets, percent), "more_links")
    if not more.isEmpty():
        groups = _grouped(buckets.select("id").distinct(), links.unionByName(more))

    owners = written(
        classes.join(groups, "id", "left").select("set_digest", F.coalesce("component", "id").alias("component")), "owners"
    )
    return signed.join(owners, "set_digest", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _grouped(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Groups of ids joined by links; the smaller end of a link serves as the hub of both."""
    edges = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("hub"))
    return connected_components(ids.select(F.col("id").alias("node")), edges).withColumnRenamed("node", "id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles, and the one of each to keep."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    groups = near_duplicate_groups(docs, words=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest key.

    Of rows with the same key one is kept.  Rows without a key are all kept and
    compared with none.
    """
    keyed = _one_per_key(docs.where(F.col(key).isNotNull()), key)
    groups = near_duplicate_groups(keyed, key=key, text=text, words=words, percent=percent)
    kept = groups.where("id = component_id").select(F.col("id").alias(key))
    return keyed.join(kept, key, "left_semi").select(*all_columns(docs)).unionByName(docs.where(F.col(key).isNull()))


def _one_per_key(docs: DataFrame, key: str) -> DataFrame:
    """Of rows with the same key, the one with the smallest hash."""
    repeated = docs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    if repeated.isEmpty():
        return docs
    chosen = F.min_by(F.struct(*all_columns(docs)), F.xxhash64(*all_columns(docs))).alias("row")
    one = docs.join(repeated, key, "left_semi").groupBy(key).agg(chosen).select("row.*")
    return docs.join(repeated, key, "left_anti").select(*all_columns(docs)).unionByName(one)

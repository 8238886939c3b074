"""Exact top-k inner-product search, pruned by vector length.

Vectors are taken in rounds of descending length, each about as large as all
before it.  The longest vectors give every query a score that its k-th best
can't fall below, and each round raises it.  A query takes part in a round only
if the round's lengths can still reach that score.  Vectors of a round are dealt
into blocks of bounded size.  Within a block, vectors are rotated so that the
first coordinates carry most of their length (by a singular value decomposition
of a sample); the product of the first coordinates plus the product of the
remaining lengths bounds a score from above (Cauchy-Schwarz), and only vectors
whose bound reaches the query's score so far are multiplied in full, in exact
integer arithmetic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widewright.session import fresh_location, table_path

_BLOCK = 4096  # vectors in a block of a small table, on average
_BLOCK_BYTES = 16 << 20  # the most that a block of a large table holds, on average
_LEADING = 16  # rotated coordinates that are multiplied first
_TOGETHER = 64  # queries that are multiplied with a block at once
_EXACT = 2.0**53  # up to here doubles hold every integer


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all rows of ``b``; results beyond 64 bits are clipped."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= _EXACT:
        whole = [[int(x) for x in row] for row in (*a, *b)]
        exact = np.array(whole, object)
        products = exact[:len(a)] @ exact[len(a):].T
        return np.array([[max(1 - 2**63, min(2**63 - 1, x)) for x in row] for row in products], np.int64).reshape(len(a), len(b))
    return (a @ b.T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids, without the query's own id."""
    order = np.lexsort((ids, -scores))[: k + 1]
    return order[ids[order] != own][:k]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _floor(x: Column) -> Column:
    """The floor as a double: floor() itself returns 64-bit integers, which large components overflow."""
    near = F.rint(x)
    return F.when(near > x, near - 1).otherwise(near)


def top_inner_products(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0, queries: Column | None = None, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    Components become ``floor(scale * x)``.  Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller id, and a query with fewer candidates has
    fewer rows.  ``queries`` selects the query rows, all by default.  Vectors
    that are NULL, empty, or hold NULL or non-finite components take no part;
    vectors are compared with those of equal length only.  ``key`` must be unique.
    """
    spark, work = vectors.sparkSession, fresh_location(vectors.sparkSession, "inner_products")
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf"))
    )
    whole = vectors.where(usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(x, lambda c: _floor(c * scale)).alias("v"),
        F.coalesce(queries, F.lit(False)).alias("asks") if queries is not None else F.lit(True).alias("asks"),
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))
    measured = whole.withColumn("length", length).withColumn("size", F.size("v")).withColumn(
        "band", F.floor(F.log2(F.greatest("length", F.lit(1e-3))) * 8).cast("int")
    )
    measured.write.parquet(f"{work}/vectors")
    measured = spark.read.parquet(f"{work}/vectors")
    # At most a few thousand bands exist for each vector size, whatever the number of vectors.
    bands = measured.groupBy("size", "band").agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("n")).collect()
    results = None
    for size in sorted({b.size for b in bands}):
        held = [Band(b.band, b.longest, b.n) for b in bands if b.size == size]
        part = _search(measured.where(F.col("size") == size), size, held, k, f"{work}/{size}")
        results = part if results is None else results.unionByName(part)
    if results is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return results.select("query_id", "rank", "vec_id", "score")


class Band(NamedTuple):
    """Vectors of similar length: number of the band, greatest length, number of vectors."""

    band: int
    longest: float
    n: int


def rounds(bands: list[Band]) -> list[list[Band]]:
    """Bands by descending length in rounds; a round ends once it holds as many vectors as all rounds before it."""
    found, before, now = [[]], _BLOCK, 0
    for band in sorted(bands, reverse=True):
        if now >= before:
            found.append([])
            before, now = before + now, 0
        found[-1].append(band)
        now += band.n
    return found


def _search(vectors: DataFrame, size: int, bands: list[Band], k: int, work: str) -> DataFrame:
    """The top k among vectors of one size, as ``query_id, rank, vec_id, score``."""
    spark = vectors.sparkSession
    # One block of the longest vectors goes to every task; it also gives the rotation.
    head = vectors.orderBy(F.desc("length"), "id").select("id", "v").limit(_BLOCK).toPandas()
    head_ids, head_vectors = head["id"].to_numpy(np.int64), np.array(head["v"].tolist(), np.float64)
    rotation = np.linalg.svd(head_vectors / max(1.0, np.abs(head_vectors).max()), full_matrices=False)[2].T[:, :_LEADING]
    shared = spark.sparkContext.broadcast((head_ids, head_vectors, rotation))

    def first_scores(batches):
        ids, block, _ = shared.value
        for batch in batches:
            if not len(batch):
                continue
            floors = []
            for own, row in zip(batch.column(0).to_pylist(), dot(_matrix(batch.column(1)), block), strict=True):
                others = np.sort(row[ids != own])
                floors.append(int(others[-k]) if len(others) >= k else -2**63)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors, pa.int64())], names=["id", "v", "length", "floor"])

    asked = vectors.where("asks").select("id", "v", "length").mapInArrow(first_scores, "id long, v array<double>, length double, floor long")
    asked.write.parquet(f"{work}/queries")
    asked = spark.read.parquet(f"{work}/queries")
    block = max(_BLOCK, min(_BLOCK_BYTES // (8 * size), sum(b.n for b in bands) // 16))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            rotation = shared.value[2]
            ids, v = candidates["id"].to_numpy(), _matrix(candidates["v"].combine_chunks())
            q_ids, q, floors = queries["id"].to_numpy(), _matrix(queries["v"].combine_chunks()), queries["floor"].to_numpy()
            order = np.argsort(-np.einsum("ij,ij->i", v, v), kind="stable")
            ids, v = ids[order], v[order]
            v_first, q_first = v @ rotation, q @ rotation
            rest = [np.sqrt(np.maximum((x * x).sum(1) - (y * y).sum(1), 0)) for x, y in ((v, v_first), (q, q_first))]
            scale = np.sqrt((v * v).sum(1).max() * (q * q).sum(1))
            for at in range(0, len(q), _TOGETHER):
                part = slice(at, at + _TOGETHER)
                bound = q_first[part] @ v_first.T + np.outer(rest[1][part], rest[0]) + 1e-7 * (1 + scale[part, None])
                near = np.flatnonzero((bound >= floors[part, None]).any(0))
                for i, scores in enumerate(dot(q[part], v[near]), at):
                    reach = np.flatnonzero(scores >= floors[i])
                    chosen = reach[best(scores[reach], ids[near[reach]], q_ids[i], k)]
                    out["query_id"].append(np.full(len(chosen), q_ids[i]))
                    out["vec_id"].append(ids[near[chosen]])
                    out["score"].append(scores[chosen])
        return pa.table({n: pa.array(np.concatenate(c) if c else [], pa.int64()) for n, c in out.items()})

    schema, tops = "query_id long, vec_id long, score long", None
    for number, part in enumerate(rounds(bands)):
        longest, blocks = max(b.longest for b in part), -(-sum(b.n for b in part) // block)
        active = asked.where(F.col("length") * longest * (1 + 1e-9) >= F.col("floor"))
        count = -(-active.count() // block)
        if not count:
            break  # nor can any shorter vector reach a query's score
        # Every group of queries meets every block of the round.
        sent = active.select(
            "id", "v", "floor", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        )
        held = vectors.where(F.col("band").between(min(b.band for b in part), max(b.band for b in part))).select(
            "id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("in_block"),
            F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("for_group"),
        )
        found = sent.groupBy("block", "group").cogroup(held.groupBy("in_block", "for_group")).applyInArrow(compare, schema)
        found = found if tops is None else found.unionByName(tops.drop("rank"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        found.withColumn("rank", rank).where(F.col("rank") <= k).write.parquet(f"{work}/top{number}")
        tops = spark.read.parquet(f"{work}/top{number}")
        reached = tops.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
        active.join(reached, "id", "left").select("id", "v", "length", F.greatest("floor", "reached").alias("floor")).write.parquet(f"{work}/queries{number}")
        asked = spark.read.parquet(f"{work}/queries{number}")
    return spark.createDataFrame([], f"{schema}, rank int") if tops is None else tops


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all other embeddings."""
    return top_inner_products(spark.read.parquet(table_path(tables_dir, "embeddings")), queries=F.col("vec_id") % 20 == 0)

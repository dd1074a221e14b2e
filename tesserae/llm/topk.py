"""Exact search for the largest inner products with candidates in buckets of similar length.

A product is the two lengths times a cosine, so a bucket of short vectors needs a high cosine to
beat what longer ones reached.  The longest bucket is searched first; the scores it gives become a
cosine threshold for each query and bucket.  Where lengths alone rule most candidates out, the rest
is cut off by length; elsewhere, the largest coordinates are multiplied first and bound what the
others can add.  Candidates that remain are multiplied in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.metric_join import usable
from tesserae.llm.tables import broadcast_if_small, cut_lineage


def _best(queries: np.ndarray, ids: np.ndarray, found: np.ndarray, k: int, held: np.ndarray):
    """Rows of the ``k`` best per query among ``held`` candidates; ties go to the smaller id."""
    out = []
    for i in range(len(queries)):
        at = np.flatnonzero(held[i])
        if len(at) > k:
            least = np.partition(found[i, at], len(at) - k)[len(at) - k]
            at = at[found[i, at] >= least]
        order = np.lexsort((ids[at], -found[i, at]))[:k]
        out.append((i, at[order]))
    return out


def _search(asked: DataFrame, bucketed: DataFrame, k: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the best of every bucket part for every query that may find some there."""

    def look(key, left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        q, p = (np.array(t.column("v").to_pylist(), float) for t in (left, right))
        q_row, p_row = (t.column("row").to_numpy() for t in (left, right))
        ids, least = right.column("id").to_numpy(), left.column("least").to_numpy(zero_copy_only=False).astype(float)
        length = np.linalg.norm(p, axis=1)
        order = np.argsort(-length, kind="stable")
        p, ids, p_row, length = p[order], ids[order], p_row[order], length[order]
        rows = []
        for at in range(0, len(q), 256):
            part, bound = q[at:at + 256], least[at:at + 256]
            own = np.linalg.norm(part, axis=1)
            # cosine that a candidate of this bucket needs at least
            local = bound / np.maximum(own * length[0], 1e-300)
            reach = length * own.max() >= bound.min() * (1 - 1e-12) - 1e-6
            n = len(p) if local.min() < 0 else int(reach.sum())
            if not n:
                continue
            if local.min() > 0.3 and part.shape[1] >= 16:  # coordinates first
                focus = np.argsort(-np.abs(part).sum(axis=0))[:part.shape[1] * 3 // 4]
                rest = np.setdiff1d(np.arange(part.shape[1]), focus)
                head = part[:, focus] @ p[:n, focus].T
                tail = np.linalg.norm(part[:, rest], axis=1)[:, None] * np.linalg.norm(p[:n, rest], axis=1)
                held = head + tail >= bound[:, None] - 1e-6
                score = head
                i, j = np.nonzero(held)
                score[i, j] += np.einsum("ij,ij->i", part[i][:, rest], p[j][:, rest])
            else:
                score, held = part @ p[:n].T, np.ones((len(part), n), bool)
            held &= (q_row[at:at + 256, None] != p_row[:n]) & (score >= bound[:, None])
            for i, best in _best(part, ids, score, k, held):
                rows.append((np.full(len(best), left.column("id")[at + i].as_py()), ids[best], score[i, best]))
        if not rows:
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        return pa.table({n: np.concatenate(c).astype(np.int64) for n, c in zip(names, zip(*rows))})

    return asked.groupBy("part", "slot").cogroup(bucketed.groupBy("part", "slot")).applyInArrow(
        lambda left, right: look(None, left, right), "query_id long, vec_id long, score long")


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
           embedding: str = "embedding", part_rows: int = 16_384, query_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best candidates for each row that ``is_query`` marks.

    Components are taken as ``floor(scale * x)``, the score is their integer inner product, and ties
    go to the smaller key.  Candidates are all rows but the query's own.  Vectors that are null,
    empty, or hold a null or non-finite component take no part, and only vectors of equal size are
    compared.  With fewer than ``k`` candidates, all are returned.  Rows that repeat a key are
    separate candidates.
    """
    steps = F.transform(usable(embedding), lambda x: F.floor(x * scale).cast("double"))
    given = vectors.withColumn("_asked", F.coalesce(is_query, F.lit(False)))
    read = given.select(F.col(key).cast("long").alias("id"), F.col("_asked").alias("asked"), steps.alias("v"))
    read = cut_lineage(read.where("v is not null and id is not null").withColumn("row", F.monotonically_increasing_id())
                       .withColumn("size", F.size("v"))
                       .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))
    # buckets of lengths within a factor of 2 ** (1 / 4), the longest first; large ones in parts
    read = read.withColumn("bucket", F.floor(-4 * F.log2(F.greatest("length", F.lit(1e-9)))).cast("int"))
    sizes = read.groupBy("size", "bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    sizes = sizes.withColumn("parts", F.ceil(F.col("n") / F.lit(part_rows)).cast("int"))
    order = Window.partitionBy("size").orderBy("bucket")
    # the first buckets that together hold more than k rows give every query its k first scores
    buckets = cut_lineage(sizes.withColumn("before", F.coalesce(F.sum("n").over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).withColumn("first", F.col("before") <= k))
    placed = read.join(buckets.select("size", "bucket", "parts", "first"), ["size", "bucket"])
    part = F.concat_ws("/", "size", "bucket", F.pmod(F.xxhash64("row"), "parts"))
    placed = cut_lineage(placed.select("id", "row", "v", "size", "first", part.alias("part")))

    asked = read.where("asked").select("id", "row", "v", "size", "length")
    slots = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("slot", F.pmod(F.xxhash64("row"), F.lit(slots)).cast("int"))
    slot = F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")

    def round_of(first: bool, known: DataFrame) -> DataFrame:
        parts = buckets.where(F.col("first") == first).select(
            "size", "longest", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.concat_ws(
                "/", "size", "bucket", i))).alias("part"))
        # a bucket whose longest vector cannot reach a query's k-th score is not searched for it
        pairs = known.join(broadcast_if_small(parts), "size").where(F.col("length") * F.col("longest") >= F.col("least") - 1e-6)
        there = placed.where(F.col("first") == first).select("id", "row", "v", "part", slot)
        return _search(pairs.select("id", "row", "v", "least", "part", "slot"), there, k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lowest = F.lit(-1e300)
    start = cut_lineage(round_of(True, asked.withColumn("least", lowest)))
    kth = start.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    known = asked.join(kth.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least")), "id", "left")
    more = round_of(False, known.withColumn("least", F.coalesce("least", lowest)))
    ranked = start.unionByName(more).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

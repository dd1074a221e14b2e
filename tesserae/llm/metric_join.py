"""Exact range join of vectors in a metric space cut into cells by pivots.

Angles between vectors are a metric.  Each vector lives in the cell of its nearest pivot; by the
triangle inequality it can only be close to a vector of another cell if that cell's pivot is hardly
farther away, and only to those cells is it copied.  Each cell then joins on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.components import connected_components
from tesserae.llm.tables import cut_lineage

#: Pairs that are compared at once, and copies of vectors that are handed on at once.
_PAIRS, _COPIES = 1 << 23, 1 << 15


def usable(embedding: str, vector_type: str = "array<double>"):
    """The vector as doubles, or null where it is null, empty or holds a null or non-finite component."""
    v = F.col(embedding).cast(vector_type)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine & (F.size(v) > 0), v)


def _pivots(vectors: DataFrame, n: int, sample: int = 2000) -> np.ndarray:
    """``n`` far-apart directions among at most ``sample`` vectors chosen by a hash of their id."""
    rows = vectors.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(sample).select("v").collect()
    points = np.array([r["v"] for r in rows])
    chosen, nearest = [0], points @ points[0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, points @ points[chosen[-1]])
    return points[chosen]


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def cosine_groups(vectors: DataFrame, cosine: float, key: str = "vec_id", embedding: str = "embedding",
                  label: str = "label", cell_rows: int = 32_768) -> DataFrame:
    """``(key, n_links, component_id)`` per row: other vectors linked directly, smallest key reachable.

    Two rows link when their labels are equal and not null, their vectors have the same length and
    their cosine in double precision is at least ``cosine``.  Rows whose vector or label is null,
    and zero or non-finite vectors, link with nothing.  Rows that repeat a key link as separate
    rows.

    There is one pivot per ``2 * cell_rows`` rows of the most frequent label.  Vectors without structure
    reach into every cell, so the copies of a row grow with the rows of its label over ``cell_rows``.
    Larger cells are compared in parts of that size.
    """
    v = F.col("v")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    read = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), usable(embedding).alias("v"))
    read = read.withColumn("row", F.monotonically_increasing_id())
    whole = cut_lineage(read.withColumn("norm", norm))
    valid = whole.where("label is not null and norm > 0 and norm < double('infinity') and v is not null")
    sized = valid.select("row", "id", "label", "norm", F.size("v").alias("size"), "v")
    # single precision is kept on the way to the comparison, which is in double precision
    kind = np.float32 if vectors.schema[embedding].dataType.elementType.typeName() == "float" else np.float64
    found = []
    for size, rows in sized.groupBy("size", "label").count().groupBy("size").agg(F.max("count")).collect():
        found.append(_cells(sized.where(F.col("size") == size), rows, float(np.arccos(cosine)), cell_rows, kind))
    if not found:
        return whole.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    cells = found[0]
    for more in found[1:]:
        cells = cells.unionByName(more)
    pairs = cut_lineage(_compare(cells, cosine, cell_rows, kind))
    counts = pairs.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    ids = whole.select("row", "id")
    edges = pairs.where("row <> near").select("row", "near").distinct()
    named = edges.join(ids, "row").select("near", F.col("id").alias("a")).join(
        ids.withColumnRenamed("row", "near"), "near").select("a", F.col("id").alias("b"))
    reach = connected_components(named)
    out = ids.join(counts, "row", "left").join(reach.withColumnRenamed("node", "id"), "id", "left")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component", "id").alias("component_id"))


def _cells(sized: DataFrame, rows: int, radius: float, cell_rows: int, kind: type) -> DataFrame:
    """``(label, size, cell, home, row, norm, v)``: every vector in its own cell and those it may reach into.

    ``rows`` is the number of rows of the most frequent label.
    """
    unit = sized.select("id", F.transform("v", lambda x: x / F.col("norm")).alias("v"))
    pivots = sized.sparkSession.sparkContext.broadcast(_pivots(unit, max(1, min(512, rows // cell_rows // 2))))
    slack = 1e-6  # rounding of the angles

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _COPIES // len(pivots.value))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            v = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1)
            angle = _angles(v / batch.column("norm").to_numpy()[:, None], pivots.value)
            home = angle.argmin(axis=1)
            reach = angle <= angle.min(axis=1, keepdims=True) + 2 * radius + slack
            at, cell = np.nonzero(reach)
            copied = batch.take(pa.array(at))
            packed = pa.array([x.tobytes() for x in v.astype(kind)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [copied.column("label"), copied.column("size"), pa.array(cell, pa.int32()), pa.array(home[at] == cell),
                 copied.column("row"), copied.column("norm"), packed.take(pa.array(at))],
                names=["label", "size", "cell", "home", "row", "norm", "v"])

    label = sized.schema["label"].dataType.simpleString()
    return sized.select("row", "label", "size", "norm", "v").mapInArrow(
        place, f"label {label}, size int, cell int, home boolean, row long, norm double, v binary")


def _compare(cells: DataFrame, cosine: float, part_rows: int, kind: type) -> DataFrame:
    """``(row, near, n_links)``: links of a row with the residents of a cell, and one row it is connected with.

    Crowded cells are cut into parts by a hash of the row; every pair of a part of all rows and a
    part of the residents is one group.
    """
    parts = F.ceil(F.count("*") / F.lit(part_rows)).cast("int")
    homes = F.ceil(F.count_if("home") / F.lit(part_rows)).cast("int")
    counted = cells.groupBy("label", "size", "cell").agg(parts.alias("parts"), homes.alias("homes")).where("homes > 0")
    split = cells.join(cut_lineage(counted), ["label", "size", "cell"])
    own, lives = (F.pmod(F.xxhash64("row"), n).cast("int") for n in ("parts", "homes"))
    # a row is looked up in each part of the residents; a resident is looked up by each part of the rows
    asked = split.withColumn("part", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)))
    asked = asked.withColumn("asks", F.lit(True)).withColumn("told", F.col("home") & (F.col("with") == lives))
    told = split.where("home and parts > 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    told = told.where(F.col("part") != own).withColumn("with", lives).withColumn("asks", F.lit(False)).withColumn("told", F.lit(True))
    both = asked.unionByName(told).select("label", "size", "cell", "part", "with", "asks", "told", "row", "norm", "v")

    def join(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        v = np.frombuffer(b"".join(table.column("v").to_pylist()), kind).reshape(-1, size)
        v = v / table.column("norm").to_numpy()[:, None]
        rows = table.column("row").to_numpy()
        asks, told = (np.flatnonzero(table.column(c).to_numpy()) for c in ("asks", "told"))
        links, near = np.zeros(len(asks), np.int64), np.arange(len(rows))

        def root(i):
            while near[i] != i:
                near[i] = i = near[near[i]]
            return i

        homes, step = v[told], max(1, _PAIRS // max(1, len(told)))
        for at in range(0, len(asks), step):
            mine = asks[at:at + step]
            close = (v[mine] @ homes.T >= cosine) & (rows[mine][:, None] != rows[told])
            links[at:at + step] = close.sum(axis=1)
            for i in np.flatnonzero(close.any(axis=1)):
                ends = near[told[close[i]]]
                ends = ends[:1] if (ends == ends[0]).all() else ends  # copies are mostly connected by then
                roots = {root(j) for j in set(ends.tolist())} | {root(mine[i])}
                least = min(roots)
                for r in roots:
                    near[r] = least
        ends = np.array([root(i) for i in range(len(rows))], np.int64)
        n = np.zeros(len(rows), np.int64)
        n[asks] = links
        kept = (n > 0) | (ends != np.arange(len(rows)))
        return pa.table({"row": rows[kept], "near": rows[ends[kept]], "n_links": n[kept]})

    return both.groupBy("label", "size", "cell", "part", "with").applyInArrow(join, "row long, near long, n_links long")

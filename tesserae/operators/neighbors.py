"""Nearest-neighbour graphs and fuzzy connectivities.

k nearest neighbours, per sample, without comparing every pair of bins:

1. bins are grouped into compact *tiles* of at most ``tile_size`` bins by k-d
   splits at approximate medians, so no task ever holds an unbounded group;
2. every tile gets its bounding box in all dimensions.  For tiles ``t`` and ``u``
   the box gap gives a lower bound and the far corners an upper bound on the
   distance of any pair of their bins;
3. ``R_t`` = the smallest upper bound at which tiles around ``t`` hold ``k`` bins,
   so every bin of ``t`` has its ``k`` nearest neighbours within ``R_t``;
4. exact mode compares ``t`` only with tiles whose lower bound is at most ``R_t``;
   approximate mode takes the tiles of smallest lower bound first and goes on, with four times
   as many bins per round, until a round changes few of the neighbours of ``t``;
5. tiles travel as one row each; up to eight sibling tiles and their partners are one ``cogroup``
   group, which emits only the ``k`` nearest, however many bins are equal, and a final ranking
   per bin keeps ``k``.

Correlation distance is computed as Euclidean distance between centred, unit
vectors (a monotone transform), and reported as ``1 - Pearson r``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import bounded_broadcast
from tesserae.session import cut_lineage, release

METRICS = ("euclidean", "manhattan", "correlation")

# Distances that agree when multiplied by this and rounded are ties.
_DIGITS = 1e9

_PAIRS = pa.schema([("sample", pa.string()), ("bin", pa.string()), ("neighbor", pa.string()), ("distance", pa.float64())])


def _prepare(vectors: DataFrame, metric: str) -> DataFrame:
    """Vectors used for search (``vec``) under the metric's geometry."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    if metric != "correlation":
        return vectors
    n = F.size("vec")
    mean = F.aggregate("vec", F.lit(0.0), lambda a, v: a + v) / n
    centred = F.transform("vec", lambda v: v - mean)
    norm = F.sqrt(F.aggregate(centred, F.lit(0.0), lambda a, v: a + v * v))
    unit = F.transform(centred, lambda v: F.when(norm > 0, v / norm).otherwise(F.lit(0.0)))
    return vectors.withColumn("vec", unit)


def _tiles(vectors: DataFrame, tile_size: int, seed: int, max_rounds: int = 200) -> DataFrame:
    """Add ``tile``: a k-d split of each sample's bins into compact tiles of at most ``tile_size``.

    Every round splits each tile that is still too large at the approximate median of
    one coordinate (dimensions taken in turn); values equal to the median go to either
    side by a hash of the bin, so every split makes progress.  A round is one aggregate
    per tile and one pass over the bins; the number of rounds grows with the logarithm
    of the largest sample.
    """
    tiled = cut_lineage(vectors.withColumn("tile", F.lit("t")))
    for depth in range(max_rounds):
        coord = F.col("vec")[F.pmod(F.lit(depth), F.size("vec"))]
        stats = tiled.groupBy("sample", "tile").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx(coord, 0.5, 1000).alias("m"))
        big = bounded_broadcast(stats.filter(F.col("n") > tile_size).select("sample", "tile", "m"))
        if big.limit(1).count() == 0:
            break
        side = (
            F.when(coord < F.col("m"), F.lit("0"))
            .when(coord > F.col("m"), F.lit("1"))
            .otherwise(F.pmod(F.xxhash64("bin", F.lit(seed), F.lit(depth)), F.lit(2)).cast("string"))
        )
        nxt = cut_lineage(
            tiled.join(big, ["sample", "tile"], "left")
            .withColumn("tile", F.when(F.col("m").isNull(), F.col("tile")).otherwise(F.concat("tile", side)))
            .drop("m")
        )
        release(tiled)
        tiled = nxt
    else:
        raise RuntimeError(f"bins are still in tiles of more than {tile_size} after {max_rounds} splits")
    return tiled


def _box_bounds(metric: str):
    """Column expressions for the lower and upper distance bound between two tile boxes."""
    lo_t, hi_t, lo_u, hi_u = F.col("t_lo"), F.col("t_hi"), F.col("u_lo"), F.col("u_hi")
    gaps = F.zip_with(F.arrays_zip(lo_t, hi_t), F.arrays_zip(lo_u, hi_u),
                      lambda a, b: F.greatest(F.lit(0.0), b["u_lo"] - a["t_hi"], a["t_lo"] - b["u_hi"]))
    spans = F.zip_with(F.arrays_zip(lo_t, hi_t), F.arrays_zip(lo_u, hi_u),
                       lambda a, b: F.greatest(b["u_hi"] - a["t_lo"], a["t_hi"] - b["u_lo"]))
    if metric == "manhattan":
        low = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g)
        high = F.aggregate(spans, F.lit(0.0), lambda s, g: s + g)
    else:
        low = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g))
        high = F.sqrt(F.aggregate(spans, F.lit(0.0), lambda s, g: s + g * g))
    return low, high


def _candidate_pairs(boxes: DataFrame, k: int, metric: str) -> DataFrame:
    """Tile pairs ``(t, u)`` that can hold neighbours, found without pairing every tile.

    A tile with at least ``k`` bins holds ``k`` neighbours of each of its bins within
    its own box diagonal ``R_t``, so only tiles whose box comes within ``R_t`` of it
    in every dimension matter; in particular in the first dimension.  Boxes are cut
    into cells of the first dimension (width about the median widened box) and joined
    on shared cells.  Tiles with fewer than ``k`` bins are paired with every tile of
    their sample.  The pairs found include every pair whose box bounds could matter.
    """
    ext = F.transform(F.arrays_zip("lo", "hi"), lambda z: z["hi"] - z["lo"])
    if metric == "manhattan":
        diag = F.aggregate(ext, F.lit(0.0), lambda a, v: a + v)
    else:
        diag = F.sqrt(F.aggregate(ext, F.lit(0.0), lambda a, v: a + v * v))
    b = boxes.select(
        "sample", "tile", "n", F.col("lo")[0].alias("lo0"), F.col("hi")[0].alias("hi0"),
        F.when(F.col("n") >= k, diag).alias("r"),
    )
    span = b.groupBy("sample").agg(
        F.percentile_approx(F.col("hi0") - F.col("lo0") + 2 * F.col("r"), 0.5).alias("w"),
        F.min("lo0").alias("s_lo"), F.max("hi0").alias("s_hi"),
    ).withColumn("w", F.when(F.col("w") > 0, F.col("w")).otherwise(
        F.greatest(F.col("s_hi") - F.col("s_lo"), F.lit(1.0))))
    b = b.join(F.broadcast(span), "sample")

    def cells(lo, hi):
        return F.explode(F.sequence(F.floor(lo / F.col("w")).cast("bigint"), F.floor(hi / F.col("w")).cast("bigint")))

    q_lo = F.coalesce(F.col("lo0") - F.col("r"), F.col("s_lo"))
    q_hi = F.coalesce(F.col("hi0") + F.col("r"), F.col("s_hi"))
    q = b.select("sample", F.col("tile").alias("t"), cells(q_lo, q_hi).alias("cell"))
    u = b.select("sample", F.col("tile").alias("u"), cells(F.col("lo0"), F.col("hi0")).alias("cell"))
    return q.join(u, ["sample", "cell"]).select("sample", "t", "u").distinct()


def _distances(q: np.ndarray, c: np.ndarray, metric: str) -> np.ndarray:
    """Distances between all rows of two blocks, some columns of differences at a time."""
    total = np.zeros((len(q), len(c)))
    for a, b in zip(q.T, c.T):
        diff = a[:, None] - b[None, :]
        total += np.abs(diff) if metric == "manhattan" else diff * diff
    return total if metric == "manhattan" else total / 2.0 if metric == "correlation" else np.sqrt(total)


def _unpack(tile: pa.ListScalar) -> tuple[pa.Array, np.ndarray]:
    """Names and vectors of the bins of a tile."""
    names, vectors = tile.values.field("bin"), tile.values.field("vec")
    return names, vectors.flatten().to_numpy().reshape(len(names), -1)


def _nearest_in_tiles(k: int, metric: str):
    """The ``k`` nearest bins of every bin of some tiles among those of other tiles, in the order of :func:`_ranked`.

    Each of the other tiles names those that ask for it.
    """

    def run(asked: pa.Table, others: pa.Table) -> pa.Table:
        bins, vectors = zip(*map(_unpack, others["others"]))
        names = pa.concat_arrays(bins)
        places = pc.sort_indices(names).to_numpy()
        names, order = names.take(pa.array(places)), np.empty(len(places), np.int64)
        order[places] = np.arange(len(places))  # of each name in the text order
        near = list(zip(map(set, others["asked_by"].to_pylist()), np.split(order, np.cumsum([len(b) for b in bins])[:-1]), vectors))
        found = [_PAIRS.empty_table()]
        for tile, cell in zip(asked["tile"].to_pylist(), asked["bins"]):
            own, q = _unpack(cell)
            itself = pc.index_in(own, names).fill_null(-1).to_numpy()
            at, far, neighbor = _nearest(q, itself, [other[1:] for other in near if tile in other[0]], k, metric)
            found.append(pa.table([pa.repeat(asked["sample"][0], len(at)), own.take(pa.array(at)), names.take(pa.array(neighbor)),
                                   far], schema=_PAIRS))
        return pa.concat_tables(found)
    return run


def _nearest(q: np.ndarray, itself: np.ndarray, others: list, k: int, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``q``, distances and numbers of the ``k`` nearest of ``others``; ties go to the row's own number, then the smallest."""
    at, far, number = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    cut = np.full((len(q), 1), np.inf)
    for numbers, c in others:
        d = _distances(q, c, metric)
        row, column = np.nonzero(d <= cut)
        at, far, number = (np.concatenate(x) for x in ((at, row), (far, d[row, column]), (number, numbers[column])))
        order = np.lexsort((np.where(number == itself[at], -1, number), np.rint(far * _DIGITS), at))
        start = np.searchsorted(at[order], np.arange(len(q) + 1))
        order = order[np.arange(len(order)) - start[at[order]] < k]
        at, far, number = at[order], far[order], number[order]
        ends = np.searchsorted(at, np.arange(1, len(q) + 1))
        full = np.bincount(at, minlength=len(q)) == k
        cut[full, 0] = far[ends[full] - 1] * (1 + 1e-9) + 2 / _DIGITS
    return at, far, number


def _search(tiles: DataFrame, pairs: DataFrame, k: int, metric: str, partners: int = 256, levels: int = 3) -> DataFrame:
    """``sample, bin, neighbor, distance``: nearest bins over the tile pairs ``(t, u)``.

    Tiles that were one ``levels`` splits ago have mostly the same partners, so they meet them together, about
    ``partners`` at a time, and a partner is sent once for all of them.
    """
    block = F.expr(f"left(t, greatest(length(t) - {levels}, 1))")
    met = pairs.groupBy("sample", block.alias("block"), F.col("u").alias("tile")).agg(F.collect_list("t").alias("asked_by"))
    parts = F.ceil(F.count("*").over(Window.partitionBy("sample", "block")) / partners)
    dealt = met.withColumn("part", F.pmod(F.xxhash64("tile"), parts))
    asked = dealt.select("sample", "block", "part", F.explode("asked_by").alias("tile")).distinct().join(tiles, ["sample", "tile"])
    others = dealt.join(tiles, ["sample", "tile"]).select(
        F.col("sample").alias("of_sample"), F.col("block").alias("of_block"), F.col("part").alias("of_part"), "asked_by",
        F.col("bins").alias("others"))
    return asked.groupBy("sample", "block", "part").cogroup(others.groupBy("of_sample", "of_block", "of_part")).applyInArrow(
        _nearest_in_tiles(k, metric), "sample string, bin string, neighbor string, distance double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all neighbours found for each bin, itself first."""
    order = Window.partitionBy("sample", "bin").orderBy(
        F.rint(F.col("distance") * _DIGITS), (F.col("neighbor") != F.col("bin")), F.col("neighbor"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _settle(tiles: DataFrame, pairs: DataFrame, members: DataFrame, k: int, metric: str, first: int,
            settled: float) -> DataFrame:
    """Compare tiles with ever farther ones until less than a share ``settled`` of their neighbours changes.

    ``pairs`` has the bins of nearer tiles as ``before``.  A tile that has met all others is settled too.
    """
    best, open_tiles, low, high = None, pairs.select("sample", "t").distinct(), -1, first
    while True:
        batch = cut_lineage(pairs.where((F.col("before") > low) & (F.col("before") <= high)).join(open_tiles, ["sample", "t"]))
        if best is not None and batch.isEmpty() and pairs.where(F.col("before") > high).join(open_tiles, ["sample", "t"]).isEmpty():
            return best
        found = _search(tiles, batch, k, metric).withColumn("new", F.lit(1))
        if best is not None:
            found = found.unionByName(best.select("sample", "bin", "neighbor", "distance", F.lit(0).alias("new")))
        closer = cut_lineage(_ranked(found, k))
        changed = closer.join(members, ["sample", "bin"]).groupBy("sample", F.col("tile").alias("t")).agg(F.avg("new").alias("share"))
        ahead = open_tiles.join(changed.where(F.col("share") > settled), ["sample", "t"], "left_semi")
        open_tiles = cut_lineage(ahead)
        if best is not None:
            release(best)
        best, low, high = closer, high, high * 4


def knn(vectors: DataFrame, k: int = 30, metric: str = "euclidean", exact: bool = True,
        tile_size: int = 256, candidates: int = 1024, settled: float = 0.03, seed: int = 7) -> DataFrame:
    """k nearest bins of every bin per sample, itself first: ``sample, bin, rank, neighbor, distance``.

    ``vectors`` has ``sample, bin, vec array<double>``.  ``k`` is capped at the
    sample's bin count.  Ties on distance break on the neighbour's bin text.  Without ``exact``,
    the search begins with about ``candidates`` bins in the nearest tiles and widens until less than a share
    ``settled`` of a tile's neighbours changes.
    """
    prepared = cut_lineage(_prepare(vectors.select("sample", "bin", "vec"), metric))
    tiled = _tiles(prepared, tile_size, seed)
    packed = cut_lineage(tiled.groupBy("sample", "tile").agg(F.collect_list(F.struct("bin", "vec")).alias("bins")))
    idx = F.sequence(F.lit(0), F.size(F.col("bins")[0]["vec"]) - 1)
    boxes = cut_lineage(packed.select(
        "sample", "tile", F.size("bins").alias("n"),
        F.transform(idx, lambda i: F.array_min(F.transform("bins", lambda b: b["vec"][i]))).alias("lo"),
        F.transform(idx, lambda i: F.array_max(F.transform("bins", lambda b: b["vec"][i]))).alias("hi"),
    ))
    t = boxes.select("sample", F.col("tile").alias("t"), F.col("lo").alias("t_lo"), F.col("hi").alias("t_hi"))
    u = boxes.select("sample", F.col("tile").alias("u"), F.col("lo").alias("u_lo"), F.col("hi").alias("u_hi"),
                     F.col("n").alias("n_u"))
    low, high = _box_bounds(metric if metric != "correlation" else "euclidean")
    near = _candidate_pairs(boxes, k, metric)
    pairs = (
        near.join(t, ["sample", "t"]).join(u, ["sample", "u"])
        .select("sample", "t", "u", "n_u", low.alias("low"), high.alias("high"))
    )
    if exact:
        if metric == "correlation":
            pairs = pairs.withColumn("low", F.col("low") * F.col("low") / 2).withColumn(
                "high", F.col("high") * F.col("high") / 2)
        reach = Window.partitionBy("sample", "t").orderBy("high", "u").rowsBetween(Window.unboundedPreceding, 0)
        total = Window.partitionBy("sample", "t")
        scan = (
            pairs.withColumn("cum", F.sum("n_u").over(reach))
            .withColumn("all_n", F.sum("n_u").over(total))
        )
        radius = scan.filter(F.col("cum") >= F.least(F.lit(k), F.col("all_n"))).groupBy("sample", "t").agg(
            F.min("high").alias("radius"))
        chosen = pairs.join(radius, ["sample", "t"]).filter(F.col("low") <= F.col("radius")).select("sample", "t", "u")
        ranked = _ranked(_search(packed, cut_lineage(chosen), k, metric), k)
    else:
        w = Window.partitionBy("sample", "t").orderBy(F.col("t") != F.col("u"), "low", "u")
        before = F.coalesce(F.sum("n_u").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        ordered = cut_lineage(pairs.select("sample", "t", "u", before.alias("before")))
        ranked = _settle(packed, ordered, tiled.select("sample", "bin", "tile"), k, metric, candidates, settled)
    dist = F.when(F.col("neighbor") == F.col("bin"), F.lit(0.0)).otherwise(F.col("distance"))
    return ranked.select("sample", "bin", F.col("rank").cast("int"), "neighbor", dist.alias("distance"))


def nearest_with_ties(vectors: DataFrame, k: int, tolerance: float = 1e-5) -> DataFrame:
    """``sample, bin, neighbor, weight``: the ``k`` nearest other bins, all if fewer, with weights that add up to their number.

    Bins within ``tolerance`` of the last distance tie: they share the places left in equal parts.  If that many tie that
    a search does not reach the end of them, it is repeated for more neighbours.
    """
    asked = 2 * k + 1
    while True:
        graph = cut_lineage(knn(vectors, asked).where("bin <> neighbor"))
        place = Window.partitionBy("sample", "bin")
        last = F.max(F.when(F.col("place") <= k, F.col("distance"))).over(place)
        ranked = graph.withColumn("place", F.row_number().over(place.orderBy("distance", "neighbor"))).withColumn("last", last)
        # lists that are full and still at the last distance may go on
        cut_off = ranked.groupBy("sample", "bin").agg(F.count("*").alias("n"), F.max("distance").alias("d"), F.first("last").alias("last"))
        if cut_off.where((F.col("n") >= asked - 1) & (F.col("d") <= F.col("last") + tolerance)).isEmpty():
            break
        release(graph)
        asked *= 4
    near = ranked.where(F.col("distance") <= F.col("last") + tolerance)
    ties = F.col("distance") >= F.col("last") - tolerance
    closer, tied = F.count_if(~ties).over(place), F.count_if(ties).over(place)
    places = F.least(F.lit(k), F.count("*").over(place))
    return near.select("sample", "bin", "neighbor", F.when(ties, (places - closer) / tied).otherwise(1.0).alias("weight"))


def _solve_sigma(dists, rho, target, iters: int = 100):
    """Bisection for ``sigma`` with ``sum(exp(-max(0, d - rho) / sigma)) = target`` (JVM-side)."""
    def total(sigma):
        return F.aggregate(dists, F.lit(0.0), lambda s, d: s + F.exp(-F.greatest(d - rho, F.lit(0.0)) / sigma))

    init = F.struct(F.lit(0.0).alias("lo"), F.lit(-1.0).alias("hi"), F.lit(1.0).alias("mid"))

    def halve(acc, over):
        lo = F.when(over, acc["lo"]).otherwise(acc["mid"])
        hi = F.when(over, acc["mid"]).otherwise(acc["hi"])
        mid = F.when(hi < 0, lo * 2).otherwise((lo + hi) / 2)
        return F.struct(lo.alias("lo"), hi.alias("hi"), mid.alias("mid"))

    def step(acc, _):
        # an expression is worked out wherever it stands, so the sum stands once, as the element of an array
        return F.aggregate(F.array(total(acc["mid"]) > target), acc, halve)

    return F.aggregate(F.sequence(F.lit(1), F.lit(iters)), init, step, lambda acc: acc["mid"])


def connectivities(graph: DataFrame) -> DataFrame:
    """Symmetric fuzzy weights ``a + b - a b`` of a kNN graph (``k`` includes the bin itself).

    Returns ``sample, src, dst, weight`` with both orders of each pair and no self pairs.
    """
    k = graph.groupBy("sample", "bin").agg(F.count(F.lit(1)).alias("k"))
    per_bin = (
        graph.filter(F.col("neighbor") != F.col("bin"))
        .groupBy("sample", "bin")
        .agg(
            F.collect_list("distance").alias("ds"),
            F.min(F.when(F.col("distance") > 0, F.col("distance"))).alias("rho"),
        )
        .join(k, ["sample", "bin"])
        .withColumn("rho", F.coalesce(F.col("rho"), F.lit(0.0)))
    )
    per_bin = cut_lineage(per_bin.withColumn(
        "sigma", _solve_sigma(F.col("ds"), F.col("rho"), F.log2(F.col("k").cast("double")))
    ).select("sample", "bin", "rho", "sigma"))
    directed = (
        graph.filter(F.col("neighbor") != F.col("bin"))
        .join(per_bin, ["sample", "bin"])
        .select(
            "sample", F.col("bin").alias("src"), F.col("neighbor").alias("dst"),
            F.exp(-F.greatest(F.col("distance") - F.col("rho"), F.lit(0.0)) / F.col("sigma")).alias("a"),
        )
    )
    rev = directed.select("sample", F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("a").alias("b"))
    both = directed.join(rev, ["sample", "src", "dst"], "full_outer")
    a = F.coalesce(F.col("a"), F.lit(0.0))
    b = F.coalesce(F.col("b"), F.lit(0.0))
    return both.select("sample", "src", "dst", (a + b - a * b).alias("weight"))

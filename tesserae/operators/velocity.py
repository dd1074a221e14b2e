"""RNA velocity on long tables: layer preparation, moments, steady-state fit, velocity graph,
transitions, projections and stationary states.

Genes are few after selection, so per-gene statistics are small tables joined back
with a size-checked broadcast.  Graph steps are joins over neighbour edges and
aggregates by source bin; bins without a row count as zeros by formula.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import bounded_broadcast
from tesserae.operators.qc import bins_per_sample
from tesserae.operators.ranking import index_within_groups
from tesserae.session import cut_lineage, release

LAYERS = ("spliced", "unspliced")


def filter_shared_counts(matrix: DataFrame, min_shared: int = 3) -> DataFrame:
    """Genes whose ``spliced + unspliced``, summed over bins where both are positive, reaches ``min_shared``."""
    both = (F.col("spliced") > 0) & (F.col("unspliced") > 0)
    return (
        matrix.groupBy("sample", "gene")
        .agg(F.sum(F.when(both, F.col("spliced") + F.col("unspliced")).otherwise(F.lit(0))).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .select("sample", "gene", F.col("shared").cast("bigint"))
    )


def layer_medians(matrix: DataFrame, layers=LAYERS) -> DataFrame:
    """Per sample and layer: the median positive bin total of that layer (``m_<layer>``)."""
    totals = matrix.groupBy("sample", "bin").agg(*[F.sum(c).alias(f"t_{c}") for c in layers])
    return totals.groupBy("sample").agg(
        *[F.median(F.when(F.col(f"t_{c}") > 0, F.col(f"t_{c}"))).alias(f"m_{c}") for c in layers]
    )


def normalize_layers(matrix: DataFrame, layers=LAYERS) -> DataFrame:
    """Scale each layer of each bin to the sample's median bin total of that layer."""
    meds = bounded_broadcast(layer_medians(matrix, layers))
    w = Window.partitionBy("sample", "bin")
    out = matrix.join(meds, "sample")
    cols = []
    for c in layers:
        t = F.sum(c).over(w)
        cols.append(F.when(t > 0, F.col(c) * F.col(f"m_{c}") / t).otherwise(F.lit(0.0)).alias(c))
    return out.select("sample", "bin", "gene", *cols)


def preprocess(matrix: DataFrame, variable_genes: DataFrame, min_shared: int = 3, log: bool = True,
               target: float = 1e6) -> DataFrame:
    """Velocity layers in one pass: genes must pass the raw shared-count filter and be in
    ``variable_genes``; ``total`` is normalised to ``target`` per bin (then ``ln(1+v)``),
    ``spliced`` and ``unspliced`` are median-normalised.  Bin totals use all genes.
    """
    keep = filter_shared_counts(matrix, min_shared).select("sample", "gene").join(
        variable_genes.select("sample", "gene"), ["sample", "gene"])
    w = Window.partitionBy("sample", "bin")
    meds = bounded_broadcast(layer_medians(matrix))
    total = F.col("total") * F.lit(target) / F.sum("total").over(w)
    scaled = [
        F.when(F.sum(c).over(w) > 0, F.col(c) * F.col(f"m_{c}") / F.sum(c).over(w)).otherwise(F.lit(0.0)).alias(c)
        for c in LAYERS
    ]
    normed = matrix.join(meds, "sample").select(
        "sample", "bin", "gene", (F.log1p(total) if log else total).alias("total"), *scaled
    )
    return normed.join(bounded_broadcast(keep), ["sample", "gene"], "left_semi").select(
        "sample", "bin", "gene", "total", *LAYERS)


def moments(layers: DataFrame, graph: DataFrame) -> DataFrame:
    """``ms``, ``mu``: each layer averaged over a bin's neighbour list (itself included).

    ``graph`` has ``sample, bin, neighbor``; absent entries count as 0.  Only rows
    where ``ms`` or ``mu`` is non-zero are returned.
    """
    k = graph.groupBy("sample", "bin").agg(F.count(F.lit(1)).alias("k"))
    vals = layers.select("sample", F.col("bin").alias("neighbor"), "gene", "spliced", "unspliced")
    sums = (
        graph.select("sample", "bin", "neighbor")
        .join(vals, ["sample", "neighbor"])
        .groupBy("sample", "bin", "gene")
        .agg(F.sum("spliced").alias("s"), F.sum("unspliced").alias("u"))
    )
    return (
        sums.join(k, ["sample", "bin"])
        .select("sample", "bin", "gene", (F.col("s") / F.col("k")).alias("ms"), (F.col("u") / F.col("k")).alias("mu"))
        .filter((F.col("ms") != 0) | (F.col("mu") != 0))
    )


def steady_state(mom: DataFrame, bins: DataFrame, percentile: float = 5.0, min_r2: float = 0.01,
                 min_gamma: float = 0.01) -> DataFrame:
    """Per-gene steady-state ratio ``gamma`` fitted on extreme bins, its ``r2`` and ``velocity_gene``.

    Over all N bins (absent rows are zeros): ``x = ms / max(ms) + mu / max(mu)``;
    extreme bins have ``x`` at or below its ``percentile`` or at or above ``100 -
    percentile`` (linear interpolation); ``gamma = sum(mu ms) / sum(ms^2)`` and
    ``r2 = 1 - sum((mu - gamma ms)^2) / sum((mu - mean mu)^2)`` over those bins.
    """
    n = bins_per_sample(bins)
    g = Window.partitionBy("sample", "gene")
    x = (
        F.when(F.max("ms").over(g) > 0, F.col("ms") / F.max("ms").over(g)).otherwise(F.lit(0.0))
        + F.when(F.max("mu").over(g) > 0, F.col("mu") / F.max("mu").over(g)).otherwise(F.lit(0.0))
    )
    rows = mom.join(n, "sample").withColumn("x", x)
    rows = rows.withColumn("r", F.row_number().over(g.orderBy("x")) - 1).withColumn(
        "zeros", F.col("n_bins") - F.count(F.lit(1)).over(g))
    lo_h = (F.col("n_bins") - 1) * (percentile / 100.0)
    hi_h = (F.col("n_bins") - 1) * (1 - percentile / 100.0)

    qs = rows.groupBy("sample", "gene", "n_bins", "zeros").agg(
        *[
            F.max(F.when(F.col("r") == rank - F.col("zeros"), F.col("x"))).alias(name)
            for name, rank in (
                ("lo_f", F.floor(lo_h)), ("lo_c", F.ceil(lo_h)), ("hi_f", F.floor(hi_h)), ("hi_c", F.ceil(hi_h))
            )
        ]
    )

    def pick(name, rank):
        return F.when(rank < F.col("zeros"), F.lit(0.0)).otherwise(F.col(name))

    lo_frac = lo_h - F.floor(lo_h)
    hi_frac = hi_h - F.floor(hi_h)
    q = qs.select(
        "sample", "gene", "n_bins", "zeros",
        (pick("lo_f", F.floor(lo_h)) + lo_frac * (pick("lo_c", F.ceil(lo_h)) - pick("lo_f", F.floor(lo_h)))).alias("q_lo"),
        (pick("hi_f", F.floor(hi_h)) + hi_frac * (pick("hi_c", F.ceil(hi_h)) - pick("hi_f", F.floor(hi_h)))).alias("q_hi"),
    )
    ext = rows.select("sample", "gene", "ms", "mu", "x").join(q, ["sample", "gene"]).filter(
        (F.col("x") <= F.col("q_lo")) | (F.col("x") >= F.col("q_hi"))
    )
    sums = ext.groupBy("sample", "gene").agg(
        F.sum(F.col("mu") * F.col("ms")).alias("s_us"), F.sum(F.col("ms") * F.col("ms")).alias("s_ss"),
        F.sum(F.col("mu") * F.col("mu")).alias("s_uu"), F.sum("mu").alias("s_u"), F.count(F.lit(1)).alias("n_p"),
    )
    # Implicit zero bins have x = 0 <= q_lo, so all of them are extreme bins.
    full = q.join(sums, ["sample", "gene"], "left").fillna(0.0, ["s_us", "s_ss", "s_uu", "s_u"]).fillna(0, ["n_p"])
    n_e = F.col("n_p") + F.when(F.col("zeros") > 0, F.col("zeros")).otherwise(F.lit(0))
    gamma = F.when(F.col("s_ss") > 0, F.col("s_us") / F.col("s_ss"))
    sse = F.col("s_uu") - 2 * F.col("gamma") * F.col("s_us") + F.col("gamma") * F.col("gamma") * F.col("s_ss")
    sst = F.col("s_uu") - F.col("s_u") * F.col("s_u") / F.col("n_e")
    out = full.withColumn("n_e", n_e).withColumn("gamma", gamma)
    out = out.withColumn("r2", F.when(sst > 0, 1 - sse / sst))
    return out.select(
        "sample", "gene", "gamma", "r2",
        F.coalesce((F.col("r2") > min_r2) & (F.col("gamma") > min_gamma), F.lit(False)).alias("velocity_gene"),
    )


def steady_state_velocity(mom: DataFrame, fit: DataFrame) -> DataFrame:
    """``velocity = mu - gamma ms`` for velocity genes, on present moment rows."""
    params = bounded_broadcast(fit.filter(F.col("velocity_gene")).select("sample", "gene", "gamma"))
    return mom.join(params, ["sample", "gene"]).select(
        "sample", "bin", "gene", "ms", "mu", (F.col("mu") - F.col("gamma") * F.col("ms")).alias("velocity")
    )


def _near_blocks(edges: DataFrame, near: DataFrame, size: int = 250) -> DataFrame:
    """``sample, src, block``: about ``size`` sources or fewer that are near each other.

    Sources that have the neighbour of a neighbour with the smallest hash in common are few steps apart, so they share
    most of their candidates too; what is more than ``size`` of them is split.
    """
    own = near.select("sample", F.col("bin").alias("src"), "mark")
    step = edges.join(near.select("sample", F.col("bin").alias("dst"), "mark"), ["sample", "dst"]).select("sample", "src", "mark")
    mark = own.unionByName(step).groupBy("sample", "src").agg(F.min("mark").alias("mark"))
    many = mark.groupBy("sample", "mark").agg(F.ceil(F.count("*") / F.lit(size)).alias("parts"))
    part = F.pmod(F.xxhash64("src"), "parts")
    return mark.join(many, ["sample", "mark"]).select("sample", "src", F.xxhash64("mark", part).alias("block"))


def _reached(sources: pa.Table, lists: pa.Table) -> pa.Table:
    """One row for a block: its bins, and the pairs of each source with the bins one or two steps away, as places in them."""
    near = lists["near"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(near.value_lengths().to_numpy())])
    codes, names = pd.factorize(np.concatenate([lists["bin"].to_numpy(), near.flatten().to_numpy(zero_copy_only=False)]))
    step = {bin: codes[len(lists):][lo:hi] for bin, lo, hi in zip(codes, ends, ends[1:])}
    starts = pd.Index(names).get_indexer(sources["src"].to_numpy())
    found = [np.setdiff1d(np.concatenate([step[s], *(step[m] for m in step[s] if m in step)]), [s]) for s in starts]
    src, dst = np.repeat(starts, [len(f) for f in found]), np.concatenate(found)
    cells = [pa.array([x], kind) for x, kind in ((names, pa.list_(pa.string())), (src, pa.list_(pa.int32())), (dst, pa.list_(pa.int32())))]
    return pa.table([sources["sample"][:1], sources["block"][:1], *cells], names=["sample", "block", "bins", "src", "dst"])


def two_step_candidates(graph: DataFrame) -> DataFrame:
    """``sample, block, bins, src, dst``: pairs of bins within one or two neighbour steps, without those of a bin with itself.

    A row holds the pairs of some sources near each other; ``src`` and ``dst`` are places in ``bins``.
    """
    edges = graph.where("neighbor <> bin").select("sample", F.col("bin").alias("src"), F.col("neighbor").alias("dst"))
    near = cut_lineage(edges.groupBy("sample", F.col("src").alias("bin")).agg(
        F.collect_list("dst").alias("near"), F.min(F.xxhash64("dst")).alias("mark")))
    sources = cut_lineage(_near_blocks(edges, near))
    met = sources.join(near.withColumnRenamed("bin", "src"), ["sample", "src"]).select(
        "sample", "block", F.explode(F.concat(F.array("src"), "near")).alias("bin")).distinct()
    lists = met.join(near, ["sample", "bin"]).select(
        F.col("sample").alias("in_sample"), F.col("block").alias("in_block"), "bin", "near")
    return sources.groupBy("sample", "block").cogroup(lists.groupBy("in_sample", "in_block")).applyInArrow(
        _reached, "sample string, block bigint, bins array<string>, src array<int>, dst array<int>")


_COSINES = pa.schema([("sample", pa.string()), ("src", pa.string()), ("dst", pa.string()), ("cosine", pa.float64())])


def _correlate(block: pa.Table, vectors: pa.Table) -> pa.Table:
    """Correlation of every pair of a block; bins without a vector have zeros everywhere."""
    if not len(vectors):
        return _COSINES.empty_table()
    names, src, dst = (block[c].combine_chunks().flatten() for c in ("bins", "src", "dst"))
    src, dst = src.to_numpy(), dst.to_numpy()
    entries = vectors["entries"].combine_chunks()
    row = np.repeat(np.arange(len(vectors)), entries.value_lengths().to_numpy())
    gene, *values = (entries.flatten().field(c).to_numpy() for c in ("gi", "ms", "velocity"))
    ms, v = np.zeros((2, len(vectors) + 1, vectors["n_genes"][0].as_py()))
    ms[row, gene], v[row, gene] = values
    at = pd.Index(vectors["bin"].to_numpy()).get_indexer(names.to_numpy(zero_copy_only=False))
    cosine = np.full(len(src), np.nan)
    for lo in range(0, len(src), 2048):
        from_, to = at[src[lo:lo + 2048]], at[dst[lo:lo + 2048]]
        step, along = ms[to] - ms[from_], v[from_]
        squares = [np.einsum("ij,ij->i", x, x) for x in (step, along)]
        step, along = (x - x.mean(axis=1, keepdims=True) for x in (step, along))
        spread = [np.einsum("ij,ij->i", x, x) for x in (step, along)]
        varies = (spread[0] > 1e-12 * squares[0]) & (spread[1] > 1e-12 * squares[1])
        np.divide(np.einsum("ij,ij->i", step, along), np.sqrt(spread[0] * spread[1]), out=cosine[lo:lo + 2048], where=varies)
    found = ~np.isnan(cosine)
    return pa.table([pa.repeat(block["sample"][0], int(found.sum())), *(names.take(pa.array(x[found])) for x in (src, dst)),
                     cosine[found]], schema=_COSINES)


def velocity_graph(velocity: DataFrame, graph: DataFrame) -> DataFrame:
    """Pearson correlation of ``ms_j - ms_i`` with ``v_i`` over the genes of ``velocity``, for two-step neighbours.

    ``velocity``: ``sample, bin, gene, ms, velocity`` from any model, absent rows being zeros.
    Returns ``sample, src, dst, cosine``; pairs where either vector is constant are left out.
    Pairs are found and compared in blocks of sources near each other, and a block gets each vector once.
    """
    genes = index_within_groups(velocity.select("sample", "gene").distinct(), ["sample"], "gene", "gi")
    genes = cut_lineage(genes.withColumn("gi", F.col("gi").cast("int")))
    n_genes = genes.groupBy("sample").agg(F.count("*").alias("n_genes"))
    vectors = velocity.join(genes, ["sample", "gene"]).groupBy("sample", "bin").agg(
        F.collect_list(F.struct("gi", "ms", "velocity")).alias("entries"))
    vectors = cut_lineage(vectors.join(n_genes, "sample"))
    blocks = cut_lineage(two_step_candidates(graph))
    needed = blocks.select("sample", "block", F.explode("bins").alias("bin")).join(vectors, ["sample", "bin"]).select(
        F.col("sample").alias("in_sample"), F.col("block").alias("in_block"), "bin", "entries", "n_genes")
    return (
        blocks.groupBy("sample", "block").cogroup(needed.groupBy("in_sample", "in_block"))
        .applyInArrow(_correlate, "sample string, src string, dst string, cosine double")
    )


def transition_matrix(vgraph: DataFrame, scale: float = 10.0) -> DataFrame:
    """Row-normalised ``exp(scale * cosine)``: ``sample, src, dst, probability``."""
    w = F.exp(F.lit(scale) * F.col("cosine"))
    return vgraph.select(
        "sample", "src", "dst", (w / F.sum(w).over(Window.partitionBy("sample", "src"))).alias("probability")
    )


def project_velocity(trans: DataFrame, positions: DataFrame) -> DataFrame:
    """Arrow per bin: ``sum_j (p_ij - 1/d_i) * unit(e_j - e_i)`` in a 2-D basis ``(px, py)``."""
    pi = positions.select("sample", F.col("bin").alias("src"), F.col("px").alias("xi"), F.col("py").alias("yi"))
    pj = positions.select("sample", F.col("bin").alias("dst"), F.col("px").alias("xj"), F.col("py").alias("yj"))
    d = F.count(F.lit(1)).over(Window.partitionBy("sample", "src"))
    t = trans.join(pi, ["sample", "src"]).join(pj, ["sample", "dst"]).withColumn("d", d)
    dx = F.col("xj") - F.col("xi")
    dy = F.col("yj") - F.col("yi")
    norm = F.sqrt(dx * dx + dy * dy)
    c = F.col("probability") - 1.0 / F.col("d")
    return t.groupBy("sample", F.col("src").alias("bin")).agg(
        F.sum(F.when(norm > 0, c * dx / norm).otherwise(F.lit(0.0))).alias("dx"),
        F.sum(F.when(norm > 0, c * dy / norm).otherwise(F.lit(0.0))).alias("dy"),
    )


def velocity_field(arrows: DataFrame, positions: DataFrame, n_grid: int = 50, min_mass: float = 2.0,
                   reach: int = 8) -> DataFrame:
    """Gaussian-smoothed arrows on an ``n_grid`` x ``n_grid`` grid per sample.

    Each bin contributes to grid points within ``reach`` spacings per axis (beyond
    that the weight is below ``exp(-reach^2 / 2)``).  Points with mass below
    ``min_mass`` percent of the sample's largest mass are dropped.
    """
    ext = positions.groupBy("sample").agg(
        F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1"))
    sx = F.when(F.col("x1") > F.col("x0"), (F.col("x1") - F.col("x0")) / (n_grid - 1)).otherwise(F.lit(1.0))
    sy = F.when(F.col("y1") > F.col("y0"), (F.col("y1") - F.col("y0")) / (n_grid - 1)).otherwise(F.lit(1.0))
    ext = bounded_broadcast(ext.withColumn("sx", sx).withColumn("sy", sy))
    pts = arrows.join(positions, ["sample", "bin"]).join(ext, "sample")
    ix = F.round((F.col("px") - F.col("x0")) / F.col("sx"))
    iy = F.round((F.col("py") - F.col("y0")) / F.col("sy"))
    offs = F.sequence(F.lit(-reach), F.lit(reach))
    near = (
        pts.withColumn("gi", F.explode(F.transform(offs, lambda o: ix + o)))
        .withColumn("gj", F.explode(F.transform(offs, lambda o: iy + o)))
        .filter((F.col("gi") >= 0) & (F.col("gi") < n_grid) & (F.col("gj") >= 0) & (F.col("gj") < n_grid))
        # without extent along an axis, the grid has a single line there
        .filter(((F.col("x1") > F.col("x0")) | (F.col("gi") == 0)) & ((F.col("y1") > F.col("y0")) | (F.col("gj") == 0)))
    )
    gx = F.col("x0") + F.col("gi") * F.when(F.col("x1") > F.col("x0"), F.col("sx")).otherwise(F.lit(0.0))
    gy = F.col("y0") + F.col("gj") * F.when(F.col("y1") > F.col("y0"), F.col("sy")).otherwise(F.lit(0.0))
    wgt = F.exp(-(((F.col("px") - gx) / F.col("sx")) ** 2 + ((F.col("py") - gy) / F.col("sy")) ** 2) / 2)
    grid = (
        near.select("sample", gx.alias("gx"), gy.alias("gy"), wgt.alias("w"), "dx", "dy")
        .groupBy("sample", "gx", "gy")
        .agg(F.sum("w").alias("mass"), F.sum(F.col("w") * F.col("dx")).alias("wx"),
             F.sum(F.col("w") * F.col("dy")).alias("wy"))
    )
    top = F.max("mass").over(Window.partitionBy("sample"))
    return (
        grid.withColumn("top", top)
        .filter(F.col("mass") >= F.lit(min_mass / 100.0) * F.col("top"))
        .select(
            "sample", "gx", "gy", "mass",
            (F.col("wx") / F.greatest(F.col("mass"), F.lit(1.0))).alias("dx"),
            (F.col("wy") / F.greatest(F.col("mass"), F.lit(1.0))).alias("dy"),
        )
    )


def _with_loops(steps: DataFrame, bins: DataFrame) -> DataFrame:
    """Add a self loop to every bin that no step leaves, so that it keeps its mass."""
    left = steps.select("sample", F.col("src").alias("bin")).distinct()
    loops = bins.join(left, ["sample", "bin"], "left_anti").select(
        "sample", F.col("bin").alias("src"), F.col("bin").alias("dst"), F.lit(1.0).alias("p"))
    return steps.unionByName(loops)


def stationary_scores(trans: DataFrame, bins: DataFrame, tol: float = 1e-10, max_iter: int = 2000,
                      check_every: int = 10, lazy: bool = False) -> DataFrame:
    """Root and end scores from stationary states of the backward and forward chains.

    ``T`` holds the transition probabilities (rows without transitions get a self
    loop).  ``end`` iterates ``p <- p T`` from the uniform vector until the largest
    change is below ``tol``; ``root`` does the same on the row-normalised transpose, where
    bins without inflow get the self loop.
    With ``lazy`` the iteration runs on ``(I + T) / 2``, which has the same limit and
    also converges for periodic chains, at up to half the speed; chains that do not settle
    are run again that way, and an error tells if they still do not.
    Both chains of all samples advance in the same jobs; lineage is cut every
    ``check_every`` steps.  Scores are divided by their maximum.
    """
    b = bins.select("sample", "bin")
    p = trans.select("sample", "src", "dst", F.col("probability").alias("p"))
    fwd = _with_loops(p, b)
    back = _with_loops(p.select("sample", F.col("dst").alias("src"), F.col("src").alias("dst"), "p"), b).select(
        "sample", "src", "dst", (F.col("p") / F.sum("p").over(Window.partitionBy("sample", "src"))).alias("p"))
    edges = cut_lineage(
        fwd.withColumn("chain", F.lit("end")).unionByName(back.withColumn("chain", F.lit("root")))
    )
    n = bins_per_sample(b)
    start = b.join(n, "sample").select("sample", "bin", (1.0 / F.col("n_bins")).alias("v"))
    vec = cut_lineage(
        start.withColumn("chain", F.lit("end")).unionByName(start.withColumn("chain", F.lit("root")))
    )
    steps = edges.select("sample", "chain", F.col("src").alias("bin"), "dst", "p")
    if lazy:
        # Lazy chain: half a step stays put.  It has the same limit as the chain itself
        # whenever that limit exists, and also converges when the chain is periodic.
        stays = vec.select("sample", "chain", "bin", F.col("bin").alias("dst"), F.lit(0.5).alias("p"))
        steps = steps.withColumn("p", F.col("p") * 0.5).unionByName(stays)
    steps = cut_lineage(steps)

    def step(v: DataFrame) -> DataFrame:
        moved = v.join(steps, ["sample", "chain", "bin"]).groupBy("sample", "chain", "dst")
        return moved.agg(F.sum(F.col("v") * F.col("p")).alias("v")).withColumnRenamed("dst", "bin")

    def change(one: DataFrame, two: DataFrame) -> float:
        both = one.join(two.withColumnRenamed("v", "v0"), ["sample", "chain", "bin"], "full_outer")
        return both.agg(F.max(F.abs(F.coalesce("v", F.lit(0.0)) - F.coalesce("v0", F.lit(0.0)))).alias("d")).first()["d"] or 0.0

    for _ in range(0, max_iter, check_every):
        cur = vec
        for _ in range(check_every):
            cur = step(cur)
        cur = cut_lineage(cur)
        periodic = change(cur, vec) < tol
        release(vec)
        vec = cur
        if change(step(vec), vec) < tol:
            break
        if periodic and not lazy:  # comes back after some steps, but never rests
            return stationary_scores(trans, bins, tol, max_iter, check_every, lazy=True)
    else:
        if lazy:
            raise RuntimeError(f"the chains still change after {max_iter} steps")
        return stationary_scores(trans, bins, tol, 4 * max_iter, check_every, lazy=True)
    top = F.max("v").over(Window.partitionBy("sample", "chain"))
    scaled = vec.withColumn("s", F.col("v") / top)
    wide = scaled.groupBy("sample", "bin").agg(
        F.max(F.when(F.col("chain") == "root", F.col("s"))).alias("root_score"),
        F.max(F.when(F.col("chain") == "end", F.col("s"))).alias("end_score"),
    )
    return b.join(wide, ["sample", "bin"], "left").select(
        "sample", "bin", F.coalesce("root_score", F.lit(0.0)).alias("root_score"),
        F.coalesce("end_score", F.lit(0.0)).alias("end_score"),
    )


def top_genes_by_score(scores: DataFrame, score: str, n: int = 300) -> DataFrame:
    """Per sample, genes by descending ``score`` with nulls last (ties by gene id), ranks ``1..n``."""
    w = Window.partitionBy("sample").orderBy(F.desc_nulls_last(score), F.asc("gene"))
    return (
        scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
        .select("sample", F.col("rank").cast("int"), "gene", F.col(score).alias("likelihood"))
    )


def expression_trends(mom: DataFrame, times: DataFrame, genes: DataFrame, before: int = 50,
                      after: int = 49) -> DataFrame:
    """Moving average of ``ms`` along bin time, scaled to [0, 1] per gene, with each gene's peak order.

    ``times``: ``sample, bin, time`` for every bin; ``genes``: ``sample, gene``.  Bins
    are ordered by ``(time, bin)``; the window spans ``before`` rows back and
    ``after`` rows ahead, clipped at the ends; absent values count as 0.
    """
    grid = times.join(bounded_broadcast(genes.select("sample", "gene")), "sample")
    vals = grid.join(mom.select("sample", "bin", "gene", "ms"), ["sample", "bin", "gene"], "left")
    order = Window.partitionBy("sample", "gene").orderBy("time", "bin")
    smooth = vals.withColumn(
        "avg", F.avg(F.coalesce("ms", F.lit(0.0))).over(order.rowsBetween(-before, after)))
    g = Window.partitionBy("sample", "gene")
    lo, hi = F.min("avg").over(g), F.max("avg").over(g)
    scaled = smooth.withColumn("trend", F.when(hi > lo, (F.col("avg") - lo) / (hi - lo)).otherwise(F.lit(0.0)))
    peaks = scaled.groupBy("sample", "gene").agg(
        F.min_by(F.struct("time", "bin"), F.when(F.col("trend") == 1.0, F.struct("time", "bin"))).alias("pk"),
    )
    peaks = peaks.withColumn("peak_time", F.coalesce(F.col("pk.time"), F.lit(0.0)))
    peak_order = peaks.select(
        "sample", "gene",
        F.row_number().over(Window.partitionBy("sample").orderBy("peak_time", "gene")).cast("int").alias("peak_order"))
    return scaled.join(bounded_broadcast(peak_order), ["sample", "gene"]).select(
        "sample", "gene", "bin", F.col("time").cast("double"), "trend", "peak_order")


def rank_dynamical_genes(mom: DataFrame, fit: DataFrame, labels: DataFrame, n: int = 100) -> DataFrame:
    """Per cluster, velocity genes ranked by ``1 - SSE / SST`` of ``mu`` against ``gamma ms`` within the cluster."""
    params = bounded_broadcast(fit.filter(F.col("velocity_gene")).select("sample", "gene", "gamma"))
    sizes = labels.groupBy("sample", "cluster").agg(F.count(F.lit(1)).alias("n_c"))
    sums = (
        mom.join(params, ["sample", "gene"]).join(labels, ["sample", "bin"])
        .groupBy("sample", "cluster", "gene")
        .agg(F.sum("mu").alias("su"), F.sum(F.col("mu") * F.col("mu")).alias("suu"),
             F.sum(F.col("mu") * F.col("ms")).alias("sus"), F.sum(F.col("ms") * F.col("ms")).alias("sss"),
             F.first("gamma").alias("gamma"))
        .join(bounded_broadcast(sizes), ["sample", "cluster"])
    )
    g = F.col("gamma")
    sse = F.col("suu") - 2 * g * F.col("sus") + g * g * F.col("sss")
    sst = F.col("suu") - F.col("su") * F.col("su") / F.col("n_c")
    scored = sums.select("sample", "cluster", "gene", F.when(sst > 0, 1 - sse / sst).alias("score")).filter(
        F.col("score").isNotNull())
    w = Window.partitionBy("sample", "cluster").orderBy(F.desc("score"), F.asc("gene"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "sample", "cluster", F.col("rank").cast("int"), "gene", "score")


def gene_portraits(mom: DataFrame, fit: DataFrame, times: DataFrame, genes: DataFrame) -> DataFrame:
    """For chosen genes, every bin's ``ms``, ``mu``, fitted ``gamma ms``, velocity, time and grid position.

    ``times``: ``sample, bin, time, cx, cy`` for every bin.
    """
    params = fit.select("sample", "gene", "gamma").join(genes.select("sample", "gene"), ["sample", "gene"])
    grid = times.join(bounded_broadcast(params), "sample")
    rows = grid.join(mom.select("sample", "bin", "gene", "ms", "mu"), ["sample", "bin", "gene"], "left")
    ms = F.coalesce("ms", F.lit(0.0))
    mu = F.coalesce("mu", F.lit(0.0))
    return rows.select(
        "sample", "bin", "gene", ms.alias("ms"), mu.alias("mu"), (F.col("gamma") * ms).alias("fitted"),
        (mu - F.col("gamma") * ms).alias("velocity"), F.col("time").cast("double"), "cx", "cy",
    )


def diffusion_pseudotime(comps: DataFrame, root: DataFrame) -> DataFrame:
    """Distance from the root bin in diffusion space, scaled to [0, 1] per sample.

    ``comps``: ``sample, bin, component, value, eigenvalue``; component 0 (the
    stationary direction) is left out and component ``k`` is weighted by
    ``lambda_k / (1 - lambda_k)``, the sum of its powers over all diffusion steps.
    """
    c = comps.filter((F.col("component") > 0) & (F.col("eigenvalue") < 1.0 - 1e-9))
    r = c.join(root, ["sample", "bin"]).select("sample", "component", F.col("value").alias("v0"))
    w = F.col("eigenvalue") / (1.0 - F.col("eigenvalue"))
    d = (
        c.join(r, ["sample", "component"])
        .groupBy("sample", "bin")
        .agg(F.sqrt(F.sum((w * (F.col("value") - F.col("v0"))) ** 2)).alias("d"))
    )
    top = d.groupBy("sample").agg(F.max("d").alias("dmax"))
    return d.join(top, "sample").select(
        "sample", "bin",
        F.when(F.col("dmax") > 0, F.col("d") / F.col("dmax")).otherwise(F.lit(0.0)).alias("pseudotime"))

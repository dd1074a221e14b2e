"""Cluster-level summaries: abstracted cluster graph, composition, label positions, layer shares.

Every operator takes a ``labels`` table (``sample, bin, cluster``) so any clustering
can be summarised.  Cluster tables are tiny (samples x clusters) and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import bounded_broadcast


def spatial_block_labels(bins: DataFrame, block: int = 8, n_labels: int = 5) -> DataFrame:
    """Label bins by grid block: ``(floor(cx / block) + 2 * floor(cy / block)) mod n_labels`` as text.

    A cheap, deterministic spatial partition of a chip into alternating domains,
    used where a clustering is wanted without running one (quick looks, checks).
    ``bins`` needs ``sample, bin, cx, cy``.
    """
    label = F.pmod(F.floor(F.col("cx") / block) + 2 * F.floor(F.col("cy") / block), F.lit(n_labels))
    return bins.select("sample", "bin", label.cast("bigint").cast("string").alias("cluster"))


def cluster_graph(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Observed over expected edges between clusters, capped at 1 (graph abstraction).

    ``graph``: directed ``sample, bin, neighbor`` pairs (self pairs are ignored).
    For clusters ``i < j``: ``min(1, (e_ij + e_ji) / E)`` with
    ``E = (out_i n_j + out_j n_i) / (N - 1)``, ``out_i`` the edges from bins of ``i``.
    """
    lab_src = labels.select("sample", "bin", F.col("cluster").alias("ci"))
    lab_dst = labels.select("sample", F.col("bin").alias("neighbor"), F.col("cluster").alias("cj"))
    e = (
        graph.filter(F.col("bin") != F.col("neighbor")).select("sample", "bin", "neighbor")
        .join(lab_src, ["sample", "bin"]).join(lab_dst, ["sample", "neighbor"])
        .groupBy("sample", "ci", "cj").agg(F.count(F.lit(1)).alias("e"))
    )
    sizes = labels.groupBy("sample", F.col("cluster").alias("c")).agg(F.count(F.lit(1)).alias("n"))
    total = labels.groupBy("sample").agg(F.count(F.lit(1)).alias("n_total"))
    out = e.groupBy("sample", F.col("ci").alias("c")).agg(F.sum("e").alias("out"))
    stats = bounded_broadcast(sizes.join(out, ["sample", "c"], "left").fillna(0, ["out"]).join(total, "sample"))
    a = stats.select("sample", F.col("c").alias("cluster_a"), F.col("n").alias("n_a"), F.col("out").alias("out_a"), "n_total")
    b = stats.select("sample", F.col("c").alias("cluster_b"), F.col("n").alias("n_b"), F.col("out").alias("out_b"))
    pairs = a.join(b, "sample").filter(F.col("cluster_a") < F.col("cluster_b"))
    eab = e.select("sample", F.col("ci").alias("cluster_a"), F.col("cj").alias("cluster_b"), F.col("e").alias("e_ab"))
    eba = e.select("sample", F.col("cj").alias("cluster_a"), F.col("ci").alias("cluster_b"), F.col("e").alias("e_ba"))
    both = (
        pairs.join(eab, ["sample", "cluster_a", "cluster_b"], "left")
        .join(eba, ["sample", "cluster_a", "cluster_b"], "left")
        .fillna(0, ["e_ab", "e_ba"])
    )
    expected = (F.col("out_a") * F.col("n_b") + F.col("out_b") * F.col("n_a")) / (F.col("n_total") - 1)
    conn = F.when(expected > 0, F.least(F.lit(1.0), (F.col("e_ab") + F.col("e_ba")) / expected)).otherwise(F.lit(0.0))
    return both.select("sample", "cluster_a", "cluster_b", conn.alias("connectivity"))


def cluster_composition(labels: DataFrame) -> DataFrame:
    """Share of each sample within each cluster: ``cluster, sample, n_bins, share``."""
    counts = labels.groupBy("cluster", "sample").agg(F.count(F.lit(1)).alias("n_bins"))
    return counts.select(
        "cluster", "sample", "n_bins",
        (F.col("n_bins") / F.sum("n_bins").over(Window.partitionBy("cluster"))).alias("share"),
    )


def chip_mixing(neighbors: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds to ``labels`` how well chips mix around each bin of a joint embedding.

    ``neighbors``: ``bin, neighbor, weight``; ``labels``: ``bin, chip, cluster`` and any others.  ``same_share``: share of the
    neighbours from the bin's own chip; ``expected_share``: share of that chip among all other bins; ``mixing``:
    ``(1 - same_share) / (1 - expected_share)``, 0 if chips are apart and 1 if mixed as by chance; ``cluster_mixing``: its
    mean over the cluster.  What is undefined is null, as without other bins or other chips.
    """
    sizes = labels.groupBy("chip").agg(F.count("*").alias("own_bins"))
    total = F.sum("own_bins").over(Window.partitionBy())  # one row per chip
    sizes = bounded_broadcast(sizes.withColumn("all_bins", total))
    chips = labels.select("bin", "chip")
    shares = (neighbors.join(chips, "bin").join(chips.withColumnsRenamed({"bin": "neighbor", "chip": "other"}), "neighbor")
              .groupBy("bin").agg((F.sum(F.when(F.col("chip") == F.col("other"), F.col("weight")).otherwise(0.0))
                                   / F.sum("weight")).alias("same_share")))
    expected = F.try_divide((F.col("own_bins") - 1).cast("double"), (F.col("all_bins") - 1).cast("double"))
    rows = labels.join(shares, "bin", "left").join(sizes, "chip").withColumn("expected_share", expected)
    rows = rows.withColumn("mixing", F.try_divide(1 - F.col("same_share"), 1 - F.col("expected_share")))
    means = rows.where("cluster is not null").groupBy("cluster").agg(F.avg("mixing").alias("cluster_mixing"))
    return rows.join(bounded_broadcast(means), "cluster", "left").drop("own_bins", "all_bins")


def annotate_embedding(coords: DataFrame, labels: DataFrame, bins: DataFrame) -> DataFrame:
    """Bin coordinates (``x, y``) with cluster and ``n_counts``, plus one label row per
    cluster at the median coordinates of its bins (``is_label`` true, bin null)."""
    pts = (
        coords.join(labels, ["sample", "bin"], "left")
        .join(bins.select("sample", "bin", "n_counts"), ["sample", "bin"], "left")
        .select("sample", "bin", "cluster", F.col("x").cast("double"), F.col("y").cast("double"),
                F.col("n_counts").cast("bigint"), F.lit(False).alias("is_label"))
    )
    centres = pts.filter(F.col("cluster").isNotNull()).groupBy("sample", "cluster").agg(
        F.median("x").alias("x"), F.median("y").alias("y"))
    lab = centres.select(
        "sample", F.lit(None).cast("string").alias("bin"), "cluster", "x", "y",
        F.lit(None).cast("bigint").alias("n_counts"), F.lit(True).alias("is_label"))
    return pts.unionByName(lab)


def layer_proportions(matrix: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Mean per-bin spliced and unspliced shares, per sample (cluster null) and per cluster."""
    per_bin = (
        matrix.groupBy("sample", "bin")
        .agg(F.sum("spliced").alias("s"), F.sum("unspliced").alias("u"))
        .filter((F.col("s") + F.col("u")) > 0)
        .withColumn("share", F.col("s") / (F.col("s") + F.col("u")))
    )

    def summary(df, keys):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_bins"), F.avg("share").alias("spliced_share"))

    overall = summary(per_bin, ["sample"]).withColumn("cluster", F.lit(None).cast("string"))
    parts = [overall]
    if labels is not None:
        parts.append(summary(per_bin.join(labels, ["sample", "bin"]), ["sample", "cluster"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "sample", "cluster", F.col("n_bins").cast("bigint"), "spliced_share",
        (1.0 - F.col("spliced_share")).alias("unspliced_share"),
    )


def directed_cluster_graph(vgraph: DataFrame, labels: DataFrame) -> DataFrame:
    """Net flow of positive-cosine edges between clusters with a confidence.

    ``c_ij`` counts positive edges from cluster i to j (i != j), ``total_i`` all
    positive edges from bins of i.  Rows with ``c_ij - c_ji > 0``:
    ``flow = c_ij - c_ji``, ``confidence = flow / sqrt(total_i total_j)``, null if ``total_j`` is 0.
    """
    pos = vgraph.filter(F.col("cosine") > 0)
    ls = labels.select("sample", F.col("bin").alias("src"), F.col("cluster").alias("ci"))
    ld = labels.select("sample", F.col("bin").alias("dst"), F.col("cluster").alias("cj"))
    e = pos.join(ls, ["sample", "src"]).join(ld, ["sample", "dst"])
    total = e.groupBy("sample", F.col("ci").alias("c")).agg(F.count(F.lit(1)).alias("total"))
    c = e.filter(F.col("ci") != F.col("cj")).groupBy("sample", "ci", "cj").agg(F.count(F.lit(1)).alias("c_ij"))
    rev = c.select("sample", F.col("cj").alias("ci"), F.col("ci").alias("cj"), F.col("c_ij").alias("c_ji"))
    net = c.join(rev, ["sample", "ci", "cj"], "left").fillna(0, ["c_ji"]).withColumn(
        "flow", F.col("c_ij") - F.col("c_ji")).filter(F.col("flow") > 0)
    ti = total.select("sample", F.col("c").alias("ci"), F.col("total").alias("t_i"))
    tj = total.select("sample", F.col("c").alias("cj"), F.col("total").alias("t_j"))
    return net.join(ti, ["sample", "ci"]).join(tj, ["sample", "cj"], "left").select(
        "sample", F.col("ci").alias("cluster_from"), F.col("cj").alias("cluster_to"),
        F.col("flow").cast("bigint"), (F.col("flow") / F.sqrt(F.col("t_i") * F.col("t_j"))).alias("confidence"),
    )


def number_by_size(assign: DataFrame) -> DataFrame:
    """Relabel communities ``'0', '1', ...`` by descending size, ties by smallest member bin."""
    stats = assign.groupBy("sample", "community").agg(F.count(F.lit(1)).alias("n"), F.min("bin").alias("first"))
    w = Window.partitionBy("sample").orderBy(F.desc("n"), F.asc("first"))
    names = stats.withColumn("cluster", (F.row_number().over(w) - 1).cast("string")).select(
        "sample", "community", "cluster")
    return assign.join(bounded_broadcast(names), ["sample", "community"]).select("sample", "bin", "cluster")

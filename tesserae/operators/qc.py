"""Quality control on the long-form matrix: per-bin and per-gene metrics, distributions, filters.

The matrix stores only non-zero entries.  Means, dropouts and shares count the
absent zeros through ``N``, the number of bins of the sample, which comes from a
separate per-sample table (one row per sample, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import bounded_broadcast

QC_METRICS = ("n_genes_by_counts", "total_counts")


def bin_qc(matrix: DataFrame, value: str = "total") -> DataFrame:
    """Per bin: detected genes, total counts and their ``log1p``."""
    return (
        matrix.groupBy("sample", "bin")
        .agg(F.count_if(F.col(value) > 0).alias("n_genes_by_counts"), F.sum(value).alias("total_counts"))
        .select(
            "sample", "bin",
            F.col("n_genes_by_counts").cast("bigint").alias("n_genes_by_counts"),
            F.col("total_counts").cast("bigint").alias("total_counts"),
            F.log1p(F.col("n_genes_by_counts")).alias("log1p_n_genes_by_counts"),
            F.log1p(F.col("total_counts")).alias("log1p_total_counts"),
        )
    )


def bins_per_sample(bins: DataFrame) -> DataFrame:
    """``sample, n_bins`` from a table with one row per sample and bin (broadcast when small)."""
    return bounded_broadcast(bins.groupBy("sample").agg(F.count(F.lit(1)).alias("n_bins")))


def gene_qc(matrix: DataFrame, bins: DataFrame | None = None, value: str = "total") -> DataFrame:
    """Per sample and gene: detected bins, totals, mean over all bins and percent dropout."""
    bins = bins if bins is not None else matrix.select("sample", "bin").distinct()
    n = bins_per_sample(bins)
    g = matrix.groupBy("sample", "gene").agg(
        F.count_if(F.col(value) > 0).alias("n_cells_by_counts"), F.sum(value).alias("total_counts")
    )
    mean = F.col("total_counts") / F.col("n_bins")
    return g.join(n, "sample").select(
        "sample", "gene",
        F.col("n_cells_by_counts").cast("bigint").alias("n_cells_by_counts"),
        F.col("total_counts").cast("bigint").alias("total_counts"),
        mean.alias("mean_counts"),
        (100.0 * (1.0 - F.col("n_cells_by_counts") / F.col("n_bins"))).alias("pct_dropout_by_counts"),
        F.log1p(F.col("total_counts")).alias("log1p_total_counts"),
        F.log1p(mean).alias("log1p_mean_counts"),
    )


def highest_expressed(matrix: DataFrame, n: int = 30, value: str = "total") -> DataFrame:
    """Per sample, the ``n`` genes with the largest mean share of a bin's counts (zeros included)."""
    bin_total = F.sum(value).over(Window.partitionBy("sample", "bin"))
    shares = matrix.select("sample", "bin", "gene", (100.0 * F.col(value) / bin_total).alias("pct"))
    nb = bins_per_sample(matrix.select("sample", "bin").distinct())
    mean_pct = (
        shares.groupBy("sample", "gene").agg(F.sum("pct").alias("s"))
        .join(nb, "sample")
        .select("sample", "gene", (F.col("s") / F.col("n_bins")).alias("mean_pct"))
    )
    w = Window.partitionBy("sample").orderBy(F.desc("mean_pct"), F.asc("gene"))
    return (
        mean_pct.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("sample", F.col("rank").cast("int"), "gene", "mean_pct")
    )


def _long_metrics(qc: DataFrame, metrics=QC_METRICS) -> DataFrame:
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    return qc.selectExpr("sample", f"stack({len(metrics)}, {stack}) as (metric, value)")


def qc_distribution(qc: DataFrame, metrics=QC_METRICS, n_buckets: int = 20) -> DataFrame:
    """Per sample and metric: min, quartiles (linear interpolation), max and an equal-width histogram.

    Buckets are closed on the left; the last also on the right; ``min = max`` puts
    every bin in the first bucket.  Metrics are integers, so the bucket index is
    computed exactly as ``floor(n_buckets * (v - min) / (max - min))``.
    """
    long = _long_metrics(qc, metrics)
    stats = long.groupBy("sample", "metric").agg(
        F.min("value").alias("min"),
        F.percentile("value", 0.25).alias("q1"),
        F.median("value").alias("median"),
        F.percentile("value", 0.75).alias("q3"),
        F.max("value").alias("max"),
    )
    span = F.col("max") - F.col("min")
    bucket = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(n_buckets) * (F.col("value") - F.col("min")) / span), F.lit(n_buckets - 1))
    ).cast("int")
    counts = (
        long.join(bounded_broadcast(stats.select("sample", "metric", "min", "max")), ["sample", "metric"])
        .groupBy("sample", "metric", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("sample", "metric")
        .agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("h"))
    )
    hist = F.transform(F.sequence(F.lit(0), F.lit(n_buckets - 1)),
                       lambda i: F.coalesce(F.element_at(F.col("h"), i), F.lit(0)).cast("bigint"))
    return stats.join(counts, ["sample", "metric"]).select(
        "sample", "metric", "min", "q1", "median", "q3", "max", hist.alias("hist")
    )


APPROX_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def qc_quantiles_approx(qc: DataFrame, metrics=QC_METRICS, percentiles=APPROX_PERCENTILES,
                        accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of QC metrics over all bins of all samples (one sketch per metric)."""
    long = _long_metrics(qc, metrics)
    probs = [p / 100.0 for p in percentiles]
    agg = long.groupBy("metric").agg(F.percentile_approx("value", probs, accuracy).alias("vals"))
    ps = F.array(*[F.lit(int(p)) for p in percentiles])
    return agg.select(
        "metric", F.explode(F.arrays_zip(ps.alias("p"), F.col("vals").alias("value"))).alias("z")
    ).select("metric", F.col("z.p").cast("int").alias("p"), F.col("z.value").cast("double").alias("value"))


def filter_bins_by_genes(qc: DataFrame, min_genes: int | None = 50, max_genes: int | None = 1000) -> DataFrame:
    """Bins with ``min_genes <= n_genes_by_counts <= max_genes`` (either bound optional)."""
    cond = F.lit(True)
    if min_genes is not None:
        cond = cond & (F.col("n_genes_by_counts") >= min_genes)
    if max_genes is not None:
        cond = cond & (F.col("n_genes_by_counts") <= max_genes)
    return qc.filter(cond)


def filter_genes(matrix: DataFrame, kept_bins: DataFrame, min_bins: int = 3, value: str = "total") -> DataFrame:
    """Genes detected (value > 0) in at least ``min_bins`` of ``kept_bins``: ``sample, gene, n_cells, total_counts``."""
    rows = matrix.join(kept_bins.select("sample", "bin"), ["sample", "bin"], "left_semi")
    return (
        rows.groupBy("sample", "gene")
        .agg(F.count_if(F.col(value) > 0).alias("n_cells"), F.sum(value).alias("total_counts"))
        .filter(F.col("n_cells") >= min_bins)
        .select("sample", "gene", F.col("n_cells").cast("bigint"), F.col("total_counts").cast("bigint"))
    )


def filter_matrix(matrix: DataFrame, min_genes: int | None = 50, max_genes: int | None = 1000,
                  min_bins: int = 3, max_total: float | None = 60000, value: str = "total"):
    """The analysis filter order: bins by detected genes, genes by detecting bins,
    metrics recomputed on kept genes, then bins by ``total_counts < max_total``.

    Returns ``(matrix rows kept, bin metrics, gene table)``.
    """
    step1 = filter_bins_by_genes(bin_qc(matrix, value), min_genes, max_genes).select("sample", "bin")
    genes = filter_genes(matrix, step1, min_bins, value)
    rows = (
        matrix.join(step1, ["sample", "bin"], "left_semi")
        .join(bounded_broadcast(genes.select("sample", "gene")), ["sample", "gene"], "left_semi")
    )
    metrics = bin_qc(rows, value).select("sample", "bin", "n_genes_by_counts", "total_counts")
    if max_total is not None:
        metrics = metrics.filter(F.col("total_counts") < max_total)
    kept = rows.join(metrics.select("sample", "bin"), ["sample", "bin"], "left_semi")
    return kept, metrics, genes


def joint_histogram(qc: DataFrame, x: str = "total_counts", y: str = "n_genes_by_counts",
                    n_buckets: int = 20) -> DataFrame:
    """Per sample, bins counted in an ``n_buckets`` x ``n_buckets`` grid of two QC metrics
    (equal-width buckets from each metric's minimum to maximum, the last closed on the right):
    ``sample, bx, by, n_bins``, the data behind a counts-versus-genes density plot."""
    ext = bounded_broadcast(qc.groupBy("sample").agg(
        F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")))

    def bucket(c, lo, hi):
        span = F.col(hi) - F.col(lo)
        return F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor(F.lit(n_buckets) * (F.col(c) - F.col(lo)) / span), F.lit(n_buckets - 1))).cast("int")

    return (
        qc.join(ext, "sample")
        .groupBy("sample", bucket(x, "x0", "x1").alias("bx"), bucket(y, "y0", "y1").alias("by"))
        .agg(F.count(F.lit(1)).alias("n_bins"))
    )

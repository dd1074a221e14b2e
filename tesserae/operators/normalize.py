"""Normalisation, variable-gene selection and scaling on sparse long tables.

Per-gene statistics are sums of ``v`` and ``v^2`` over present entries, divided by
``N`` (all bins of the sample), so zeros are included without materialising them.
Gene statistics (samples x genes rows) are joined back with a size-checked
broadcast, which also keeps the hot gene from skewing a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.operators.joins import bounded_broadcast
from tesserae.operators.qc import bins_per_sample


def normalize_total(matrix: DataFrame, target: float | None = 1e6, value: str = "total") -> DataFrame:
    """``value = v * target / (bin total of v)``: ``sample, bin, gene, value``.

    With ``target=None`` each sample's bins are scaled to the median bin total of that sample.
    """
    bin_total = F.sum(value).over(Window.partitionBy("sample", "bin"))
    if target is not None:
        return matrix.select("sample", "bin", "gene", (F.col(value) * F.lit(target) / bin_total).alias("value"))
    totals = matrix.groupBy("sample", "bin").agg(F.sum(value).alias("t"))
    medians = bounded_broadcast(totals.groupBy("sample").agg(F.median("t").alias("target")))
    return matrix.join(medians, "sample").select(
        "sample", "bin", "gene", (F.col(value) * F.col("target") / bin_total).alias("value"))


def log_transform(expr: DataFrame, col: str = "value") -> DataFrame:
    """``ln(1 + v)``; absent entries stay absent (and mean 0)."""
    return expr.withColumn(col, F.log1p(F.col(col)))


def gene_moments(expr: DataFrame, bins: DataFrame, value) -> DataFrame:
    """Per sample and gene: ``mean`` and sample variance ``var`` of ``value`` over all N bins."""
    n = bins_per_sample(bins)
    sums = expr.groupBy("sample", "gene").agg(F.sum(value).alias("s1"), F.sum(value * value).alias("s2"))
    mean = F.col("s1") / F.col("n_bins")
    var = F.try_divide(F.col("s2") - F.col("n_bins") * mean * mean, F.col("n_bins") - 1)
    return sums.join(n, "sample").select("sample", "gene", "n_bins", mean.alias("mean"), var.alias("var"))


def highly_variable(expr: DataFrame, bins: DataFrame, n_buckets: int = 20, min_mean: float = 0.0125,
                    max_mean: float = 10.0, min_disp: float = 0.5, n_top: int | None = None) -> DataFrame:
    """Mean-binned normalised dispersion on log expression (values are un-logged first).

    ``dispersion = ln(var / mean)`` (null when ``var`` is 0), ``means = ln(1 + mean)``;
    dispersions are z-scored within ``n_buckets`` equal-width buckets of ``means`` per
    sample; a gene alone in its bucket scores 1.  With ``n_top`` the top genes by
    normalised dispersion are flagged instead of the cut-offs.
    """
    mom = gene_moments(expr, bins, F.expm1(F.col("value")))
    g = mom.select(
        "sample", "gene",
        F.log1p(F.col("mean")).alias("means"),
        F.when(F.col("var") > 0, F.log(F.col("var") / F.col("mean"))).alias("dispersion"),
    )
    rng = bounded_broadcast(g.groupBy("sample").agg(F.min("means").alias("lo"), F.max("means").alias("hi")))
    span = F.col("hi") - F.col("lo")
    bucket = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(n_buckets) * (F.col("means") - F.col("lo")) / span), F.lit(n_buckets - 1))
    )
    g = g.join(rng, "sample").withColumn("bucket", bucket.cast("int")).drop("lo", "hi")
    stats = g.groupBy("sample", "bucket").agg(
        F.avg("dispersion").alias("d_mean"), F.stddev_samp("dispersion").alias("d_sd"),
        F.count("dispersion").alias("d_n"),
    )
    g = g.join(bounded_broadcast(stats), ["sample", "bucket"])
    norm = (
        F.when(F.col("dispersion").isNull(), F.lit(None))
        .when(F.col("d_n") <= 1, F.lit(1.0))
        .otherwise(F.try_divide(F.col("dispersion") - F.col("d_mean"), F.col("d_sd")))
    )
    g = g.withColumn("dispersion_norm", norm.cast("double"))
    if n_top is None:
        flag = (F.col("means") > min_mean) & (F.col("means") < max_mean) & (F.col("dispersion_norm") > min_disp)
        g = g.withColumn("highly_variable", F.coalesce(flag, F.lit(False)))
    else:
        w = Window.partitionBy("sample").orderBy(F.desc_nulls_last("dispersion_norm"), F.asc("gene"))
        g = g.withColumn("highly_variable", (F.row_number().over(w) <= n_top) & F.col("dispersion_norm").isNotNull())
    return g.select("sample", "gene", "means", "dispersion", "dispersion_norm", "highly_variable")


def scale(expr: DataFrame, bins: DataFrame, max_value: float | None = 10.0, two_sided: bool = False) -> DataFrame:
    """Per-gene z-scores kept sparse: ``value`` per present entry and the gene's ``zero_value``.

    ``sd`` is the sample deviation over all N bins; 0 (or undefined) becomes 1.
    """
    mom = gene_moments(expr, bins, F.col("value"))
    sd = F.sqrt(F.greatest(F.col("var"), F.lit(0.0)))
    stats = mom.select(
        "sample", "gene", F.col("mean").alias("g_mean"),
        F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias("g_sd"),
    )

    def clip(c):
        if max_value is None:
            return c
        c = F.least(c, F.lit(max_value))
        return F.greatest(c, F.lit(-max_value)) if two_sided else c

    return expr.join(bounded_broadcast(stats), ["sample", "gene"]).select(
        "sample", "bin", "gene",
        clip((F.col("value") - F.col("g_mean")) / F.col("g_sd")).alias("value"),
        clip(-F.col("g_mean") / F.col("g_sd")).alias("zero_value"),
    )

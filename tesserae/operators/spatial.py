"""Spatial patterns of genes on the bin grid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ((1, 0), (-1, 0), (0, 1), (0, -1))


def morans_i(expr: DataFrame, bins: DataFrame) -> DataFrame:
    """Moran's I of every gene over the grid of its sample, with its z-score under normality.

    ``expr`` is ``sample, bin, gene, value`` with absent entries as zero, ``bins`` the sample's
    ``sample, bin, cx, cy``.  Bins that share a side are neighbours.  Sums over the zeros follow from
    the number of neighbours of each bin, so only present values are joined with each other.
    """
    near = reduce(DataFrame.unionByName, [
        bins.select("sample", (F.col("cx") + x).alias("cx"), (F.col("cy") + y).alias("cy")) for x, y in SIDES])
    degree = near.groupBy("sample", "cx", "cy").agg(F.count("*").alias("d"))
    placed = bins.join(degree, ["sample", "cx", "cy"], "left").fillna(0, ["d"])
    d = F.col("d").cast("double")
    grid = placed.groupBy("sample").agg(F.count("*").cast("double").alias("n"), F.sum(d).alias("w"), F.sum(d * d).alias("dd"))

    at = expr.join(placed, ["sample", "bin"]).select("sample", "gene", "cx", "cy", "d", F.col("value").alias("v"))
    # each pair once, from its left or lower bin
    beside = at.select("sample", "gene", F.explode(F.array(*[
        F.struct((F.col("cx") + x).alias("cx"), (F.col("cy") + y).alias("cy")) for x, y in ((1, 0), (0, 1))])).alias("to"), F.col("v").alias("u"))
    beside = beside.select("sample", "gene", "to.cx", "to.cy", "u")
    pairs = at.join(beside, ["sample", "gene", "cx", "cy"]).groupBy("sample", "gene").agg(
        (2 * F.sum(F.col("u") * F.col("v"))).alias("uv"))
    sums = at.groupBy("sample", "gene").agg(
        F.count_if(F.col("v") > 0).alias("n_bins"), F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("ss"),
        F.sum(F.col("v") * F.col("d")).alias("sd"), F.min("v").alias("low"), F.max("v").alias("high"))

    n, w = F.col("n"), F.col("w")
    mean = F.col("s") / n
    cross = F.coalesce("uv", F.lit(0.0)) - 2 * mean * F.col("sd") + mean * mean * w
    constant = (F.col("high") == 0) | ((F.col("n_bins") == n) & (F.col("low") == F.col("high")))
    moran = F.when((w > 0) & ~constant, F.try_divide(n * cross, w * (F.col("ss") - n * mean * mean)))
    # a sample with one bin has no pairs
    expected = F.try_divide(F.lit(-1.0), n - 1)
    spread = F.try_divide(2 * n * n * w - 4 * n * F.col("dd") + 3 * w * w, (n * n - 1) * w * w) - expected * expected
    return (sums.join(pairs, ["sample", "gene"], "left").join(grid, "sample")
            .withColumn("morans_i", moran)
            .withColumn("z_score", F.when(F.col("morans_i").isNotNull() & (spread > 0),
                                          (F.col("morans_i") - expected) / F.sqrt(spread)))
            .select("sample", "gene", "n_bins", "morans_i", "z_score"))

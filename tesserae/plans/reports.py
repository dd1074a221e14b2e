"""Jobs that combine both chip sources: per-chip summaries and the incrementally
maintained matrix table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.operators import matrix as MX
from tesserae.operators import reads as RD
from tesserae.plans.preprocessing import gem_from_reads
from tesserae.session import scratch_path
from tesserae.sources import datasets as DS
from tesserae.sources import tables as TB


def chip_summary(sections: DataFrame, rejections: DataFrame, read_matrix: DataFrame,
                 gem_matrix: DataFrame) -> DataFrame:
    """One row per section: reads, accepted calls, bins, median genes per bin and unspliced share.

    ``bam`` sections take their reads from ``rejections`` and their matrix from
    ``read_matrix``; ``gem`` sections have no reads and take ``gem_matrix``.
    """
    src = sections.select("sample", "tissue", "source")
    matrix = (
        read_matrix.join(src.filter(F.col("source") == "bam"), "sample", "left_semi")
        .unionByName(gem_matrix.join(src.filter(F.col("source") == "gem"), "sample", "left_semi"))
    )
    per_bin = matrix.groupBy("sample", "bin").agg(
        F.count_if(F.col("total") > 0).alias("n_genes"),
        F.sum("spliced").alias("s"), F.sum("unspliced").alias("u"),
    )
    per_sample = per_bin.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_bins"),
        F.median("n_genes").alias("median_genes"),
        F.sum("s").alias("s"), F.sum("u").alias("u"),
    )
    reads = rejections.select(
        "sample", "primary", (F.col("spliced") + F.col("unspliced") + F.col("ambiguous")).alias("accepted"))
    bam = F.col("source") == "bam"
    total = F.col("s") + F.col("u")
    return (
        src.join(per_sample, "sample", "left")
        .join(reads, "sample", "left")
        .select(
            "sample", "tissue", "source",
            F.when(bam, F.coalesce("primary", F.lit(0))).cast("bigint").alias("primary"),
            F.when(bam, F.coalesce("accepted", F.lit(0))).cast("bigint").alias("accepted"),
            F.coalesce("n_bins", F.lit(0)).cast("bigint").alias("n_bins"),
            F.col("median_genes").cast("double").alias("median_genes"),
            F.when(total > 0, F.col("u") / total).cast("double").alias("unspliced_share"),
        )
    )


def chip_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chip across both sources: reads, accepted calls, bins, genes per bin, unspliced share."""
    aln = TB.alignments(spark, data_dir)
    classified = RD.classify_reads(aln, TB.annotation(spark, data_dir))
    rejections = RD.rejection_stats(classified, RD.distinct_samples(aln))
    read_matrix = MX.count_matrix(gem_from_reads(spark, data_dir))
    gem_matrix = MX.count_matrix(TB.gem_spots(spark, data_dir))
    return chip_summary(TB.sections(spark, data_dir), rejections, read_matrix, gem_matrix)


def upsert_matrix(gem: DataFrame, path: str, batch: list[str] | None = None) -> None:
    """Compute the count matrix of the chips in ``batch`` (all if not given) and replace their rows at ``path``."""
    if batch is not None:
        gem = gem.where(F.col("sample").isin(batch))
        samples = gem.sparkSession.createDataFrame([(s,) for s in batch], "sample string")
    else:
        samples = gem.select("sample").distinct()
    DS.replace_samples(MX.count_matrix(gem), samples, path)


def matrix_upsert_by_sample(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the chips of ``gem_spots`` in the matrix table at ``path`` in one go, then return the table."""
    path = path or scratch_path(spark, "matrix_table")
    upsert_matrix(TB.gem_spots(spark, data_dir), path)
    return DS.read_matrix_table(spark, path)

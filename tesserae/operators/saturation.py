"""Sequencing saturation: molecules that deeper sequencing would still find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unmapped, secondary, QC-failed and supplementary records; PCR duplicates are what is measured.
_LEFT_OUT = 4 | 256 | 512 | 2048


def sequencing_saturation(aln: DataFrame, percents: tuple[int, ...] = tuple(range(10, 101, 10))) -> DataFrame:
    """Expected reads, molecules and saturation per sample if only a share of its reads had been kept.

    A molecule is a combination of spot, gene and molecule tag.  One read in ``c`` of it survives a
    share ``f`` with probability ``1 - (1 - f) ** c``, so the expectation needs no random draws:
    it follows from how many molecules have how many reads.
    """
    tags = [F.col("tags").getItem(t).alias(t) for t in ("CB", "GE", "UR")]
    reads = aln.filter(F.col("flag").bitwiseAND(_LEFT_OUT) == 0).select("aln_id", "sample", *tags)
    reads = reads.dropna(subset=["CB", "GE", "UR"]).distinct()
    molecules = reads.groupBy("sample", "CB", "GE", "UR").agg(F.count("*").alias("c"))
    sizes = molecules.groupBy("sample", "c").agg(F.count("*").alias("n"))
    share = F.col("percent") / 100.0
    kept = sizes.withColumn("percent", F.explode(F.array(*map(F.lit, percents)))).groupBy("sample", "percent").agg(
        F.sum(share * F.col("c") * F.col("n")).alias("reads"),
        F.sum(F.col("n") * (1 - F.pow(1 - share, F.col("c")))).alias("molecules"))
    return kept.withColumn("saturation", 1 - F.col("molecules") / F.col("reads"))

"""Text formats of the pipeline: SAM alignments, GTF annotation, mask and gene lists, GEM tables.

All readers are ``spark.read.text`` / ``spark.read.csv`` scans split by Spark, so
files of any size are read in parallel; all writers are partitioned DataFrame
writes (one folder per sample where rows belong to samples).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_sam(spark: SparkSession, path: str, sample: str | None = None) -> DataFrame:
    """SAM text to the ``alignments`` schema: header lines (``@``) are skipped; optional
    ``TAG:TYPE:VALUE`` fields become the ``tags`` map; ``aln_id`` is a unique row id."""
    lines = spark.read.text(path).filter(~F.col("value").startswith("@") & (F.length("value") > 0))
    f = F.split(F.col("value"), "\t")
    tag_fields = F.slice(f, 12, 1_000_000)
    tags = F.map_from_entries(F.transform(
        tag_fields, lambda t: F.struct(F.split_part(t, F.lit(":"), F.lit(1)).alias("k"),
                                       F.regexp_replace(t, "^[^:]*:[^:]*:", "").alias("v"))))
    sample_col = F.lit(sample) if sample is not None else F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.sam)?$", 1)
    return lines.select(
        F.monotonically_increasing_id().alias("aln_id"),
        sample_col.alias("sample"),
        f[0].alias("qname"),
        f[1].try_cast("int").alias("flag"),
        f[2].alias("rname"),
        f[3].try_cast("bigint").alias("pos"),
        f[4].try_cast("int").alias("mapq"),
        f[5].alias("cigar"),
        F.when(F.size(f) > 11, tags).otherwise(F.create_map().cast("map<string,string>")).alias("tags"),
        F.lit(None).cast("timestamp").alias("written_at"),
    )


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """GTF text to the ``annotation`` schema; ``#`` lines keep only ``chrom`` (the line itself)."""
    lines = spark.read.text(path)
    f = F.split(F.col("value"), "\t")
    header = F.col("value").startswith("#")

    def field(i, cast=None):
        c = f[i]
        c = c.try_cast(cast) if cast else c
        return F.when(~header, c)

    return lines.filter(F.length("value") > 0).select(
        F.when(header, F.col("value")).otherwise(f[0]).alias("chrom"),
        field(1).alias("source"), field(2).alias("feature"),
        field(3, "bigint").alias("start"), field(4, "bigint").alias("end"),
        field(5).alias("score"), field(6).alias("strand"), field(7).alias("frame"), field(8).alias("attributes"),
    )


def read_mask(spark: SparkSession, path: str, sample: str) -> DataFrame:
    """One ``x_y`` bin corner per line to ``tissue_mask`` rows of ``sample``."""
    return spark.read.text(path).select(F.lit(sample).alias("sample"), F.trim("value").alias("spot")).filter(
        F.length("spot") > 0)


def read_gene_list(spark: SparkSession, path: str) -> DataFrame:
    """One gene id per line to ``gene_panel`` rows (cleaning is done by ``clean_gene_list``)."""
    return spark.read.text(path).select(F.col("value").alias("gene"))


def blocks_text(blocks) -> F.Column:
    """Blocks printed as ``[(1, 2), (5, 9)]``."""
    pairs = F.transform(blocks, lambda b: F.format_string("(%d, %d)", b["start"], b["end"]))
    return F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))


def write_raw_gem(calls: DataFrame, path: str) -> None:
    """Headerless tab-separated call files per sample: ``gene, spot, 1, status, chr_type, blocks``."""
    (
        calls.select("sample", "gene", "spot", F.lit(1).alias("count"), "status", "chr_type",
                     blocks_text(F.col("blocks")).alias("blocks"))
        .write.mode("overwrite").partitionBy("sample").option("sep", "\t").option("quote", "\u0000")
        .csv(path, header=False)
    )


def read_raw_gem(spark: SparkSession, path: str, drop_last: bool = False) -> DataFrame:
    """Call files back to ``sample, gene, spot, count, status`` (the first five columns).

    ``drop_last`` discards the last line of every file, as the original tool did.
    """
    schema = "gene string, spot string, count int, status string, chr_type string, blocks string, sample string"
    df = spark.read.option("sep", "\t").option("quote", "\u0000").schema(schema).csv(path)
    df = df.select("sample", "gene", "spot", "count", "status")
    if not drop_last:
        return df
    with_pos = df.withColumn("_file", F.input_file_name()).withColumn("_row", F.monotonically_increasing_id())
    last = with_pos.groupBy("_file").agg(F.max("_row").alias("_row"))
    return with_pos.join(last, ["_file", "_row"], "left_anti").drop("_file", "_row")


def write_gem(gem: DataFrame, path: str) -> None:
    """GEM files per sample with header ``gene, x, y, MIDcounts, status``, ordered by gene,
    then the ``x_y`` text, then status."""
    (
        gem.select("sample", "gene", "x", "y", F.col("midcounts").alias("MIDcounts"), "status",
                   F.concat_ws("_", F.col("x").cast("string"), F.col("y").cast("string")).alias("_xy"))
        # A global sort: range partitions are written in order, so each sample's part
        # files read in name order are sorted, and no sample needs a single task.
        .orderBy("sample", "gene", "_xy", "status")
        .drop("_xy")
        .write.mode("overwrite").partitionBy("sample").option("sep", "\t").csv(path, header=True)
    )


def read_gem(spark: SparkSession, path: str, default_status: str = "S") -> DataFrame:
    """GEM files to ``gem_spots`` rows; a missing ``status`` column becomes ``default_status``.

    Each file is read by its own header (``geneID`` is accepted for ``gene``), so files may differ in
    their columns and their order.  The sample is the partition folder when present, otherwise the
    file name without ``.gem``.
    """
    cells = [f"c{i}" for i in range(12)]
    schema = ", ".join(f"{c} string" for c in [*cells, "sample"])
    lines = spark.read.option("sep", "\t").schema(schema).csv(path).select(
        "sample", F.input_file_name().alias("file"), F.array(*cells).alias("cells"))
    names = F.transform("cells", lambda c: F.lower(F.trim(c)))
    is_header = F.array_contains(names, "midcounts")
    # one row per file
    headers = lines.filter(is_header).select("file", names.alias("names")).dropDuplicates(["file"])
    rows = lines.filter(~F.coalesce(is_header, F.lit(False))).join(headers, "file")

    def cell(*accepted: str):
        at = F.greatest(*[F.coalesce(F.array_position("names", n), F.lit(0)) for n in (*accepted, accepted[0])])
        return F.when(at > 0, F.get("cells", (at - 1).cast("int")))

    has_status = F.array_contains("names", "status")
    from_name = F.regexp_replace(F.regexp_extract("file", r"([^/]+)$", 1), r"\.gem$", "")
    return rows.select(
        F.coalesce("sample", from_name).alias("sample"), cell("gene", "geneid").alias("gene"),
        cell("x").try_cast("bigint").alias("x"), cell("y").try_cast("bigint").alias("y"),
        cell("midcounts").try_cast("bigint").alias("midcounts"),
        F.when(has_status, cell("status")).otherwise(F.lit(default_status)).alias("status"),
    )

"""Jobs of the read and matrix stages: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Nothing here collects
rows; the plans are lazy until the caller acts on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.operators import gem as GM
from tesserae.operators import matrix as MX
from tesserae.operators import reads as RD
from tesserae.operators import saturation as ST
from tesserae.sources import bam as BM
from tesserae.sources import tables as TB


def _classified(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return RD.classify_reads(TB.alignments(spark, data_dir), TB.annotation(spark, data_dir), strict=strict)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reads with their status, gene, spot, contig class and aligned blocks."""
    return RD.read_calls(_classified(spark, data_dir))


def bam_scan(spark: SparkSession, data_dir: str, split_bytes: int = BM.SPLIT_BYTES) -> DataFrame:
    """Alignment rows of the chips' binary alignment files, scanned in splits of ``split_bytes``."""
    return BM.scan_chunks(TB.bam_chunks(spark, data_dir), split_bytes)


def bam_read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """``read_calls`` straight from the binary alignment files; ``aln_id`` is the record's offset in its file."""
    return RD.read_calls(RD.classify_reads(BM.as_alignments(bam_scan(spark, data_dir)), TB.annotation(spark, data_dir)))


def read_calls_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``read_calls`` with the specification's block and boundary rules."""
    return RD.read_calls(_classified(spark, data_dir, strict=True))


def read_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: primary records and each labelling outcome."""
    aln = TB.alignments(spark, data_dir)
    classified = RD.classify_reads(aln, TB.annotation(spark, data_dir))
    return RD.rejection_stats(classified, RD.distinct_samples(aln))


def exon_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions that count as exon edges (within 5 of an exon start or end)."""
    return RD.exon_boundaries(TB.annotation(spark, data_dir))


def alignment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that fail a field check, with the first failing reason."""
    validated = RD.validate_alignments(TB.alignments(spark, data_dir), TB.reference_seqs(spark, data_dir))
    return RD.quarantine(validated)


def annotation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed annotation rows with gene and transcript ids."""
    return MX.load_annotation(TB.annotation(spark, data_dir))


def gene_panel_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned gene list with line counts and whether each gene is annotated."""
    return MX.gene_panel_report(TB.gene_panel(spark, data_dir), TB.annotation(spark, data_dir))


def gem_from_reads(spark: SparkSession, data_dir: str, width: int = 50) -> DataFrame:
    calls = RD.read_calls(_classified(spark, data_dir))
    return GM.build_gem(calls, TB.tissue_mask(spark, data_dir), width)


def bin_gem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reads counted per sample, gene, 50-spot bin under tissue and status."""
    return gem_from_reads(spark, data_dir).select("sample", "gene", "x", "y", "status", "midcounts")


def mask_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: calls, parsable calls and calls inside the tissue mask."""
    calls = RD.read_calls(_classified(spark, data_dir))
    return GM.mask_retention(calls, TB.tissue_mask(spark, data_dir))


def gem_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count matrix of the GEM chips (``gem_spots``)."""
    return MX.count_matrix(TB.gem_spots(spark, data_dir))


def count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layered bin x gene counts per GEM chip, bins relative to each chip's origin."""
    return gem_matrix(spark, data_dir)


def reads_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads to layered matrix in one lazy plan: label, bin under tissue, aggregate."""
    return MX.count_matrix(gem_from_reads(spark, data_dir))


def bin_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bin: location, grid position, counts, genes and spatial vector."""
    return MX.bin_table(gem_matrix(spark, data_dir))


def bin_gene_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based codes of each chip's bins and genes in text order."""
    return MX.build_index(gem_matrix(spark, data_dir))


def sample_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box, span and grid shape of each GEM chip."""
    return MX.extent(TB.gem_spots(spark, data_dir))


def crop_region(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    """GEM rows shifted to each chip's origin and cut to ``region`` (whole extent by default)."""
    return MX.crop_region(TB.gem_spots(spark, data_dir), region)


def tile_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """GEM rows of all chips placed side by side on one mosaic."""
    return MX.tile_samples(TB.gem_spots(spark, data_dir))


def clean_panel_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return MX.clean_gene_list(TB.gene_panel(spark, data_dir)).select("gene")


def merge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All GEM chips' matrices in one, with sample-prefixed bins, on the cleaned gene list."""
    return MX.merge_samples(gem_matrix(spark, data_dir), clean_panel_genes(spark, data_dir))


def strict_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir, strict=True)


def accepted_counts(classified: DataFrame) -> DataFrame:
    """Per sample: accepted calls (any status)."""
    return classified.groupBy("sample").agg(F.count_if(F.col("outcome").isin(*RD.STATUSES)).alias("accepted"))


def sequencing_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many new molecules deeper sequencing of each chip would still find."""
    return ST.sequencing_saturation(TB.alignments(spark, data_dir))

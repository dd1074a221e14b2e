"""Explicit schemas of the input tables and of the main intermediate tables."""

from pyspark.sql import types as T

ALIGNMENTS = T.StructType([
    T.StructField("aln_id", T.LongType()),
    T.StructField("sample", T.StringType()),
    T.StructField("qname", T.StringType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("rname", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("mapq", T.IntegerType()),
    T.StructField("cigar", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("written_at", T.TimestampType()),
])

ANNOTATION = T.StructType([
    T.StructField("chrom", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("score", T.StringType()),
    T.StructField("strand", T.StringType()),
    T.StructField("frame", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

REFERENCE_SEQS = T.StructType([
    T.StructField("rname", T.StringType()),
    T.StructField("length", T.LongType()),
])

GENE_PANEL = T.StructType([T.StructField("gene", T.StringType())])

SECTIONS = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("chip", T.StringType()),
    T.StructField("tissue", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("section_no", T.IntegerType()),
    T.StructField("imaged_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

TISSUE_MASK = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("spot", T.StringType()),
])

GEM_SPOTS = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("gene", T.StringType()),
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
    T.StructField("midcounts", T.LongType()),
    T.StructField("status", T.StringType()),
])

BAM_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("sample", T.StringType()),
    T.StructField("file_offset", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

BLOCK = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
BLOCKS = T.ArrayType(BLOCK)

# Long-form layered count matrix: one row per sample, bin and gene with any count.
COUNT_MATRIX = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("bin", T.StringType()),
    T.StructField("cx", T.LongType()),
    T.StructField("cy", T.LongType()),
    T.StructField("gene", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("spliced", T.LongType()),
    T.StructField("unspliced", T.LongType()),
])

TABLES = {
    "alignments": ALIGNMENTS,
    "annotation": ANNOTATION,
    "reference_seqs": REFERENCE_SEQS,
    "gene_panel": GENE_PANEL,
    "sections": SECTIONS,
    "tissue_mask": TISSUE_MASK,
    "gem_spots": GEM_SPOTS,
    "bam_chunks": BAM_CHUNKS,
}

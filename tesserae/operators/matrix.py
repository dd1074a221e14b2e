"""GEM to long-form matrix: origins, grid bins, layers, bin and gene tables, multi-chip layout.

Per-sample extents are one row per sample; they are computed by a pruned
aggregate and joined back with a size-checked broadcast, so no step shuffles GEM
rows by sample (one chip may hold a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.functions import gtf as G
from tesserae.functions import spots as S
from tesserae.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from tesserae.operators.ranking import index_within_groups

SPLICED_STATUSES = ("Spliced", "Ambiguous")
UNSPLICED_STATUSES = ("Unspliced",)


def extent(gem: DataFrame, size: int = 50) -> DataFrame:
    """Per sample: bounding box, span ``max - min + 1`` and grid shape ``ceil(span / size)``."""
    box = gem.groupBy("sample").agg(
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
    )
    return (
        box.withColumn("span_x", F.col("max_x") - F.col("min_x") + 1)
        .withColumn("span_y", F.col("max_y") - F.col("min_y") + 1)
        .withColumn("grid_w", F.ceil(F.col("span_x") / F.lit(size)).cast("bigint"))
        .withColumn("grid_h", F.ceil(F.col("span_y") / F.lit(size)).cast("bigint"))
    )


def origins(gem: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per-sample minimum x and y, broadcast when the sample count allows."""
    o = gem.groupBy("sample").agg(F.min("x").alias("min_x"), F.min("y").alias("min_y"))
    return bounded_broadcast(o, broadcast_rows)


def shift_origin(gem: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``min_x`` and ``min_y`` of the row's sample."""
    return gem.join(origins(gem, broadcast_rows), "sample")


def parse_region(region: str | None):
    """``'x0,x1~y0,y1'`` to four integers, or None when absent or not a valid rectangle."""
    if not region:
        return None
    try:
        xs, ys = region.split("~")
        x0, x1 = (int(v) for v in xs.split(","))
        y0, y1 = (int(v) for v in ys.split(","))
    except ValueError:
        return None
    if x0 > x1 or y0 > y1:
        return None
    return x0, x1, y0, y1


def crop_region(gem: DataFrame, region: str | None = None) -> DataFrame:
    """Keep an inclusive rectangle in origin-shifted coordinates and move its corner to zero.

    Without a valid region the whole extent is kept and rows are only shifted.
    """
    shifted = shift_origin(gem)
    sx = F.col("x") - F.col("min_x")
    sy = F.col("y") - F.col("min_y")
    rect = parse_region(region)
    if rect is None:
        out = shifted.withColumn("x", sx).withColumn("y", sy)
    else:
        x0, x1, y0, y1 = rect
        out = (
            shifted.filter(sx.between(x0, x1) & sy.between(y0, y1))
            .withColumn("x", sx - x0)
            .withColumn("y", sy - y0)
        )
    return out.select("sample", "gene", "x", "y", "midcounts", "status")


def rebin(gem: DataFrame, size: int = 50) -> DataFrame:
    """Grid position relative to the sample origin: ``cx = floor((x - min_x) / size)``; ``bin = 'cx_cy'``."""
    return (
        shift_origin(gem)
        .withColumn("cx", S.grid_index(F.col("x"), F.col("min_x"), size))
        .withColumn("cy", S.grid_index(F.col("y"), F.col("min_y"), size))
        .withColumn("bin", S.bin_key(F.col("cx"), F.col("cy")))
    )


def count_matrix(gem: DataFrame, size: int = 50) -> DataFrame:
    """Counts per sample, bin and gene with the three layers in one aggregate.

    ``total`` sums every row; ``spliced`` sums Spliced and Ambiguous rows;
    ``unspliced`` sums Unspliced rows.  Rows with a null status add to total only.
    """
    binned = rebin(gem.filter(F.col("gene").isNotNull()), size)
    m = F.col("midcounts")
    return (
        binned.groupBy("sample", "cx", "cy", "gene")
        .agg(
            F.sum(m).alias("total"),
            F.sum(F.when(F.col("status").isin(*SPLICED_STATUSES), m).otherwise(F.lit(0))).alias("spliced"),
            F.sum(F.when(F.col("status").isin(*UNSPLICED_STATUSES), m).otherwise(F.lit(0))).alias("unspliced"),
        )
        .select(
            "sample", S.bin_key(F.col("cx"), F.col("cy")).alias("bin"), "cx", "cy", "gene",
            F.col("total").cast("bigint").alias("total"),
            F.col("spliced").cast("bigint").alias("spliced"),
            F.col("unspliced").cast("bigint").alias("unspliced"),
        )
    )


def bin_table(matrix: DataFrame) -> DataFrame:
    """One row per sample and bin: ``bin_loc, cx, cy, n_counts, n_genes, spatial``."""
    return (
        matrix.groupBy("sample", "bin", "cx", "cy")
        .agg(F.sum("total").alias("n_counts"), F.count_if(F.col("total") > 0).alias("n_genes"))
        .select(
            "sample", "bin", "cx", "cy",
            F.col("n_counts").cast("bigint").alias("n_counts"),
            F.col("n_genes").cast("bigint").alias("n_genes"),
            F.array(F.col("cx").cast("float"), F.col("cy").cast("float")).alias("spatial"),
        )
    )


def gene_table(matrix: DataFrame) -> DataFrame:
    """One row per sample and gene present in the matrix."""
    return matrix.select("sample", "gene").distinct()


def build_index(matrix: DataFrame) -> DataFrame:
    """Zero-based codes of each sample's bins and genes in binary text order."""
    names = (
        matrix.select("sample", F.lit("bin").alias("kind"), F.col("bin").alias("name"))
        .unionByName(matrix.select("sample", F.lit("gene").alias("kind"), F.col("gene").alias("name")))
        .distinct()
    )
    return index_within_groups(names, ["sample", "kind"], "name", "code").select("sample", "kind", "name", "code")


def tile_samples(gem: DataFrame, size: int = 50) -> DataFrame:
    """Place name-sorted samples on a mosaic of ``m = ceil(sqrt(n))`` columns.

    Sample ``i`` moves by ``(W * floor(i / m), H * (i mod m))`` after its own origin
    shift, where ``W`` and ``H`` are the largest spans raised to the next strictly
    larger multiple of ``size``.
    """
    ext = extent(gem, size).select("sample", "min_x", "max_x", "min_y", "max_y")
    ext = ext.withColumn("i", F.row_number().over(Window.orderBy("sample")) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    w_span = F.max(F.col("max_x") - F.col("min_x")).over(Window.partitionBy())
    h_span = F.max(F.col("max_y") - F.col("min_y")).over(Window.partitionBy())
    placed = (
        ext.withColumn("m", F.ceil(F.sqrt(n.cast("double"))).cast("bigint"))
        .withColumn("W", (F.floor(w_span / F.lit(size)) + 1) * size)
        .withColumn("H", (F.floor(h_span / F.lit(size)) + 1) * size)
        .withColumn("dx", F.col("W") * F.floor(F.col("i") / F.col("m")) - F.col("min_x"))
        .withColumn("dy", F.col("H") * F.pmod(F.col("i"), F.col("m")) - F.col("min_y"))
        .select("sample", "dx", "dy")
    )
    return (
        gem.join(bounded_broadcast(placed), "sample")
        .withColumn("x", (F.col("x") + F.col("dx")).cast("bigint"))
        .withColumn("y", (F.col("y") + F.col("dy")).cast("bigint"))
        .select("sample", "gene", "x", "y", "midcounts", "status")
    )


def clean_gene_list(panel: DataFrame) -> DataFrame:
    """Trim white space (including carriage returns), drop empty values: ``gene, n_lines``."""
    trimmed = F.regexp_replace(F.col("gene"), r"^\s+|\s+$", "")
    return (
        panel.select(trimmed.alias("gene"))
        .filter(F.col("gene").isNotNull() & (F.col("gene") != ""))
        .groupBy("gene")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def annotated_gene_ids(annotation: DataFrame) -> DataFrame:
    return (
        annotation.select(G.attribute(F.col("attributes"), "gene_id").alias("gene"))
        .filter(F.col("gene").isNotNull())
        .distinct()
    )


def gene_panel_report(panel: DataFrame, annotation: DataFrame) -> DataFrame:
    """Cleaned gene list with ``known``: whether the id is a gene_id of the annotation."""
    known = bounded_broadcast(annotated_gene_ids(annotation).withColumn("known", F.lit(True)))
    return (
        clean_gene_list(panel)
        .join(known, "gene", "left")
        .select("gene", F.col("n_lines").cast("bigint"), F.coalesce(F.col("known"), F.lit(False)).alias("known"))
    )


def select_genes(df: DataFrame, genes: DataFrame) -> DataFrame:
    """Keep rows whose gene is in ``genes`` (a one-column ``gene`` frame)."""
    return df.join(bounded_broadcast(genes.select("gene").distinct()), "gene", "left_semi")


def merge_samples(matrix: DataFrame, genes: DataFrame | None = None, keep_position: bool = False) -> DataFrame:
    """Concatenate per-sample matrices with sample-prefixed bins, optionally on a gene list.

    With ``keep_position`` the bins keep their own grid position ``cx, cy``.
    """
    rows = matrix if genes is None else select_genes(matrix, genes)
    return rows.select(
        F.concat_ws("_", F.col("sample"), F.col("bin")).alias("bin"),
        "sample", "gene", "total", "spliced", "unspliced", *(["cx", "cy"] if keep_position else []),
    )


def load_annotation(annotation: DataFrame) -> DataFrame:
    """Typed annotation rows: trimmed text fields and the main attribute values."""
    attrs = F.col("attributes")
    return annotation.filter(~F.col("chrom").startswith("#")).select(
        F.trim(F.col("chrom")).alias("chrom"),
        F.trim(F.col("source")).alias("source"),
        F.trim(F.col("feature")).alias("feature"),
        F.col("start").cast("bigint").alias("start"),
        F.col("end").cast("bigint").alias("end"),
        F.trim(F.col("strand")).alias("strand"),
        G.attribute(attrs, "gene_id").alias("gene_id"),
        G.attribute(attrs, "gene_name").alias("gene_name"),
        G.attribute(attrs, "transcript_id").alias("transcript_id"),
        G.attribute(attrs, "exon_number").try_cast("int").alias("exon_number"),
    )


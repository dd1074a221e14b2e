"""Cluster-level jobs on the GEM chips: cluster graph, composition, embedding tables,
marker genes and layer shares.

The clustering used here is the spatial block labelling (``spatial_block_labels``):
it needs no embedding, so these jobs check and demonstrate the summaries on any
chip.  Every operator takes a ``labels`` table, so a real clustering such as
``spatial_domain_clusters`` plugs in unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.operators import clusters as CL
from tesserae.operators import markers as MK
from tesserae.operators import matrix as MX
from tesserae.operators import normalize as NM
from tesserae.plans.analysis import knn_graph
from tesserae.plans.preprocessing import clean_panel_genes, gem_matrix


def block_labels(matrix: DataFrame) -> DataFrame:
    """Spatial block labels of every bin of a count matrix."""
    return CL.spatial_block_labels(matrix.select("sample", "bin", "cx", "cy").distinct())


def cluster_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed over expected neighbour edges between clusters, for each pair of clusters."""
    labels = block_labels(gem_matrix(spark, data_dir))
    return CL.cluster_graph(knn_graph(spark, data_dir), labels)


def cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each chip among the bins of each cluster of the merged matrix."""
    merged = MX.merge_samples(gem_matrix(spark, data_dir), clean_panel_genes(spark, data_dir),
                              keep_position=True)
    labels = CL.spatial_block_labels(merged.select("sample", "bin", "cx", "cy").distinct())
    return CL.cluster_composition(labels)


def embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins in the spatial basis with cluster and counts, plus one label row per cluster."""
    bins = MX.bin_table(gem_matrix(spark, data_dir))
    coords = bins.select("sample", "bin", F.col("cx").alias("x"), F.col("cy").alias("y"))
    return CL.annotate_embedding(coords, CL.spatial_block_labels(bins), bins)


def layer_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spliced and unspliced shares per bin, per chip and per cluster."""
    m = gem_matrix(spark, data_dir)
    return CL.layer_proportions(m, block_labels(m))


def _marker_inputs(spark: SparkSession, data_dir: str):
    m = gem_matrix(spark, data_dir)
    return NM.log_transform(NM.normalize_total(m)), block_labels(m)


def rank_marker_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilcoxon rank-sum of each cluster against the rest, per gene."""
    expr, labels = _marker_inputs(spark, data_dir)
    return MK.rank_genes(expr, labels)


def top_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 best marker genes of each cluster."""
    expr, labels = _marker_inputs(spark, data_dir)
    return MK.top_markers(MK.rank_genes(expr, labels), 25)


def marker_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bin's expression of each cluster's 10 best markers, in heat-map order."""
    expr, labels = _marker_inputs(spark, data_dir)
    genes = MK.marker_genes(MK.top_markers(MK.rank_genes(expr, labels), 25), 10)
    return MK.marker_profiles(expr, labels, genes)


def dot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean expression and expressing share per cluster for each cluster's 10 best markers."""
    expr, labels = _marker_inputs(spark, data_dir)
    genes = MK.marker_genes(MK.top_markers(MK.rank_genes(expr, labels), 25), 10)
    return MK.dot_stats(expr, labels, genes)


def marker_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rank with each cluster's marker and adjusted p-value side by side."""
    expr, labels = _marker_inputs(spark, data_dir)
    return MK.marker_table(MK.top_markers(MK.rank_genes(expr, labels), 25))

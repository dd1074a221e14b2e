"""Jobs of the analysis stage on the GEM chips: QC, normalisation, embeddings, graphs, clusters.

Every job takes ``(spark, data_dir)``, builds the count matrix from ``gem_spots``
and returns a lazy DataFrame.  The per-chip analysis runs for all chips at once:
``sample`` is part of every key, so nothing loops over chips on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.operators import clusters as CL
from tesserae.operators import communities as CM
from tesserae.operators import decomposition as DC
from tesserae.operators import exports as EX
from tesserae.operators import layout as LY
from tesserae.operators import matrix as MX
from tesserae.operators import neighbors as NB
from tesserae.operators import normalize as NM
from tesserae.operators import qc as QC
from tesserae.operators import spatial as SG
from tesserae.operators import spectral as SP
from tesserae.plans.preprocessing import clean_panel_genes, gem_matrix
from tesserae.session import cut_lineage


def _bins(matrix: DataFrame) -> DataFrame:
    return matrix.select("sample", "bin").distinct()


def bin_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-bin detected genes and total counts with their log1p."""
    return QC.bin_qc(gem_matrix(spark, data_dir))


def gene_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene detection, totals, means over all bins and dropout."""
    m = gem_matrix(spark, data_dir)
    return QC.gene_qc(m, _bins(m))


def highest_expressed_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chip, the 30 genes with the largest mean share of bin counts."""
    return QC.highest_expressed(gem_matrix(spark, data_dir), 30)


def qc_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 20-bucket histograms of bin QC metrics per chip."""
    return QC.qc_distribution(QC.bin_qc(gem_matrix(spark, data_dir)))


def qc_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of bin QC metrics over all chips."""
    return QC.qc_quantiles_approx(QC.bin_qc(gem_matrix(spark, data_dir)))


def filter_bins(spark: SparkSession, data_dir: str, min_genes: int = 50, max_genes: int = 1000,
                min_bins: int = 3, max_total: float = 60000) -> DataFrame:
    """Bins surviving the analysis filters, with metrics over kept genes."""
    _, metrics, _ = QC.filter_matrix(gem_matrix(spark, data_dir), min_genes, max_genes, min_bins, max_total)
    return metrics


def filter_genes(spark: SparkSession, data_dir: str, min_genes: int = 50, max_genes: int = 1000,
                 min_bins: int = 3) -> DataFrame:
    """Genes detected in at least three bins after the detected-genes bin filter."""
    m = gem_matrix(spark, data_dir)
    step1 = QC.filter_bins_by_genes(QC.bin_qc(m), min_genes, max_genes)
    return QC.filter_genes(m, step1, min_bins)


def normalize_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts scaled to one million per bin."""
    return NM.normalize_total(gem_matrix(spark, data_dir))


def log_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + normalised counts)."""
    return NM.log_transform(NM.normalize_total(gem_matrix(spark, data_dir)))


def spatially_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose expression forms patterns on the chip, found without clustering."""
    matrix = cut_lineage(gem_matrix(spark, data_dir))
    bins = matrix.select("sample", "bin", "cx", "cy").distinct()
    return SG.morans_i(NM.log_transform(NM.normalize_total(matrix)), bins)


def log_expression(matrix: DataFrame):
    """Log-normalised expression, written once because every later step reads it several
    times (gene moments, scaling, PCA entries), and the bins it covers."""
    expr = cut_lineage(NM.log_transform(NM.normalize_total(matrix)))
    return expr, expr.select("sample", "bin").distinct()


def _log_expr(spark: SparkSession, data_dir: str):
    return log_expression(gem_matrix(spark, data_dir))


def highly_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-binned normalised dispersion and the variable-gene flag."""
    expr, bins = _log_expr(spark, data_dir)
    return NM.highly_variable(expr, bins)


def scaled_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped per-gene z-scores, sparse, with each gene's value for zero."""
    expr, bins = _log_expr(spark, data_dir)
    return NM.scale(expr, bins)


def hvg_pca(expr: DataFrame, bins: DataFrame, n_comps: int = 30):
    """Variable genes, scaled values and principal components of one prepared matrix."""
    hvg = NM.highly_variable(expr, bins).filter(F.col("highly_variable")).select("sample", "gene")
    scaled = NM.scale(expr, bins)
    return DC.pca(scaled, bins, hvg, n_comps)


def _pca(spark: SparkSession, data_dir: str):
    expr, bins = _log_expr(spark, data_dir)
    return hvg_pca(expr, bins)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal component scores of each bin over the highly variable genes."""
    scores, _ = _pca(spark, data_dir)
    return scores


def pca_variance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance and variance share of each principal component."""
    _, variance = _pca(spark, data_dir)
    return variance


def export_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three components per bin, in bin code order within each sample."""
    scores, _ = _pca(spark, data_dir)
    index = MX.build_index(gem_matrix(spark, data_dir)).filter(F.col("kind") == "bin")
    return (
        EX.first_components(scores, index)
        .orderBy("sample", "code")
        .select("sample", "bin", "pc1", "pc2", "pc3")
    )


def embedding_vectors(scores: DataFrame, n_dims: int, value: str = "score") -> DataFrame:
    """``sample, bin, vec``: the first ``n_dims`` components of a long embedding table."""
    return (
        scores.filter(F.col("component") < n_dims)
        .groupBy("sample", "bin")
        .agg(F.array_sort(F.collect_list(F.struct("component", value))).alias("c"))
        .select("sample", "bin", F.transform("c", lambda s: s[value].cast("double")).alias("vec"))
    )


def knn_graph(spark: SparkSession, data_dir: str, k: int = 30, n_dims: int = 15,
              metric: str = "euclidean") -> DataFrame:
    """Exact k nearest bins in principal component space."""
    scores, _ = _pca(spark, data_dir)
    return NB.knn(embedding_vectors(scores, n_dims), k, metric)


def knn_graph_approx(spark: SparkSession, data_dir: str, k: int = 30, n_dims: int = 15) -> DataFrame:
    """Approximate k nearest bins: multi-probe search over KMeans tiles."""
    scores, _ = _pca(spark, data_dir)
    return NB.knn(embedding_vectors(scores, n_dims), k, exact=False)


def neighbor_connectivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric fuzzy weights of the PCA neighbour graph."""
    return NB.connectivities(knn_graph(spark, data_dir))


def knn_graph_of(matrix: DataFrame, k: int = 30, n_dims: int = 15) -> DataFrame:
    """The exact PCA neighbour graph of a count matrix (log-normalised, variable genes, scaled)."""
    expr, bins = log_expression(matrix)
    scores, _ = hvg_pca(expr, bins)
    return NB.knn(embedding_vectors(scores, n_dims), k)


def embed_and_cluster(matrix: DataFrame, n_pcs: int = 30, pca_dims: int = 15, k: int = 30,
                      n_diffusion: int = 15, diffusion_dims: int = 10, clustering: str = "leiden") -> dict:
    """The embedding chain of one prepared count matrix, every step a table keyed by sample.

    log-normalise -> variable genes -> scale -> PCA -> kNN on ``pca_dims`` components ->
    connectivities -> diffusion map -> kNN on ``diffusion_dims`` diffusion components ->
    connectivities -> communities.  Returns the intermediate tables by name.
    """
    expr, bins = log_expression(matrix)
    hvg = NM.highly_variable(expr, bins)
    scaled = NM.scale(expr, bins)
    scores, variance = DC.pca(scaled, bins, hvg.filter(F.col("highly_variable")).select("sample", "gene"), n_pcs)
    scores = cut_lineage(scores)
    knn_pca = cut_lineage(NB.knn(embedding_vectors(scores, pca_dims), k))
    conn_pca = cut_lineage(NB.connectivities(knn_pca))
    dmap = cut_lineage(SP.diffusion_components(conn_pca, bins, n_diffusion))
    knn_final = cut_lineage(NB.knn(embedding_vectors(dmap, diffusion_dims, value="value"), k))
    conn_final = cut_lineage(NB.connectivities(knn_final))
    method = CM.leiden if clustering == "leiden" else CM.louvain
    clusters = cut_lineage(method(conn_final, bins))
    return {
        "bins": bins, "log_expression": expr, "variable_genes": hvg, "scaled": scaled, "pca": scores,
        "pca_variance": variance, "knn_pca": knn_pca, "connectivities_pca": conn_pca, "diffusion_map": dmap,
        "knn": knn_final, "connectivities": conn_final, "clusters": clusters,
    }


def diffusion_map(spark: SparkSession, data_dir: str, n_comps: int = 15) -> DataFrame:
    """Leading diffusion components of the PCA neighbour graph of each chip."""
    m = gem_matrix(spark, data_dir)
    conn = NB.connectivities(knn_graph(spark, data_dir))
    return SP.diffusion_components(conn, _bins(m), n_comps)


def final_connectivities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connectivities of the kNN graph (k = 30) on the first 10 diffusion components."""
    dmap = cut_lineage(diffusion_map(spark, data_dir))
    knn_final = cut_lineage(NB.knn(embedding_vectors(dmap, 10, value="value"), 30))
    return cut_lineage(NB.connectivities(knn_final))


def leiden_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected modularity communities of each chip's bins on the final neighbour graph."""
    return CM.leiden(final_connectivities(spark, data_dir), _bins(gem_matrix(spark, data_dir)))


def louvain_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity communities of each chip's bins on the final neighbour graph."""
    return CM.louvain(final_connectivities(spark, data_dir), _bins(gem_matrix(spark, data_dir)))


def filtered_matrix(spark: SparkSession, data_dir: str, min_genes: int = 50, max_genes: int = 1000,
                    min_bins: int = 3, max_total: float = 60000) -> DataFrame:
    """Count-matrix rows of the bins and genes that pass the analysis filters."""
    kept, _, _ = QC.filter_matrix(gem_matrix(spark, data_dir), min_genes, max_genes, min_bins, max_total)
    return kept


def spatial_domain_clusters(spark: SparkSession, data_dir: str, min_genes: int = 50, max_genes: int = 1000,
                            min_bins: int = 3, max_total: float = 60000) -> DataFrame:
    """Tissue domains of each chip: filters, embedding chain and connected communities."""
    kept = cut_lineage(filtered_matrix(spark, data_dir, min_genes, max_genes, min_bins, max_total))
    return embed_and_cluster(kept)["clusters"]


def first_two_components(scores: DataFrame) -> DataFrame:
    """First two principal components as layout start coordinates."""
    return scores.filter(F.col("component") < 2).groupBy("sample", "bin").agg(
        F.max(F.when(F.col("component") == 0, F.col("score"))).alias("x"),
        F.coalesce(F.max(F.when(F.col("component") == 1, F.col("score"))), F.lit(0.0)).alias("y"),
    )


def umap_layout(spark: SparkSession, data_dir: str, epochs: int = 30) -> DataFrame:
    """UMAP coordinates of each chip's bins on the final neighbour graph, started from PCA."""
    scores, _ = _pca(spark, data_dir)
    conn = final_connectivities(spark, data_dir)
    return LY.umap(conn, first_two_components(cut_lineage(scores)), epochs=epochs)


def force_layout(spark: SparkSession, data_dir: str, epochs: int = 30, seed_from_clusters: bool = False) -> DataFrame:
    """Force-directed coordinates of each chip's bins on the final neighbour graph.

    Started from PCA, or with ``seed_from_clusters`` from a layout of the abstracted
    graph of the connected communities.
    """
    conn = final_connectivities(spark, data_dir)
    if seed_from_clusters:
        bins = _bins(gem_matrix(spark, data_dir))
        labels = cut_lineage(CM.leiden(conn, bins))
        edges = conn.select("sample", F.col("src").alias("bin"), F.col("dst").alias("neighbor"))
        init = LY.cluster_graph_init(CL.cluster_graph(edges, labels), labels)
    else:
        scores, _ = _pca(spark, data_dir)
        init = first_two_components(cut_lineage(scores))
    return LY.force_atlas(conn, init, epochs=epochs)


def joint_atlas(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The embedding chain of all chips' bins as one data set on the cleaned gene list, and the chip of each bin.

    Bins are named ``<sample>_<bin>``; the second table is ``bin, chip, own``, with ``own`` the bin's name on its chip.
    """
    merged = MX.merge_samples(gem_matrix(spark, data_dir), clean_panel_genes(spark, data_dir))
    joint = merged.select(F.lit("atlas").alias("sample"), "bin", F.col("sample").alias("chip"), "gene",
                          "total", "spliced", "unspliced")
    own = F.expr("substring(bin, length(chip) + 2)").alias("own")
    return embed_and_cluster(cut_lineage(joint.drop("chip"))), joint.select("bin", "chip", own).distinct()


def multi_sample_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chips merged on the cleaned gene list and clustered jointly: each cluster's share of bins per chip."""
    tables, chips = joint_atlas(spark, data_dir)
    return CL.cluster_composition(tables["clusters"].join(chips, "bin").select(F.col("chip").alias("sample"), "bin", "cluster"))


def atlas_mixing(spark: SparkSession, data_dir: str, k: int = 29, n_dims: int = 15) -> DataFrame:
    """How well the chips mix among each bin's ``k`` nearest others in the joint embedding, per bin and cluster."""
    tables, chips = joint_atlas(spark, data_dir)
    vectors = embedding_vectors(tables["pca"], n_dims)
    labels = chips.join(tables["clusters"].select("bin", "cluster"), "bin", "left")
    mixed = CL.chip_mixing(cut_lineage(NB.nearest_with_ties(vectors, k)), labels)
    return mixed.select(F.col("chip").alias("sample"), F.col("own").alias("bin"), "cluster", "same_share", "expected_share",
                        "mixing", "cluster_mixing")

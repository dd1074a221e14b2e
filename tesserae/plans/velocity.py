"""Jobs of the velocity stage on the GEM chips, each taking ``(spark, data_dir)``.

The layers are prepared once per plan; smoothing uses the exact PCA neighbour
graph; the velocity model here is the steady-state ratio fitted on extreme bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.operators import clusters as CL
from tesserae.operators import dynamics as DY
from tesserae.operators import matrix as MX
from tesserae.operators import normalize as NM
from tesserae.operators import spectral as SP
from tesserae.operators import velocity as VL
from tesserae.plans import analysis as AN
from tesserae.plans.preprocessing import gem_matrix
from tesserae.session import cut_lineage, scratch_path
from tesserae.sources import datasets as DS


def filter_shared_counts(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Genes with enough counts in bins where both layers are seen."""
    return VL.filter_shared_counts(gem_matrix(spark, data_dir), min_shared)


def normalize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spliced and unspliced layers scaled to the median bin total of each layer."""
    return VL.normalize_layers(gem_matrix(spark, data_dir))


def prepared_layers(matrix: DataFrame) -> DataFrame:
    expr, bins = AN.log_expression(matrix)
    hvg = NM.highly_variable(expr, bins).filter(F.col("highly_variable")).select("sample", "gene")
    return VL.preprocess(matrix, hvg)


def velocity_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity layers: shared-count and variable-gene filters, normalised total and layers."""
    return prepared_layers(gem_matrix(spark, data_dir))


def velocity_state(spark: SparkSession, data_dir: str, with_fit: bool = True):
    """Shared inputs of the velocity jobs: matrix, bins with positions, neighbour graph,
    moments and the steady-state fit (each materialised once; the fit only when asked)."""
    matrix = cut_lineage(gem_matrix(spark, data_dir))
    bins = MX.bin_table(matrix)
    graph = cut_lineage(AN.knn_graph_of(matrix))
    mom = cut_lineage(VL.moments(prepared_layers(matrix), graph))
    fit = cut_lineage(VL.steady_state(mom, bins)) if with_fit else None
    return matrix, bins, graph, mom, fit


def velocity_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers averaged over each bin's 30 nearest neighbours (itself included)."""
    _, _, _, mom, _ = velocity_state(spark, data_dir, with_fit=False)
    return mom


def steady_state_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-gene steady-state ratio on extreme bins with its r2 and the velocity-gene flag."""
    _, _, _, _, fit = velocity_state(spark, data_dir)
    return fit


def velocity_graph_of(spark: SparkSession, data_dir: str):
    matrix, bins, graph, mom, fit = velocity_state(spark, data_dir)
    vgraph = cut_lineage(VL.velocity_graph(VL.steady_state_velocity(mom, fit), graph))
    return bins, vgraph


def velocity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each bin's velocity with the expression step to its two-step neighbours."""
    _, vgraph = velocity_graph_of(spark, data_dir)
    return vgraph


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-normalised transition probabilities along velocity."""
    _, vgraph = velocity_graph_of(spark, data_dir)
    return VL.transition_matrix(vgraph)


def _spatial(bins: DataFrame) -> DataFrame:
    return bins.select("sample", "bin", F.col("cx").cast("double").alias("px"), F.col("cy").cast("double").alias("py"))


def velocity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """One velocity arrow per bin on the spatial grid."""
    bins, vgraph = velocity_graph_of(spark, data_dir)
    return VL.project_velocity(VL.transition_matrix(vgraph), _spatial(bins))


def velocity_field_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity arrows smoothed on a 50 x 50 grid over the spatial basis."""
    bins, vgraph = velocity_graph_of(spark, data_dir)
    pos = _spatial(bins)
    arrows = cut_lineage(VL.project_velocity(VL.transition_matrix(vgraph), pos))
    return VL.velocity_field(arrows, pos)


def terminal_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root and end scores from the stationary states of the velocity chains."""
    bins, vgraph = velocity_graph_of(spark, data_dir)
    return VL.stationary_scores(cut_lineage(VL.transition_matrix(vgraph)), bins)


def _bin_times(bins: DataFrame) -> DataFrame:
    """Bin time along the chip's x axis: ``cx / max cx`` of the sample (0 when that is 0)."""
    top = F.max("cx").over(Window.partitionBy("sample"))
    return bins.select(
        "sample", "bin", "cx", "cy",
        F.when(top > 0, F.col("cx") / top).otherwise(F.lit(0.0)).alias("time"),
    )


def top_likelihood_genes(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """Genes by descending fit quality (steady-state r2), missing fits last, cut at ``n``."""
    _, _, _, _, fit = velocity_state(spark, data_dir)
    return VL.top_genes_by_score(fit.select("sample", "gene", "r2"), "r2", n)


def expression_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages of the 300 best-fitted genes along bin time, scaled per gene."""
    _, bins, _, mom, fit = velocity_state(spark, data_dir)
    genes = VL.top_genes_by_score(fit.select("sample", "gene", "r2"), "r2", 300)
    return VL.expression_trends(mom, _bin_times(bins).select("sample", "bin", "time"), genes)


def rank_dynamical_genes(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per cluster, velocity genes ranked by how well the fit explains that cluster's bins."""
    _, bins, _, mom, fit = velocity_state(spark, data_dir)
    labels = CL.spatial_block_labels(bins)
    return VL.rank_dynamical_genes(mom, fit, labels, n)


def gene_portraits(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Moments, fit, velocity, time and position of every bin for the ``n`` best-fitted genes."""
    _, bins, _, mom, fit = velocity_state(spark, data_dir)
    genes = VL.top_genes_by_score(fit.select("sample", "gene", "r2"), "r2", n)
    return VL.gene_portraits(mom, fit, _bin_times(bins), genes)


def directed_cluster_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net velocity flow between clusters with a confidence per directed pair."""
    bins, vgraph = velocity_graph_of(spark, data_dir)
    return CL.directed_cluster_graph(vgraph, CL.spatial_block_labels(bins))


def genes_to_fit(fit: DataFrame) -> DataFrame:
    """Velocity genes of each sample; of a sample without any, all genes, so that every chip gets a latent time."""
    any_gene = F.max("velocity_gene").over(Window.partitionBy("sample"))
    return fit.withColumn("any", any_gene).where("velocity_gene or not any").select("sample", "gene")


def kinetics_of(mom: DataFrame, bins: DataFrame, fit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fitted kinetic parameters and per-bin times of the genes to fit (both written)."""
    params = cut_lineage(DY.fit_dynamics(mom, bins, genes_to_fit(fit)))
    return params, cut_lineage(DY.fitted_times(params, mom, bins))


def kinetics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    _, bins, _, mom, fit = velocity_state(spark, data_dir)
    return kinetics_of(mom, bins, fit)


def dynamics_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene rates, switch time and likelihood of the kinetic model, with every bin's fitted time."""
    params, times = kinetics(spark, data_dir)
    return times.join(params, ["sample", "gene"]).select(
        "sample", "gene", "bin", "fit_t", "alpha", "beta", "gamma", "t_switch", "scaling", "fit_likelihood")


def dynamical_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity ``beta u(t) - gamma s(t)`` per bin and gene from the fitted kinetic model."""
    params, times = kinetics(spark, data_dir)
    return DY.dynamical_velocity(params, times)


def root_bins(scores: DataFrame) -> DataFrame:
    """The bin with the highest root score of each sample (ties by bin text)."""
    return scores.groupBy("sample").agg(
        F.max_by("bin", F.struct("root_score", F.col("bin"))).alias("bin"))


def latent_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shared time per bin from gene-wise fitted times, measured from the root bin."""
    matrix, bins, graph, mom, fit = velocity_state(spark, data_dir)
    params, times = kinetics_of(mom, bins, fit)
    vgraph = cut_lineage(VL.velocity_graph(VL.steady_state_velocity(mom, fit), graph))
    scores = cut_lineage(VL.stationary_scores(cut_lineage(VL.transition_matrix(vgraph)), bins))
    return DY.latent_time(params, times, root_bins(scores), graph)


def pseudotime_from(trans: DataFrame, bins: DataFrame, root: DataFrame, n_comps: int = 10) -> DataFrame:
    """Diffusion distance of each bin from the root bin of its sample along symmetrised transitions, in [0, 1]."""
    rev = trans.select("sample", F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("probability").alias("q"))
    sym = trans.join(rev, ["sample", "src", "dst"], "full_outer").select(
        "sample", "src", "dst",
        ((F.coalesce("probability", F.lit(0.0)) + F.coalesce("q", F.lit(0.0))) / 2.0).alias("weight"))
    comps = cut_lineage(SP.diffusion_components(sym, bins.select("sample", "bin"), n_comps))
    return VL.diffusion_pseudotime(comps, root)


def velocity_pseudotime(spark: SparkSession, data_dir: str, n_comps: int = 10) -> DataFrame:
    """Diffusion distance from the root bin along the symmetrised velocity graph, scaled to [0, 1]."""
    bins, vgraph = velocity_graph_of(spark, data_dir)
    trans = cut_lineage(VL.transition_matrix(vgraph))
    scores = cut_lineage(VL.stationary_scores(trans, bins))
    return pseudotime_from(trans, bins, root_bins(scores), n_comps)


def velocity_recipe(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The velocity stage end to end; returns one row per bin and saves the tables as a data set.

    Layers are prepared and smoothed over the neighbour graph, the steady-state and
    kinetic models are fitted, the kinetic velocities give the velocity graph and transitions,
    which give spatial arrows, root and end scores and the latent time.
    """
    matrix, bins, graph, mom, fit = velocity_state(spark, data_dir)
    params, times = kinetics_of(mom, bins, fit)
    velocities = cut_lineage(DY.dynamical_velocity(params, times))
    moving = velocities.join(mom.select("sample", "bin", "gene", "ms"), ["sample", "bin", "gene"], "left").fillna(0.0, ["ms"])
    vgraph = cut_lineage(VL.velocity_graph(moving, graph))
    trans = cut_lineage(VL.transition_matrix(vgraph))
    arrows = cut_lineage(VL.project_velocity(trans, _spatial(bins)))
    scores = cut_lineage(VL.stationary_scores(trans, bins))
    latent = DY.latent_time(params, times, root_bins(scores), graph)
    table = (
        bins.select("sample", "bin", "cx", "cy")
        .join(arrows, ["sample", "bin"], "left")
        .join(scores, ["sample", "bin"], "left")
        .join(latent, ["sample", "bin"], "left")
        .select("sample", "bin", "cx", "cy", "dx", "dy", "root_score", "end_score", "latent_time")
    )
    DS.save_dataset({
        "bins": table, "moments": mom, "steady_state": fit, "kinetics": params, "velocity": velocities,
        "velocity_graph": vgraph, "transitions": trans,
    }, path or scratch_path(spark, "velocity"))
    return table

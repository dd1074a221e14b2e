"""Principal components of the sparse scaled matrix, per sample.

The dense matrix is ``X[b, g] = value`` for present entries and ``zero_value[g]``
elsewhere.  Covariance ignores a per-column shift, so it is computed from the sparse
differences ``d = value - zero_value`` and the matrix is never densified:

1. entries are grouped into one sparse vector per bin (bounded by the gene count);
2. each task adds ``d_b d_b^T`` of its bins into a dense genes x genes block (BLAS);
3. Spark sums the partial blocks row by row;
4. one group per sample (genes x genes, never bins) is eigen-decomposed with NumPy;
   samples with too many genes for that are left to :mod:`tesserae.operators.subspace`;
5. scores are products of blocks of whole bins with the loadings of their sample, plus a
   per-component offset, so bins without any selected gene still get their scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.operators.joins import bounded_broadcast
from tesserae.operators.qc import bins_per_sample
from tesserae.operators.ranking import index_within_groups
from tesserae.operators.subspace import leading_components
from tesserae.session import cut_lineage

# Genes up to which a task holds a genes x genes matrix (32 MB, some copies of it while it is decomposed).
_DENSE_GENES = 2048

# Entries of about so many whole bins, and loadings of so many genes in a row, meet in one task.
_ENTRIES, _GENES = 500_000, 4096

_GRAM_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("row", T.ArrayType(T.DoubleType())),
])

_EIGEN_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("component", T.IntegerType()),
    T.StructField("variance", T.DoubleType()),
    T.StructField("total_variance", T.DoubleType()),
    T.StructField("loadings", T.ArrayType(T.DoubleType())),
])


def _gram_partials(batches):
    """Per partition, ordered by sample: the dense sum of outer products of each sample's bin vectors."""
    current, m = None, None
    for pdf in batches:
        for sample, idx, vals, g in zip(pdf["sample"], pdf["idx"], pdf["vals"], pdf["n_genes"]):
            if sample != current:
                if m is not None:
                    yield _gram_rows(current, m)
                current, m = sample, np.zeros((int(g), int(g)))
            ii = np.asarray(idx, dtype=np.int64)
            vv = np.asarray(vals, dtype=np.float64)
            m[np.ix_(ii, ii)] += np.outer(vv, vv)
    if m is not None:
        yield _gram_rows(current, m)


def _gram_rows(sample: str, m: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"sample": sample, "i": np.arange(m.shape[0], dtype=np.int32), "row": list(m)})


def _eigen(n_comps: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        sample = pdf["sample"].iloc[0]
        n = float(pdf["n_bins"].iloc[0])
        mu = np.asarray(pdf["mu"], dtype=np.float64)
        gram = np.vstack(pdf["row"].to_numpy())
        cov = (gram - n * np.outer(mu, mu)) / (n - 1.0) if n > 1 else np.zeros_like(gram)
        cov = (cov + cov.T) / 2.0
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")
        k = int(min(n_comps, max(n - 1, 0), len(mu)))
        rows = []
        total = float(np.trace(cov))
        for c in range(k):
            v = vecs[:, order[c]]
            j = int(np.argmax(np.abs(v)))  # first index of the largest magnitude
            if v[j] < 0:
                v = -v
            rows.append((sample, c, float(vals[order[c]]), total, v.tolist()))
        return pd.DataFrame(rows, columns=["sample", "component", "variance", "total_variance", "loadings"])
    return run


def _wide(entries: DataFrame, gidx: DataFrame, mu: DataFrame, samples: list, n_comps: int) -> tuple[DataFrame, DataFrame]:
    """``sample, component, variance, total_variance`` and loadings of the samples with many genes."""
    names = F.col("sample").isin([r["sample"] for r in samples])
    bins, genes = ({r["sample"]: r[c] for r in samples} for c in ("n_bins", "n_genes"))
    entries = cut_lineage(entries.where(names))
    means = gidx.where(names).select("sample", F.col("gi").alias("i")).join(mu, ["sample", "i"], "left").select(
        "sample", F.col("i").alias("gi"), F.coalesce("mu", F.lit(0.0)).alias("mu"))
    means = cut_lineage(means)
    squares = {r["sample"]: r["s"] for r in entries.groupBy("sample").agg(F.sum(F.col("d") * F.col("d")).alias("s")).collect()}
    shift = {r["sample"]: r["s"] for r in means.groupBy("sample").agg(F.sum(F.col("mu") * F.col("mu")).alias("s")).collect()}
    values, found = leading_components(entries, means, bins, genes, n_comps)
    rows = [(s, c, float(v), (squares[s] - bins[s] * shift[s]) / max(bins[s] - 1, 1))
            for s, of_sample in values.items() for c, v in enumerate(of_sample)]
    eig = entries.sparkSession.createDataFrame(rows, "sample string, component int, variance double, total_variance double")
    # the largest loading is positive, the first of equal ones
    peak = found.groupBy("sample", "component").agg(F.max_by("loading", F.struct(F.abs("loading"), -F.col("gi"))).alias("peak"))
    sign = F.when(F.col("peak") < 0, -F.col("loading")).otherwise(F.col("loading"))
    return eig, cut_lineage(found.join(F.broadcast(peak), ["sample", "component"]).select("sample", "component", "gi", sign.alias("loading")))


def _products(entries: DataFrame, loadings: DataFrame) -> DataFrame:
    """``sample, bin, sums``: the products of each bin's entries with the loadings, an array by component."""
    parts = entries.groupBy("sample").agg(F.ceil(F.count(F.lit(1)) / _ENTRIES).cast("int").alias("parts"))
    dealt = (
        entries.where("bin IS NOT NULL").join(F.broadcast(parts), "sample")
        .select("sample", F.pmod(F.xxhash64("bin"), "parts").cast("int").alias("block"), "bin", "gi", "d")
    )
    sent = (
        loadings.groupBy("sample", "component", F.floor(F.col("gi") / _GENES).alias("chunk"))
        .agg(F.collect_list(F.struct("gi", "loading")).alias("part"))
        .join(F.broadcast(parts), "sample")
        .select(F.col("sample").alias("of_sample"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_block"),
                "component", "part")
    )
    schema = pa.schema([("sample", pa.string()), ("bin", pa.string()), ("sums", pa.list_(pa.float64()))])

    def multiply(block: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(block) or not len(vectors):
            return schema.empty_table()
        names = block["bin"].combine_chunks().dictionary_encode()
        rows, genes, values = names.indices.to_numpy(), block["gi"].to_numpy(), block["d"].to_numpy()
        sums = np.zeros((len(names.dictionary), max(vectors["component"].to_pylist()) + 1))
        for component in range(sums.shape[1]):
            vector = np.zeros(genes.max() + 1)
            for part in vectors.filter(pc.equal(vectors["component"], component))["part"]:
                at, loading = (part.values.field(c).to_numpy() for c in ("gi", "loading"))
                used = at < len(vector)
                vector[at[used]] = loading[used]
            sums[:, component] = np.bincount(rows, values * vector[genes], len(sums))
        ends = np.arange(len(sums) + 1, dtype=np.int32) * sums.shape[1]
        return pa.table([pa.repeat(block["sample"][0], len(sums)), names.dictionary, pa.ListArray.from_arrays(ends, sums.ravel())],
                        schema=schema)

    return dealt.groupBy("sample", "block").cogroup(sent.groupBy("of_sample", "of_block")).applyInArrow(
        multiply, "sample string, bin string, sums array<double>")


def pca(scaled: DataFrame, bins: DataFrame, genes: DataFrame, n_comps: int = 30, dense_genes: int = _DENSE_GENES):
    """Principal components per sample over ``genes`` (``sample, gene`` rows).

    ``scaled`` has ``sample, bin, gene, value, zero_value``; ``bins`` lists every bin of
    each sample.  Returns ``(scores, variance)``: ``scores(sample, bin, component,
    score)`` and ``variance(sample, component, variance, ratio)``.  Component signs make
    the largest-magnitude loading positive (first gene in text order on ties).  Samples with
    more than ``dense_genes`` genes are decomposed iteratively.
    """
    gidx = index_within_groups(genes.select("sample", "gene").distinct(), ["sample"], "gene", "gi")
    gidx = gidx.withColumn("gi", F.col("gi").cast("int"))
    n_genes = gidx.groupBy("sample").agg(F.count(F.lit(1)).cast("int").alias("n_genes"))
    gidx_b = bounded_broadcast(gidx)
    entries = (
        scaled.join(gidx_b, ["sample", "gene"])
        .select("sample", "bin", "gi", (F.col("value") - F.col("zero_value")).alias("d"))
    )
    nb = bins_per_sample(bins)
    vectors = (
        entries.groupBy("sample", "bin")
        .agg(F.collect_list("gi").alias("idx"), F.collect_list("d").alias("vals"))
        .join(bounded_broadcast(n_genes.where(F.col("n_genes") <= dense_genes)), "sample")
        .sortWithinPartitions("sample")
    )
    partial = vectors.mapInPandas(_gram_partials, _GRAM_SCHEMA)
    gram = partial.groupBy("sample", "i").agg(
        F.aggregate(
            F.collect_list("row"),
            F.lit(None).cast("array<double>"),
            lambda acc, r: F.when(acc.isNull(), r).otherwise(F.zip_with(acc, r, lambda a, b: a + b)),
        ).alias("row")
    )
    mu = (
        entries.groupBy("sample", "gi").agg(F.sum("d").alias("s"))
        .join(nb, "sample")
        .select("sample", F.col("gi").alias("i"), (F.col("s") / F.col("n_bins")).alias("mu"))
    )
    full = (
        gram.join(mu, ["sample", "i"], "left")
        .join(nb, "sample")
        .select("sample", "i", "row", F.coalesce(F.col("mu"), F.lit(0.0)).alias("mu"), "n_bins")
    )
    eig = full.groupBy("sample").applyInPandas(_eigen(n_comps), _EIGEN_SCHEMA)
    eig = cut_lineage(eig)
    loadings = eig.select(
        "sample", "component", F.posexplode("loadings").alias("gi", "loading")
    ).withColumn("gi", F.col("gi").cast("int"))
    eig = eig.drop("loadings")
    wide = n_genes.where(F.col("n_genes") > dense_genes).join(nb, "sample").collect()
    if wide:
        more, more_loadings = _wide(entries, gidx, mu, wide, n_comps)
        eig, loadings = eig.unionByName(more), loadings.unionByName(more_loadings)

    variance = eig.select(
        "sample", "component", "variance",
        F.try_divide(F.col("variance"), F.col("total_variance")).alias("ratio"),
    )
    offsets = (
        loadings.join(mu.withColumnRenamed("i", "gi"), ["sample", "gi"])
        .groupBy("sample", "component").agg(F.sum(F.col("mu") * F.col("loading")).alias("offset"))
    )
    comps = eig.select("sample", "component").join(offsets, ["sample", "component"], "left").groupBy("sample").agg(
        F.collect_list(F.struct("component", F.coalesce("offset", F.lit(0.0)).alias("offset"))).alias("comps"))
    # a bin is one row until its scores are listed
    scores = (
        bins.select("sample", "bin").join(bounded_broadcast(comps), "sample")
        .join(_products(entries, loadings), ["sample", "bin"], "left")
        .select("sample", "bin", "sums", F.inline("comps"))
        .select(
            "sample", "bin", F.col("component").cast("int"),
            (F.coalesce(F.get("sums", "component"), F.lit(0.0)) - F.col("offset")).alias("score"),
        )
    )
    return scores, variance

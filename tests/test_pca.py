"""Principal components of samples with many genes agree with a dense decomposition."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tesserae.operators import decomposition as DC
from tesserae.operators import subspace


@pytest.mark.parametrize("n_bins", [150, 4])
def test_many_genes(spark, monkeypatch, n_bins):
    monkeypatch.setattr(subspace, "_ENTRIES", 500)
    monkeypatch.setattr(subspace, "_GENES", 32)
    rng = np.random.default_rng(4)
    shape = (n_bins, 90)
    data = np.where(rng.random(shape) < 0.3, rng.gamma(2.0, size=shape), 0.0) * np.linspace(1, 2, 90)
    zero = -data.mean(axis=0)
    rows = [("S", f"b{i:03d}", f"g{j:02d}", float(data[i, j] + zero[j]), float(zero[j])) for i, j in zip(*np.nonzero(data))]
    scaled = spark.createDataFrame(rows, "sample string, bin string, gene string, value double, zero_value double")
    bins = spark.createDataFrame([("S", f"b{i:03d}") for i in range(n_bins)], "sample string, bin string")
    scores, variance = DC.pca(scaled, bins, scaled.select("sample", "gene"), 5, dense_genes=50)

    used = data[:, np.any(data, axis=0)]
    centred = used - used.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / (n_bins - 1))
    k = min(5, n_bins - 1)
    got = variance.orderBy("component").toPandas()
    assert np.allclose(got["variance"], values[::-1][:k])
    assert np.allclose(got["ratio"], values[::-1][:k] / values.sum())
    table = scores.toPandas().pivot(index="bin", columns="component", values="score").sort_index().to_numpy()
    leading = vectors[:, ::-1][:, :k]
    leading = leading * np.sign(leading[np.abs(leading).argmax(axis=0), range(k)])
    assert np.allclose(table, centred @ leading, atol=1e-5)


def test_scores_by_blocks_of_bins(spark, monkeypatch):
    monkeypatch.setattr(DC, "_ENTRIES", 300)
    monkeypatch.setattr(DC, "_GENES", 16)
    rng = np.random.default_rng(5)
    data = {s: np.where(rng.random((n, 40)) < 0.4, rng.gamma(2.0, size=(n, 40)), 0.0) for s, n in (("S", 120), ("T", 3))}
    data["S"][7] = 0  # a bin without any entry
    rows = [(s, f"b{i:03d}", f"g{j:02d}", float(x[i, j]), 0.0) for s, x in data.items() for i, j in zip(*np.nonzero(x))]
    scaled = spark.createDataFrame(rows, "sample string, bin string, gene string, value double, zero_value double")
    bins = spark.createDataFrame([(s, f"b{i:03d}") for s, x in data.items() for i in range(len(x))], "sample string, bin string")
    scores, _ = DC.pca(scaled, bins, scaled.select("sample", "gene"), 6)

    got = scores.toPandas()
    for s, x in data.items():
        centred = x - x.mean(axis=0)
        leading = np.linalg.svd(centred, full_matrices=False)[2][:min(6, len(x) - 1)]
        table = got[got["sample"] == s].pivot(index="bin", columns="component", values="score").sort_index().to_numpy()
        assert np.allclose(np.abs(table), np.abs(centred @ leading.T), atol=1e-8)
    # entries are never multiplied by the number of components
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[sample#\d+, bin#\d+, component#\d+", plan)

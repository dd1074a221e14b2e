"""Exact k nearest neighbours agree with brute force, including ties and tiny samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tesserae.operators import neighbors as NB


def brute(vecs, names, k, metric):
    out = {}
    for i, a in enumerate(vecs):
        if metric == "manhattan":
            d = np.abs(vecs - a).sum(1)
        elif metric == "correlation":
            d = np.array([1 - np.corrcoef(a, b)[0, 1] for b in vecs])
            d[i] = 0.0
        else:
            d = np.sqrt(((vecs - a) ** 2).sum(1))
        order = sorted(range(len(vecs)), key=lambda j: (round(d[j], 9), j != i, names[j]))[:k]
        out[names[i]] = [names[j] for j in order]
    return out


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "correlation"])
def test_exact_knn(spark, metric):
    rng = np.random.default_rng(5)
    vecs = np.round(rng.normal(size=(120, 4)), 1)
    vecs[7] = vecs[3]  # a duplicate point: distance ties
    names = [f"b{i:03d}" for i in range(120)]
    rows = [("S", n, v.tolist()) for n, v in zip(names, vecs)] + [("T", "only", [0.0, 1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "sample string, bin string, vec array<double>")
    got = NB.knn(df, k=10, metric=metric, tile_size=16).toPandas()
    want = brute(vecs, names, 10, metric)
    s = got[got["sample"] == "S"].sort_values(["bin", "rank"])
    for b, grp in s.groupby("bin"):
        assert grp["rank"].tolist() == list(range(1, 11))
        assert grp["neighbor"].iloc[0] == b
        ours = grp["distance"].to_numpy()
        assert np.all(np.diff(ours) >= -1e-12)
        assert grp["neighbor"].tolist() == want[b]
    t = got[got["sample"] == "T"]
    assert t["neighbor"].tolist() == ["only"]


def test_approximate_recall(spark):
    rng = np.random.default_rng(9)
    n = 3000
    vecs = rng.normal(size=(n, 5))
    names = [f"b{i:04d}" for i in range(n)]
    df = spark.createDataFrame([("S", nm, v.tolist()) for nm, v in zip(names, vecs)],
                               "sample string, bin string, vec array<double>")
    got = NB.knn(df, k=10, exact=False, tile_size=64).toPandas()
    d2 = ((vecs[:, None, :] - vecs[None, :, :]) ** 2).sum(-1)
    want = {names[i]: {names[j] for j in np.argsort(d2[i], kind="stable")[:10]} for i in range(n)}
    recall = np.mean([len(set(g["neighbor"]) & want[b]) / 10 for b, g in got.groupby("bin")])
    assert got.groupby("bin").size().eq(10).all()
    assert recall >= 0.9


def test_approximate_recall_in_many_dimensions(spark):
    """Without structure in 15 dimensions, near tiles hold few of the neighbours, so the search has to widen."""
    rng = np.random.default_rng(11)
    n, k = 40_000, 30
    vecs = rng.normal(size=(n, 15))
    df = spark.createDataFrame(pd.DataFrame({"sample": "S", "bin": np.arange(n).astype(str), "vec": list(vecs)}))
    got = NB.knn(df, k=k, exact=False, tile_size=512).select("bin", "neighbor", "distance").toPandas().astype(
        {"bin": int, "neighbor": int})
    assert got.groupby("bin").size().eq(k).all() and not got.duplicated(["bin", "neighbor"]).any()
    assert np.allclose(got["distance"], np.linalg.norm(vecs[got["bin"]] - vecs[got["neighbor"]], axis=1))
    asked = rng.choice(n, 500, replace=False)
    near = np.argpartition(((vecs[asked, None, :4] - vecs[None, :, :4]) ** 2).sum(2) + sum(
        (vecs[asked, None, d] - vecs[None, :, d]) ** 2 for d in range(4, 15)), k, axis=1)[:, :k]
    found = got.groupby("bin")["neighbor"].agg(set)
    assert np.mean([len(found[a] & set(w)) / k for a, w in zip(asked.tolist(), near.tolist())]) >= 0.9


def test_equal_bins_do_not_multiply_what_a_search_returns(spark):
    """Made-up chip where most bins are equal, as bins without any variable gene are."""
    names = [f"b{i:03d}" for i in range(300)]
    rows = [("S", n, [0.5, 0.5] if i % 5 else [float(i), 1.0]) for i, n in enumerate(names)]
    tiles = spark.createDataFrame([("S", t, rows[lo:lo + 75]) for t, lo in zip(("t00", "t01", "t10", "t11"), range(0, 300, 75))],
                                  "sample string, tile string, bins array<struct<sample string, bin string, vec array<double>>>")
    pairs = spark.createDataFrame([("S", t, u) for t in ("t00", "t01", "t10", "t11") for u in ("t00", "t01", "t10", "t11")],
                                  "sample string, t string, u string")
    found = NB._search(tiles, pairs, 4, "euclidean").toPandas()
    assert found.groupby("bin").size().eq(4).all() and len(found) == 1200
    want = brute(np.array([r[2] for r in rows]), names, 4, "euclidean")
    assert {b: set(g["neighbor"]) for b, g in found.groupby("bin")} == {b: set(w) for b, w in want.items()}


def test_search_for_the_kernel_width_sums_once_per_step(spark):
    sigma = NB._solve_sigma(F.col("ds"), F.col("rho"), F.col("target"))
    assert str(sigma).lower().count("exp(") == 1
    row = spark.range(1).select(F.array(*map(F.lit, (1.0, 2.0, 4.0))).alias("ds"), F.lit(1.0).alias("rho"), F.lit(2.0).alias("target"))
    found = row.select(sigma).first()[0]
    assert abs(1 + np.exp(-1 / found) + np.exp(-3 / found) - 2) < 1e-9

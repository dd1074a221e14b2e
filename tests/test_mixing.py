"""Mixing of chips among nearest neighbours, against all pairs of bins in NumPy."""

import numpy as np

from tesserae.operators.clusters import chip_mixing
from tesserae.operators.neighbors import nearest_with_ties


def test_mixing_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    places = np.concatenate([rng.normal(size=(80, 2)), np.zeros((40, 2)), rng.normal(size=(30, 2)) + 9])
    chips = np.array(["a" if i % 3 else "b" for i in range(120)] + ["c"] * 30)
    clusters = [None if i < 5 else "far" if i >= 120 else "near" for i in range(150)]
    k = 10
    rows = [("s", f"b{i}", p.tolist()) for i, p in enumerate(places)]
    near = nearest_with_ties(spark.createDataFrame(rows, "sample string, bin string, vec array<double>"), k)
    labels = spark.createDataFrame([(f"b{i}", *x) for i, x in enumerate(zip(chips.tolist(), clusters))],
                                   "bin string, chip string, cluster string")
    got = {r["bin"]: r for r in chip_mixing(near, labels).collect()}
    assert len(got) == 150
    mixing = []
    for i, place in enumerate(places):
        d = np.linalg.norm(places - place, axis=1)
        d[i] = np.inf
        last = np.sort(d)[k - 1]
        closer, tied = d < last - 1e-5, np.abs(d - last) <= 1e-5
        same = ((chips == chips[i]) * (closer + tied * (k - closer.sum()) / tied.sum())).sum() / k
        expected = ((chips == chips[i]).sum() - 1) / 149
        mixing.append((1 - same) / (1 - expected))
        assert np.allclose([got[f"b{i}"][c] for c in ("same_share", "expected_share", "mixing")], [same, expected, mixing[-1]])
    assert np.isclose(got["b140"]["cluster_mixing"], np.mean(mixing[120:])) and got["b0"]["cluster_mixing"] is None


def test_single_chips_and_bins(spark):
    one = spark.createDataFrame([("b", "a", "0")], "bin string, chip string, cluster string")
    none = spark.createDataFrame([], "bin string, neighbor string, weight double")
    row = chip_mixing(none, one).first()
    assert row["same_share"] is None and row["expected_share"] is None and row["mixing"] is None

"""Moran's I against the formula over all pairs of bins, and chips too small for it."""

import numpy as np

from tesserae.operators.spatial import morans_i


def test_morans_i(spark):
    rng = np.random.default_rng(6)
    cells = [(x, y) for x in range(6) for y in range(5) if (x, y) != (2, 2)]
    values = np.where(rng.random(len(cells)) < 0.4, 0.0, rng.random(len(cells)).round(2))
    bins = [("a", f"{x}_{y}", x, y) for x, y in cells] + [("one", "0_0", 0, 0)]
    expr = [("a", f"{x}_{y}", "g", float(v)) for (x, y), v in zip(cells, values) if v] + [
        ("one", "0_0", "g", 2.0), *[("a", b[1], "flat", 1.5) for b in bins[:-1]]]
    got = {(r["sample"], r["gene"]): r for r in morans_i(
        spark.createDataFrame(expr, "sample string, bin string, gene string, value double"),
        spark.createDataFrame(bins, "sample string, bin string, cx long, cy long")).collect()}
    near = np.array([[abs(a - c) + abs(b - d) == 1 for c, d in cells] for a, b in cells], float)
    centred = values - values.mean()
    want = len(cells) / near.sum() * (centred @ near @ centred) / (centred @ centred)
    assert np.isclose(got["a", "g"]["morans_i"], want) and got["a", "g"]["z_score"] is not None
    for key in (("a", "flat"), ("one", "g")):
        assert got[key]["morans_i"] is None and got[key]["z_score"] is None

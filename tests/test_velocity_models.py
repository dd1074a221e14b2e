"""Velocity graph against dense NumPy, and kinetics against planted rates.  All values are made up."""

from __future__ import annotations

import numpy as np
import pytest
from tesserae.operators import velocity as VL


def test_velocity_graph_equals_dense_correlations(spark):
    rng = np.random.default_rng(3)
    n, genes = 40, 7
    ms, v = rng.random((2, n, genes))
    present = rng.random((n, genes)) < 0.7
    present[5] = False  # a bin without any row
    ms, v = ms * present, v * present
    velocity = spark.createDataFrame(
        [("S1", f"b{i}", f"g{g}", float(ms[i, g]), float(v[i, g])) for i, g in zip(*np.nonzero(present))],
        "sample string, bin string, gene string, ms double, velocity double")
    near = {i: {(i + d) % n for d in (0, 1, 2, 5)} for i in range(n)}
    graph = spark.createDataFrame([("S1", f"b{i}", f"b{j}") for i in near for j in near[i]]
                                  + [("no velocity", "x", "y"), ("no velocity", "y", "x")],
                                  "sample string, bin string, neighbor string")
    expected = {}
    for i in range(n):
        for j in set().union(*(near[m] for m in near[i])) - {i}:
            if v[i].std() > 0 and (ms[j] - ms[i]).std() > 0:
                expected[f"b{i}", f"b{j}"] = np.corrcoef(ms[j] - ms[i], v[i])[0, 1]
    found = {(r["src"], r["dst"]): r["cosine"] for r in VL.velocity_graph(velocity, graph).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k], abs=1e-9) for k in expected)


def test_candidates_of_near_sources_share_a_row(spark):
    """Made-up ring of bins: the many two-step paths between them never become rows."""
    n, steps = 60, (0, 1, 2, 3, -1, -2, -3)
    graph = spark.createDataFrame([("S1", f"b{i}", f"b{(i + d) % n}") for i in range(n) for d in steps],
                                  "sample string, bin string, neighbor string")
    rows = VL.two_step_candidates(graph).collect()
    pairs = [(r["bins"][a], r["bins"][b]) for r in rows for a, b in zip(r["src"], r["dst"])]
    assert len(rows) < n / 2
    assert sorted(pairs) == sorted((f"b{i}", f"b{(i + d) % n}") for i in range(n) for d in range(-6, 7) if d)

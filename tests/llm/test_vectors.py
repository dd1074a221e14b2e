"""Vector search and vector groups against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tesserae.llm import metric_join, topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows(n=500, width=20, seed=1):
    rng = np.random.default_rng(seed)
    v = rng.standard_normal((n, width)) * rng.choice([0.2, 1, 3], (n, 1))
    v[n // 2:n // 2 + 60] = v[0] + rng.standard_normal((60, width)) * 0.08
    v[-20:] = v[:20]  # ties
    odd = [(n, None, 1), (n + 1, [], 1), (n + 2, [0.0] * width, 1), (n + 3, [1.0, None] * (width // 2), 1),
           (n + 4, [math.nan] * width, 1), (n + 5, [math.inf] + [1.0] * (width - 1), 1), (n + 6, [1.0, 2.0], 1),
           (n + 7, [2.0, 4.0], 1), (n + 8, v[0].tolist(), None)]
    return [(i, x.tolist(), i % 3) for i, x in enumerate(v)] + odd


def _usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("parts", [(16_384, 4096), (60, 7)])
def test_top_products(spark, parts):
    rows = _rows()
    table = spark.createDataFrame(rows, SCHEMA)
    out = topk.search(table, F.col("vec_id") % 25 == 0, part_rows=parts[0], query_rows=parts[1]).collect()
    steps = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v, _ in rows if _usable(v)}
    want = []
    for q in (i for i in steps if i % 25 == 0):
        scores = sorted((-int(steps[q] @ p), i) for i, p in steps.items() if i != q and len(p) == len(steps[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, out)) == sorted(want)


@pytest.mark.parametrize("cell", [4096, 20])
def test_groups(spark, cell):
    rows = _rows()
    out = metric_join.cosine_groups(spark.createDataFrame(rows, SCHEMA), 0.93, cell_rows=cell).collect()
    unit = {}
    for i, v, label in rows:
        if _usable(v) and label is not None and any(v):
            x = np.array(v, np.float32).astype(float)
            unit[i] = (label, x / np.linalg.norm(x))
    up, links = {i: i for i, _, _ in rows}, {i: 0 for i, _, _ in rows}

    def find(i):
        return i if up[i] == i else find(up[i])

    for i, (a, x) in unit.items():
        for j, (b, y) in unit.items():
            if i != j and a == b and len(x) == len(y) and x @ y >= 0.93:
                links[i] += 1
                lo, hi = sorted((find(i), find(j)))
                up[hi] = lo
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out} == {i: (links[i], find(i)) for i in up}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert topk.search(empty, F.col("vec_id") % 50 == 0).count() == 0
    assert metric_join.cosine_groups(empty, 0.93).count() == 0
    lone = spark.createDataFrame([(0, [1.0], 1), (1, None, 1)], SCHEMA)
    assert topk.search(lone, F.col("vec_id") == 0).count() == 0
    assert [tuple(r) for r in metric_join.cosine_groups(lone, 0.93).orderBy("vec_id").collect()] == [(0, 0, 0), (1, 0, 1)]


def test_copies_do_not_grow_with_the_number_of_labels(spark, monkeypatch):
    rng = np.random.default_rng(5)
    table = spark.createDataFrame([(i, x.tolist(), i % 40) for i, x in enumerate(rng.standard_normal((2000, 20)))], SCHEMA)
    copies, compare = [], metric_join._compare
    monkeypatch.setattr(metric_join, "_compare", lambda cells, *rest: copies.append(cells.count()) or compare(cells, *rest))
    assert metric_join.cosine_groups(table, 0.93, cell_rows=25).count() == 2000
    assert copies[0] <= 2 * 2000

"""Normalisation options on hand-built counts."""

from __future__ import annotations

import math

from tesserae.operators import normalize as NM


def _matrix(spark):
    rows = [("S", "b1", "g1", 10), ("S", "b1", "g2", 30), ("S", "b2", "g1", 5), ("S", "b3", "g3", 100),
            ("T", "b1", "g1", 7)]
    return spark.createDataFrame(rows, "sample string, bin string, gene string, total long")


def test_totals_reach_target_or_median(spark):
    m = _matrix(spark)
    fixed = {(r["sample"], r["bin"]): r["s"] for r in
             NM.normalize_total(m).groupBy("sample", "bin").agg({"value": "sum"}).withColumnRenamed(
                 "sum(value)", "s").collect()}
    assert all(math.isclose(v, 1e6) for v in fixed.values())
    med = {(r["sample"], r["bin"]): r["s"] for r in
           NM.normalize_total(m, target=None).groupBy("sample", "bin").agg({"value": "sum"}).withColumnRenamed(
               "sum(value)", "s").collect()}
    # Bin totals of S are 40, 5 and 100: the median is 40; T has one bin of 7.
    assert all(math.isclose(v, 40.0) for (s, _), v in med.items() if s == "S")
    assert math.isclose(med[("T", "b1")], 7.0)


def test_top_n_variable_genes(spark):
    m = _matrix(spark)
    expr = NM.log_transform(NM.normalize_total(m))
    bins = m.select("sample", "bin").distinct()
    flags = NM.highly_variable(expr, bins, n_top=1).filter("sample = 'S'").collect()
    assert sum(r["highly_variable"] for r in flags) == 1

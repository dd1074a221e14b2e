"""Approximate QC percentiles are actual metric values within one percent of rank."""

from __future__ import annotations

import bisect

from tesserae.plans import analysis


def test_ranks_within_tolerance(spark, medium_dir):
    qc = analysis.bin_qc(spark, medium_dir).collect()
    got = analysis.qc_quantiles_approx(spark, medium_dir).collect()
    assert len(got) == 18
    for r in got:
        values = sorted(float(q[r["metric"]]) for q in qc)
        n = len(values)
        assert r["value"] in values
        lo = bisect.bisect_left(values, r["value"]) + 1
        hi = bisect.bisect_right(values, r["value"])
        target = r["p"] / 100.0 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n

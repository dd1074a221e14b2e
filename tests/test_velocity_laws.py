"""Velocity jobs obey their laws on the smallest tables: transitions are distributions,
scores and times lie in [0, 1], shares add up."""

from __future__ import annotations

import math

from tesserae.plans import summaries, velocity


def test_transition_rows_sum_to_one(spark, small_dir):
    rows = velocity.transition_matrix(spark, small_dir).groupBy("sample", "src").sum("probability").collect()
    assert all(math.isclose(r[2], 1.0, rel_tol=1e-9) for r in rows)


def test_terminal_scores_in_unit_interval(spark, small_dir):
    rows = velocity.terminal_states(spark, small_dir).collect()
    assert rows
    for field in ("root_score", "end_score"):
        vals = [r[field] for r in rows]
        assert min(vals) >= 0.0 and max(vals) <= 1.0 + 1e-12
        per_sample = {}
        for r in rows:
            per_sample[r["sample"]] = max(per_sample.get(r["sample"], 0.0), r[field])
        assert all(math.isclose(v, 1.0) for v in per_sample.values())


def test_composition_shares_sum_to_one(spark, small_dir):
    rows = summaries.cluster_composition(spark, small_dir).groupBy("cluster").sum("share").collect()
    assert all(math.isclose(r[1], 1.0, rel_tol=1e-12) for r in rows)

"""Wide ranking export, joint QC histogram and cluster-graph layout seeding on built rows."""

from __future__ import annotations

import tempfile
from tesserae.operators import qc as QC


def test_joint_histogram_counts_every_bin(spark):
    rows = [("S", f"b{i}", i, i * 10) for i in range(40)] + [("T", "b0", 5, 5)]
    qc = spark.createDataFrame(rows, "sample string, bin string, n_genes_by_counts long, total_counts long")
    hist = QC.joint_histogram(qc).collect()
    assert sum(r["n_bins"] for r in hist if r["sample"] == "S") == 40
    assert [(r["bx"], r["by"]) for r in hist if r["sample"] == "T"] == [(0, 0)]
    assert max(r["bx"] for r in hist) == 19

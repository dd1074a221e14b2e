"""Small hand-worked cases: dense codes, stationary states, single-line grids, headers and sample names."""

import numpy as np
from pyspark.sql import functions as F
from tesserae.operators.ranking import index_within_groups
from tesserae.operators.velocity import stationary_scores, velocity_field
from tesserae.sources import text


def test_codes_have_no_gaps_on_a_large_group(spark):
    n = 1_200_000
    names = spark.range(n).select(F.lit("s").alias("g"), F.format_string("%07d", "id").alias("name"))
    coded = index_within_groups(names, ["g"], "name", partitions=16)
    assert coded.where(F.col("code") != F.col("name").cast("long")).count() == 0
    assert coded.count() == n


def test_bins_without_inflow_keep_their_mass_in_the_root_chain(spark):
    edges = {("a", "b"): 0.5, ("a", "c"): 0.5, ("b", "c"): 1.0, ("c", "b"): 0.5, ("c", "c"): 0.5}
    trans = spark.createDataFrame([("s", i, j, p) for (i, j), p in edges.items()],
                                  "sample string, src string, dst string, probability double")
    bins = spark.createDataFrame([("s", b) for b in "abc"], "sample string, bin string")
    got = {r["bin"]: r["root_score"] for r in stationary_scores(trans, bins, lazy=True).collect()}
    back = np.zeros((3, 3))
    for (i, j), p in edges.items():
        back["abc".index(j), "abc".index(i)] = p
    back[0, 0] = 1.0  # nothing flows into a
    back /= back.sum(axis=1, keepdims=True)
    v = np.full(3, 1 / 3) @ np.linalg.matrix_power(back, 4096)
    assert np.allclose([got[b] for b in "abc"], v / v.max(), atol=1e-6)
    assert got["a"] == 1.0


def test_periodic_and_split_chains_come_to_rest(spark):
    # a star whose centre and arms take turns, and two closed groups in one sample
    edges = {("p", "a", x): 1 / 3 for x in "bcd"} | {("p", x, "a"): 1.0 for x in "bcd"} | {
        ("q", "a", "b"): 1.0, ("q", "b", "b"): 1.0, ("q", "c", "d"): 0.5, ("q", "c", "c"): 0.5, ("q", "d", "c"): 1.0}
    trans = spark.createDataFrame([(*k, p) for k, p in edges.items()], "sample string, src string, dst string, probability double")
    bins = spark.createDataFrame([(s, b) for s in "pq" for b in "abcd"], "sample string, bin string")
    got = {(r["sample"], r["bin"]): r["end_score"] for r in stationary_scores(trans, bins).collect()}
    # at rest the centre has half of the mass; b keeps that of a, and c has twice as much as d
    want = {"p": [1.0, 1 / 3, 1 / 3, 1 / 3], "q": [0.0, 1.0, 2 / 3, 1 / 3]}
    assert np.allclose([[got[s, b] for b in "abcd"] for s in "pq"], [want["p"], want["q"]], atol=1e-8)


def test_field_counts_a_bin_once_where_an_axis_has_no_extent(spark):
    arrows = spark.createDataFrame([("s", "a", 1.0, 0.0), ("s", "b", 1.0, 0.0)], "sample string, bin string, dx double, dy double")
    places = spark.createDataFrame([("s", "a", 3.0, 0.0), ("s", "b", 3.0, 4.0)], "sample string, bin string, px double, py double")
    first = velocity_field(arrows, places, n_grid=5).orderBy("gy").first()
    assert (first["gx"], first["gy"]) == (3.0, 0.0)
    assert np.isclose(first["mass"], 1 + np.exp(-8))


def test_gem_files_with_different_headers(spark, tmp_path):
    (tmp_path / "0012.gem").write_text("gene\tx\ty\tMIDcounts\tstatus\ng1\t1\t2\t3\tUnspliced\n")
    (tmp_path / "b.gem").write_text("geneID\ty\tx\tMIDcounts\ng2\t20\t10\t5\n")
    rows = text.read_gem(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("0012", "g1", 1, 2, 3, "Unspliced"), ("b", "g2", 10, 20, 5, "S")]

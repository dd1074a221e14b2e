"""Cropping, tiling and layered counts on hand-built GEM rows."""

from __future__ import annotations

from tesserae.operators import matrix as MX

SCHEMA = "sample string, gene string, x long, y long, midcounts long, status string"


def _gem(spark):
    rows = [("S", "G1", 100, 200, 2, "Spliced"), ("S", "G1", 105, 260, 1, "Unspliced"),
            ("S", "G2", 160, 200, 4, "Ambiguous"), ("S", "G2", 100, 200, 1, None),
            ("T", "G1", -40, -10, 7, "Spliced")]
    return spark.createDataFrame(rows, SCHEMA)


def test_crop_keeps_an_inclusive_rectangle(spark):
    got = sorted(tuple(r) for r in MX.crop_region(_gem(spark), "0,10~0,60").collect())
    assert got == [("S", "G1", 0, 0, 2, "Spliced"), ("S", "G1", 5, 60, 1, "Unspliced"),
                   ("S", "G2", 0, 0, 1, None), ("T", "G1", 0, 0, 7, "Spliced")]


def test_invalid_region_keeps_everything(spark):
    assert MX.crop_region(_gem(spark), "10,0~0,5").count() == 5
    assert MX.crop_region(_gem(spark), "garbage").count() == 5


def test_layers_and_totals(spark):
    m = {(r["sample"], r["bin"], r["gene"]): (r["total"], r["spliced"], r["unspliced"])
         for r in MX.count_matrix(_gem(spark)).collect()}
    assert m[("S", "0_0", "G1")] == (2, 2, 0)
    assert m[("S", "0_1", "G1")] == (1, 0, 1)
    assert m[("S", "1_0", "G2")] == (4, 4, 0)
    assert m[("S", "0_0", "G2")] == (1, 0, 0)
    assert m[("T", "0_0", "G1")] == (7, 7, 0)


def test_tiles_do_not_overlap(spark):
    tiled = MX.tile_samples(_gem(spark)).collect()
    s_x = [r["x"] for r in tiled if r["sample"] == "S"]
    t_x = [r["x"] for r in tiled if r["sample"] == "T"]
    s_y = [r["y"] for r in tiled if r["sample"] == "S"]
    t_y = [r["y"] for r in tiled if r["sample"] == "T"]
    assert min(s_x) == 0 and min(s_y) == 0
    # Two samples: m = 2 columns, T (i = 1) moves down by H = 100 (largest y span 60).
    assert t_x == [0] and t_y == [100]

"""Read labelling on hand-built records, checked against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from reference_impl import boundaries, classify

from tesserae import schemas

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)

# Made-up annotation rows: two exons of one gene, one padded feature, one header line.
ANNOTATION = [
    ("#!genome-build test", None, None, None, None, None, None, None, None),
    ("1", "src", "exon", 1000, 1100, ".", "+", ".", 'gene_id "G1"; exon_number "1";'),
    ("1", "src", "exon", 1301, 1400, ".", "+", ".", 'gene_id "G1"; exon_number "2";'),
    ("1 ", "src", "exon  ", 2001, 2100, ".", "+", ".", 'gene_id "G1"; exon_number "3";'),
    ("2", "src", "gene", 5000, 9000, ".", "-", ".", 'gene_id "G2";'),
]


def tags(ge="G1", xf="EXONIC", cb="100_200"):
    t = {"NH": "1"}
    if ge is not None:
        t["GE"] = ge
    if xf is not None:
        t["XF"] = xf
    if cb is not None:
        t["CB"] = cb
    return t


# Made-up alignment records covering every labelling rule and some odd rows.
RECORDS = [
    (1, 0, "chr1", 1050, "100M", tags()),                          # no N: Ambiguous
    (2, 0, "chr1", 1051, "50M200N50M", tags()),                    # junction on exon edges: Spliced
    (3, 0, "chr1", 1031, "60M300N40M", tags()),                    # junction off the edges: splice_beyond
    (4, 0, "chr1", 1050, "10M10N10M10N10M10N10M", tags()),         # four blocks: multi_blocks
    (5, 0, "chr1", 1050, "100M", tags(xf="INTRONIC")),             # Unspliced whatever the CIGAR
    (6, 0, "chr1", 1050, "100M", tags(xf="INTERGENIC")),           # intergenic
    (7, 0, "chr1", 1050, "100M", tags(ge=None)),                   # missing gene: unmapped_gene
    (8, 16, "chr1", 1051, "50M200N50M", tags()),                   # reverse strand, symmetric CIGAR
    (9, 16, "chr1", 1046, "5S45M200N50M", tags()),                 # reverse strand with a clip
    (10, 0, "chr1", 1046, "5S45M200N50M", tags()),                 # leading clip shifts the blocks
    (11, 0, "chr1", 1051, "21M1I14M1D14M200N50M", tags()),         # small indels fuse
    (12, 0, "chr1", 1051, "2I48M200N50M", tags()),                 # leading insertion never fuses
    (13, 0, "scaf_0001", 1051, "50M200N50M", tags()),              # contig name
    (14, 256, "chr1", 1050, "100M", tags()),                       # secondary: dropped
    (15, 4, "*", 0, "*", tags()),                                  # unmapped: dropped
    (16, 1024, "chr1", 1050, "100M", tags()),                      # duplicate flag: dropped
    (17, 0, "chr1", 1051, "50M300N", tags()),                      # N without a second block
    (2, 0, "chr1", 1051, "50M200N50M", tags()),                    # redelivered copy of record 2
    (18, 0, "chr1", 1051, "50M200N50M", tags(cb=None)),            # missing spot
    (19, 0, "chr1", 1051, "30M10D20M200N50M", tags()),             # large deletion splits a block
    (20, 0, "chr1", 1051, "50=200N50X", tags()),                   # = and X
]


def _frames(spark):
    aln = spark.createDataFrame(
        [(i, "S1", f"r{i}", f, r, p, 255, c, t, T0) for i, f, r, p, c, t in RECORDS], schemas.ALIGNMENTS)
    ann = spark.createDataFrame(ANNOTATION, schemas.ANNOTATION)
    return aln, ann


def _expected(strict):
    rows = [dict(chrom=a[0], feature=a[2], start=a[3], end=a[4]) for a in ANNOTATION]
    bounds = boundaries(rows, strict=strict)
    out = {}
    for i, f, r, p, c, t in RECORDS:
        outcome, blocks = classify(dict(flag=f, tags=t, cigar=c, pos=p, rname=r), bounds, strict=strict)
        if outcome is not None:
            out[i] = (outcome, [tuple(b) for b in blocks])
    return out


def test_expected_labels_of_the_default_walk():
    want = _expected(False)
    assert want[1][0] == "Ambiguous"
    assert want[2] == ("Spliced", [(1051, 1100), (1301, 1350)])
    assert want[3][0] == "splice_beyond"
    assert want[4][0] == "multi_blocks"
    assert want[5][0] == "Unspliced"
    assert want[6][0] == "intergenic"
    assert want[7][0] == "unmapped_gene"
    assert want[11][1] == [(1051, 1100), (1301, 1350)]
    assert want[17][0] == "unmapped_gene"
    assert 14 not in want and 15 not in want and 16 not in want

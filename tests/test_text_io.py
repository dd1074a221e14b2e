"""Round trips and parsing of the text formats."""

from __future__ import annotations

import tempfile

from tesserae.sources import text as TX


def test_gem_round_trip(spark):
    rows = [("S1", "G2", 100, 50, 3, "Spliced"), ("S1", "G1", 0, -50, 1, "Unspliced"), ("S2", "G1", 5, 5, 2, None)]
    gem = spark.createDataFrame(rows, "sample string, gene string, x long, y long, midcounts long, status string")
    path = tempfile.mkdtemp(prefix="gem-")
    TX.write_gem(gem, path + "/out")
    back = TX.read_gem(spark, path + "/out")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_raw_gem_round_trip(spark):
    rows = [("S1", "G1", "10_20", "Spliced", "NORMAL", [(1, 50), (251, 300)])]
    calls = spark.createDataFrame(
        rows, "sample string, gene string, spot string, status string, chr_type string, "
              "blocks array<struct<start:bigint,end:bigint>>")
    path = tempfile.mkdtemp(prefix="raw-") + "/out"
    TX.write_raw_gem(calls, path)
    text = [r["value"] for r in spark.read.text(path).collect()]
    assert text == ["G1\t10_20\t1\tSpliced\tNORMAL\t[(1, 50), (251, 300)]"]
    back = TX.read_raw_gem(spark, path).collect()
    assert [tuple(r) for r in back] == [("S1", "G1", "10_20", 1, "Spliced")]
    assert TX.read_raw_gem(spark, path, drop_last=True).count() == 0


def test_read_sam_and_gtf(spark):
    d = tempfile.mkdtemp(prefix="txt-")
    # Made-up alignment lines for the test: a header, one spliced read with tags, one unmapped read.
    with open(f"{d}/chip.sam", "w") as fh:
        fh.write("@HD\tVN:1.6\n")
        fh.write("r1\t0\tchr1\t100\t255\t50M200N50M\t*\t0\t0\tACGT\tIIII\tGE:Z:G1\tXF:Z:EXONIC\tCB:Z:10_20\n")
        fh.write("r2\t4\t*\t0\t0\t*\t*\t0\t0\tACGT\tIIII\n")
    aln = TX.read_sam(spark, f"{d}/chip.sam").orderBy("qname").collect()
    assert [r["qname"] for r in aln] == ["r1", "r2"]
    assert aln[0]["sample"] == "chip" and aln[0]["pos"] == 100 and aln[0]["cigar"] == "50M200N50M"
    assert aln[0]["tags"] == {"GE": "G1", "XF": "EXONIC", "CB": "10_20"}
    assert aln[1]["tags"] == {}
    with open(f"{d}/a.gtf", "w") as fh:
        fh.write("#!genome-build test\n")
        fh.write('1 \tsrc\texon\t100\t200\t.\t+\t.\tgene_id "G1";\n')
    ann = TX.read_gtf(spark, f"{d}/a.gtf").collect()
    assert ann[0]["chrom"] == "#!genome-build test" and ann[0]["start"] is None
    assert ann[1]["chrom"] == "1 " and ann[1]["end"] == 200 and ann[1]["attributes"] == 'gene_id "G1";'


def test_gem_without_status_and_with_gene_id_header(spark):
    d = tempfile.mkdtemp(prefix="gemhdr-")
    with open(f"{d}/chipA.gem", "w") as fh:
        fh.write("geneID\tx\ty\tMIDCounts\n")
        fh.write("G1\t10\t20\t3\n")
        fh.write("G2\t11\t21\t1\n")
    rows = sorted(tuple(r) for r in TX.read_gem(spark, f"{d}/chipA.gem").collect())
    assert rows == [("chipA", "G1", 10, 20, 3, "S"), ("chipA", "G2", 11, 21, 1, "S")]

"""BAM scans: the rows of a file do not depend on how it is split.  All records here are made up."""

import random
import struct
import tracemalloc
import zlib

import pytest
from pyspark.sql import functions as F

from tesserae.functions import bam
from tesserae.plans import preprocessing
from tesserae.sources import bam as source
from tesserae.sources import tables

NAMES = ["chr1", "chr2", "scaf_0001"]


def block(content):
    packed = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packed.compress(content) + packed.flush()
    head = struct.pack("<4BI2BH2B2H", 31, 139, 8, 4, 0, 0, 255, 6, 66, 67, 2, len(body) + 25)
    return head + body + struct.pack("<2I", zlib.crc32(content), len(content))


def record(name, ref=0, pos=9, flag=0, mapq=255, cigar=((100, 0),), tags=b"", bases=0):
    name = name.encode() + b"\0"
    body = struct.pack("<iiBBHHHiiii", ref, pos, len(name), mapq, 4680, len(cigar), flag, bases, -1, -1, 0) + name
    body += b"".join(struct.pack("<I", n << 4 | op) for n, op in cigar) + b"\x11" * ((bases + 1) // 2) + b"\xff" * bases + tags
    return struct.pack("<i", len(body)) + body


def bam_file(records, block_size, header_text=b"@HD\tVN:1.6\n"):
    text = b"BAM\1" + struct.pack("<i", len(header_text)) + header_text + struct.pack("<i", len(NAMES))
    for n in NAMES:
        text += struct.pack("<i", len(n) + 1) + n.encode() + b"\0" + struct.pack("<i", 1000)
    text += b"".join(records)
    return b"".join(block(text[at:at + block_size]) for at in range(0, len(text), block_size)) + block(b"")


TAGS = (b"NHC\x02" + b"HIc\xff" + b"ASs\xfe\xff" + b"NMS\x01\x01" + b"X1i\xff\xff\xff\xff" + b"X2I\xff\xff\xff\xff"
        + b"CBZ12_7\0" + b"XAAq" + b"X3f\0\0\0?" + b"XHH1F\0" + b"XBBs\x02\0\0\0\x05\0\xff\xff" + b"XFZ\0")
SHOWN = {"NH": "2", "HI": "-1", "AS": "-2", "NM": "257", "X1": "-1", "X2": "4294967295", "CB": "12_7", "XA": "q", "X3": "0.5",
         "XH": "1F", "XB": "s,5,-1", "XF": ""}


@pytest.fixture(scope="module")
def content():
    rng = random.Random(4)
    rows = [record(f"r{i}", rng.randrange(-1, 3), rng.randrange(900), rng.choice([0, 4, 16, 256]),
                   cigar=((40, 0), (200, 3), (60, 0)), bases=rng.choice([0, 0, 75])) for i in range(400)]
    rows[7] = rows[8] = record("twin", tags=TAGS)
    rows[20] = record("none", -1, -1, 4, 0, ())
    rows[50] = record("long", bases=30_000)
    many = b"CGBI\x02\0\0\0" + struct.pack("<2I", 30 << 4, 5 << 4 | 4)
    rows[60] = record("many", cigar=((35, 4), (30, 3)), bases=35, tags=many + b"NHC\x01")
    return bam_file(rows, 700)


def chunks(spark, content, size, sample="chip"):
    rows = [(sample, at, bytearray(content[at:at + size])) for at in range(0, len(content), size)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "sample string, file_offset long, content binary")


def test_records_as_text(spark, content):
    rows = source.scan_chunks(chunks(spark, content, 999)).orderBy("record_offset").collect()
    assert len(rows) == 400 and len({r["record_offset"] for r in rows}) == 400
    assert rows[7]["tags"] == rows[8]["tags"] == SHOWN
    assert (rows[20]["rname"], rows[20]["pos"], rows[20]["cigar"]) == ("*", 0, "*")
    assert (rows[0]["qname"], rows[0]["cigar"], rows[50]["qname"], rows[50]["pos"]) == ("r0", "40M200N60M", "long", 10)
    assert rows[60]["cigar"] == "30M5S" and rows[60]["tags"] == {"NH": "1"}
    for r in rows[:60]:  # the offset leads to the record
        place, inside = divmod(r["record_offset"], 1 << 16)
        assert r["qname"].encode() in b"".join(c for _, c in bam.inflated(content[place:place + 3000]))[inside:][:60]


def test_any_split_gives_the_same_rows(spark, content, tmp_path):
    header = bam.read_header(content)
    def scan(split, ahead):
        return [r for at in range(0, len(content), split) for b in
                bam.records(content[at:at + split + ahead], split, at, len(header[0]), header[1]) for r in b.to_pylist()]
    whole = scan(len(content), 0)
    assert len(whole) == 400
    for split in (13, 100, 512, 4096, 20_000):
        assert scan(split, 100_000) == whole
    two = chunks(spark, content, 1000).union(chunks(spark, content, 700, "other"))
    a = source.scan_chunks(two, split_bytes=5000)
    (tmp_path / "chip.bam").write_bytes(content)
    b = source.read_bam(spark, str(tmp_path), split_bytes=3000)
    offsets = [r["record_offset"] for r in whole]
    for name, df in (("chip", a), ("other", a), ("chip", b)):
        assert [r[0] for r in df.where(F.col("sample") == name).select("record_offset").orderBy("record_offset").collect()] == offsets
    assert b.select(a.columns).where("qname = 'twin'").select("rname", "tags").first() == ("chr1", SHOWN)


def test_a_range_is_unpacked_bit_by_bit():
    packed = bam_file([record(f"r{i}", bases=30_000) for i in range(2500)], 60_000)  # 110 MB of content
    names, end = bam.read_header(packed)
    tracemalloc.start()
    found = [name for b in bam.records(packed, len(packed), 0, len(names), end, rows=100) for name in b["qname"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [f"r{i}" for i in range(2500)]
    assert peak < 60e6


def test_long_headers_and_faulty_files(spark, content, monkeypatch):
    monkeypatch.setattr(source, "_HEADER_BYTES", 100)
    rng = random.Random(2)
    text = bytes(rng.randrange(32, 127) for _ in range(5000))
    one = bam_file([record("a"), record("b", 2)], 600, text)
    assert [r[0] for r in source.scan_chunks(chunks(spark, one, 500), 300).select("rname").orderBy("record_offset").collect()] == \
        ["chr1", "scaf_0001"]
    assert source.scan_chunks(chunks(spark, bam_file([], 600), 500)).count() == 0
    assert source.scan_chunks(chunks(spark, b"", 500)).count() == 0
    with pytest.raises(Exception, match="not a BAM file"):
        source.scan_chunks(chunks(spark, b"no such thing" * 50, 500)).count()
    with pytest.raises(Exception, match="missing"):
        source.scan_chunks(chunks(spark, content, 1000).where("file_offset <> 3000")).count()
    with pytest.raises(Exception, match="cut off"):
        source.scan_chunks(chunks(spark, content[:9000], 1000)).count()


def test_chip_files_equal_their_alignment_rows(spark, medium_dir):
    columns = ["sample", "qname", "flag", "rname", "pos", "mapq", "cigar"]
    tags = F.array_sort(F.map_entries("tags")).alias("tags")
    scanned = preprocessing.bam_scan(spark, medium_dir, split_bytes=50_000)
    listed = tables.alignments(spark, medium_dir).dropDuplicates(["aln_id"]).join(
        scanned.select("sample").distinct(), "sample")
    a, b = (sorted(map(str, df.select(*columns, tags).collect())) for df in (scanned, listed))
    assert len(a) > 10_000 and a == b


def test_labelling_takes_scanned_records(spark, small_dir):
    from_file = preprocessing.bam_read_calls(spark, small_dir)
    chips = tables.bam_chunks(spark, small_dir).select("sample").distinct()
    listed = preprocessing.read_calls(spark, small_dir).join(chips, "sample")
    columns = ["sample", "gene", "spot", "status", "chr_type", "blocks"]
    a, b = (sorted(map(str, df.select(columns).collect())) for df in (from_file, listed))
    assert a and a == b

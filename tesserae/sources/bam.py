"""BAM files as alignment rows, scanned in parallel byte ranges.

A range holds the records whose first byte lies in a compressed block that starts in it.  Each range is
read some way past its end, so that its last record is whole; any range size gives the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tesserae.functions import bam
from tesserae.operators.joins import bounded_broadcast
from tesserae.session import cut_lineage

SPLIT_BYTES = 32 << 20
#: Size up to which records are read whole; longer ones end the scan with an error.
RECORD_BYTES = 1 << 18
_HEADER_BYTES = 1 << 20

_DECODED = ("sample string, record_offset long, qname string, flag int, ref_id int, pos long, mapq int, cigar string, "
            "tags map<string,string>")
COLUMNS = ["sample", "record_offset", "qname", "flag", "rname", "pos", "mapq", "cigar", "tags"]


def _joined(batches: Iterable[pa.RecordBatch]) -> tuple[int, bytes]:
    """Place and bytes of chunk rows that follow each other, whatever their order; repeated rows count once."""
    chunks = dict(pair for b in batches for pair in zip(b["file_offset"].to_pylist(), b["content"].to_pylist()))
    base = end = min(chunks)
    for place in sorted(chunks):
        if place != end:
            raise ValueError(f"bytes {end} to {place} of a BAM file are missing")
        end += len(chunks[place])
    return base, b"".join(chunks[p] for p in sorted(chunks))


def read_headers(chunks: DataFrame) -> DataFrame:
    """``(sample, names, header_end)`` of each file of a table of chunks, see :func:`scan_chunks`.

    Only the beginnings of the files are read; those with longer headers are tried again with more bytes.
    """

    def read(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, data = _joined(batches)
        header = bam.read_header(data) if base == 0 else None
        yield pa.RecordBatch.from_pylist([{"sample": key[0].as_py(), "names": header and header[0],
                                           "header_end": header and header[1], "bytes": base + len(data)}],
                                         schema=pa.schema([("sample", pa.string()), ("names", pa.list_(pa.string())),
                                                           ("header_end", pa.int64()), ("bytes", pa.int64())]))

    size, before = _HEADER_BYTES, None
    while True:
        found = cut_lineage(chunks.where(F.col("file_offset") < size).groupBy("sample").applyInArrow(
            read, "sample string, names array<string>, header_end long, bytes long"))
        open_files = found.where("names is null").agg(F.count("*"), F.sum("bytes")).first()
        if not open_files[0]:
            return found.drop("bytes")
        if tuple(open_files) == before:
            raise ValueError(f"{open_files[0]} BAM files end within their headers")
        size, before = size * 8, tuple(open_files)


def scan_chunks(chunks: DataFrame, split_bytes: int = SPLIT_BYTES, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """One row per alignment record of BAM files that lie in a table as ``(sample, file_offset, content)``.

    The rows of a sample, joined by ``file_offset``, are its file.  Columns: ``sample``, ``record_offset`` (the
    virtual file offset of the record), ``qname``, ``flag``, ``rname`` and ``cigar`` (``*`` if none), ``pos`` (from 1, 0 if
    none), ``mapq`` and ``tags``.  Missing bytes and records over ``record_bytes`` raise an error.
    """
    chunks = chunks.select("sample", "file_offset", "content").where(F.length("content") > 0)
    headers = read_headers(chunks)
    ahead = record_bytes + 2 * bam.BLOCK_BYTES
    last = (F.col("file_offset") + F.length("content") - 1) / split_bytes
    first = F.greatest(F.lit(0), F.col("file_offset") - ahead) / split_bytes
    small = bounded_broadcast(headers.select("sample", F.size("names").alias("sequences"), "header_end"))
    ranges = chunks.join(small, "sample").withColumn(
        "range", F.explode(F.sequence(F.floor(first), F.floor(last))))

    def decode(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        sequences, header_end = first["sequences"][0].as_py(), first["header_end"][0].as_py()
        start = key[1].as_py() * split_bytes
        base, data = _joined(chain([first], batches))
        # the range begins and ends within chunks
        skipped = max(0, start - base)
        own = start + split_bytes - max(start, base)
        data = data[skipped:]
        for batch in bam.records(data, own, base + skipped, sequences, header_end):
            yield pa.RecordBatch.from_arrays([pa.repeat(key[0], len(batch)), *batch.columns],
                                             names=["sample", *batch.schema.names])

    decoded = ranges.groupBy("sample", "range").applyInArrow(decode, _DECODED)
    names = headers.select("sample", F.posexplode("names").alias("ref_id", "rname"))
    return _named(decoded, names)


def _named(decoded: DataFrame, names: DataFrame) -> DataFrame:
    return decoded.join(bounded_broadcast(names), ["sample", "ref_id"], "left").select(
        *[F.coalesce("rname", F.lit("*")).alias("rname") if c == "rname" else F.col(c) for c in COLUMNS])


class _Range(InputPartition):
    def __init__(self, file: str, start: int):
        self.file, self.start = file, start


class BamFiles(DataSource):
    """Batch source ``bam`` of alignment rows; options ``split_bytes`` and ``record_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "bam"

    def schema(self) -> str:
        return _DECODED.replace("ref_id int", "rname string")

    def reader(self, schema) -> DataSourceReader:
        return _BamReader(self.options)


class _BamReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self.ahead = int(options.get("record_bytes", RECORD_BYTES)) + 2 * bam.BLOCK_BYTES

    def _storage(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path if "://" in self.path else os.path.abspath(self.path))

    def partitions(self) -> list[_Range]:
        storage, path = self._storage()
        found = storage.get_file_info(path)
        files = [found] if found.is_file else [f for f in storage.get_file_info(fs.FileSelector(path)) if f.path.endswith(".bam")]
        return [_Range(f.path, at) for f in files for at in range(0, f.size, self.split_bytes)]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        storage, _ = self._storage()
        with storage.open_input_file(partition.file) as file:
            header, size = None, _HEADER_BYTES
            while header is None:
                header = bam.read_header(file.read_at(min(size, file.size()), 0))
                if header is None and size >= file.size():
                    raise ValueError(f"{partition.file} ends within its header")
                size *= 8
            data = file.read_at(min(self.split_bytes + self.ahead, file.size() - partition.start), partition.start)
        names = pa.array([*header[0], "*"])
        sample = os.path.basename(partition.file).removesuffix(".bam")
        for batch in bam.records(data, self.split_bytes, partition.start, len(header[0]), header[1]):
            columns = dict(zip(batch.schema.names, batch.columns))
            rows = pa.array([r if r >= 0 else len(names) - 1 for r in columns.pop("ref_id").to_pylist()], pa.int64())
            columns |= {"sample": pa.repeat(pa.scalar(sample), len(batch)), "rname": names.take(rows)}
            yield pa.RecordBatch.from_arrays([columns[c] for c in COLUMNS], names=COLUMNS)


def read_bam(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """The rows of :func:`scan_chunks` for a BAM file, or for all ``.bam`` files of a folder.

    A file's name is its sample.  Executors read the ranges themselves, from any storage that Arrow opens.
    """
    spark.dataSource.register(BamFiles)
    return spark.read.format("bam").options(split_bytes=split_bytes, record_bytes=record_bytes).load(path)


def as_alignments(scanned: DataFrame) -> DataFrame:
    """Scanned records with the columns that read labelling takes; the offset in the file is the record's id."""
    return scanned.select(F.col("record_offset").alias("aln_id"), "sample", "qname", "flag", "rname", "pos", "mapq",
                          "cigar", "tags", F.lit(None).cast("timestamp").alias("written_at"))

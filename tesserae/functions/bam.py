"""Decoding of byte ranges of BAM files: compressed blocks, the sequence dictionary and alignment records.

A BAM file is a row of gzip blocks of at most 64 KB.  Their contents joined are a header with the
names of the sequences, followed by the records.  A record may start anywhere in a block and
run over several of them.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa

#: The largest compressed block.
BLOCK_BYTES = 1 << 16

_FIXED = struct.Struct("<iiiBBHHHiiii")  # a record's size and its fields of fixed length
_OPERATIONS = "MIDNSHP=X"
_INTEGERS = {ord(kind): struct.Struct("<" + form) for kind, form in zip("cCsSiI", "bBhHiI")}
_TAG = re.compile(rb"[A-Za-z][A-Za-z0-9][AcCsSiIfZHB]").fullmatch
#: Records that must follow each other from a place for it to count as the start of one.
_CONFIRMED = 64
#: Bytes of content that are unpacked at a time, and among which the first record is looked for.
_CONTENT_BYTES, _SEARCHED_BYTES = 1 << 22, 1 << 24

SCHEMA = pa.schema([("record_offset", pa.int64()), ("qname", pa.string()), ("flag", pa.int32()), ("ref_id", pa.int32()),
                    ("pos", pa.int64()), ("mapq", pa.int32()), ("cigar", pa.string()),
                    ("tags", pa.map_(pa.string(), pa.string()))])


def block_size(data: bytes, at: int) -> int:
    """Size of the compressed block that starts at ``at``, or 0 if none does."""
    if data[at:at + 4] != b"\x1f\x8b\x08\x04" or at + 12 > len(data):
        return 0
    field, end = at + 12, at + 12 + int.from_bytes(data[at + 10:at + 12], "little")
    while field + 4 <= end:
        size = int.from_bytes(data[field + 2:field + 4], "little")
        if data[field:field + 2] == b"BC" and size == 2:
            return int.from_bytes(data[field + 4:field + 6], "little") + 1
        field += 4 + size
    return 0


def _inflate(data: bytes, at: int, size: int) -> bytes | None:
    """Content of a block, or None if it is cut off or its checksum is wrong."""
    if not size or at + size > len(data):
        return None
    try:
        return zlib.decompress(data[at:at + size], wbits=31)
    except zlib.error:
        return None


def first_block(data: bytes) -> int:
    """Place of the first whole block in ``data``, or the end of ``data``."""
    at = data.find(b"\x1f\x8b\x08\x04")
    while at >= 0:
        if _inflate(data, at, block_size(data, at)) is not None:
            return at
        at = data.find(b"\x1f\x8b\x08\x04", at + 1)
    return len(data)


def inflated(data: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    """``(place, content)`` of the whole blocks from ``at`` on."""
    while (content := _inflate(data, at, size := block_size(data, at))) is not None:
        yield at, content
        at += size


def read_header(data: bytes) -> tuple[list[str], int] | None:
    """Names of the sequences and the virtual offset of the header's end, for a file that begins with ``data``.

    A virtual offset is the place of a compressed block times 65,536, plus a place in its content.  The result is
    None if ``data`` ends within the header.
    """
    text = bytearray()
    for block, content in inflated(data):
        before = len(text)
        text += content
        if text[:4] != b"BAM\x01"[:len(text)]:
            break
        if len(text) < 12 or len(text) < (at := 12 + int.from_bytes(text[4:8], "little")):
            continue
        names, total = [], int.from_bytes(text[at - 4:at], "little")
        while len(names) < total and at + 4 <= len(text):
            end = at + 4 + int.from_bytes(text[at:at + 4], "little")
            if end + 4 > len(text):
                break
            names.append(text[at + 4:end - 1].decode())
            at = end + 4
        if len(names) == total:
            return names, block << 16 | at - before
    if not block_size(data, 0) or text[:4] != b"BAM\x01"[:len(text)]:
        raise ValueError("not a BAM file")
    return None


def _is_record(data: bytes, at: int, sequences: int) -> bool:
    """Whether the fields at ``at`` can be those of a record; fields behind the end of ``data`` can be anything."""
    if at + _FIXED.size > len(data):
        return True
    size, ref, pos, name, _, _, operations, _, bases, next_ref, next_pos, _ = _FIXED.unpack_from(data, at)
    if not (-1 <= ref < sequences and -1 <= next_ref < sequences and pos >= -1 and next_pos >= -1 and name and bases >= 0
            and size >= 32 + name + 4 * operations + (bases + 1) // 2 + bases):
        return False
    fields = at + _FIXED.size + name
    tag = fields + 4 * operations + (bases + 1) // 2 + bases
    if fields <= len(data) and data.find(0, at + _FIXED.size, fields) != fields - 1:
        return False
    return tag == at + 4 + size or tag + 3 > len(data) or _TAG(data, tag, tag + 3) is not None


def _first_record(data: bytes, own: int, sequences: int) -> int:
    """Place of the first record that starts in ``data[:own]``, or ``own``: from there on, records follow each other."""
    for start in range(own):
        at = start
        for _ in range(_CONFIRMED):
            if at >= len(data) or not _is_record(data, at, sequences):
                break
            at += 4 + int.from_bytes(data[at:at + 4], "little")
        else:
            return start
        if at >= len(data):
            return start
    return own


def _cigar(raw: bytes) -> str:
    values = struct.unpack(f"<{len(raw) // 4}I", raw)
    return "".join(f"{v >> 4}{_OPERATIONS[v & 15]}" for v in values) or "*"


def _tags(data: bytes, at: int, end: int) -> dict[str, str]:
    """Optional fields as text, numbers in decimal and arrays as in the text format."""
    tags = {}
    while at < end:
        name, kind, at = data[at:at + 2].decode(), data[at + 2], at + 3
        if kind in b"ZH":
            stop = data.index(0, at)
            tags[name], at = data[at:stop].decode(), stop + 1
        elif kind == 65:  # A
            tags[name], at = chr(data[at]), at + 1
        elif kind == 102:  # f
            tags[name], at = f"{struct.unpack_from('<f', data, at)[0]:g}", at + 4
        elif kind == 66:  # B
            inner, n = chr(data[at]), int.from_bytes(data[at + 1:at + 5], "little")
            one = struct.Struct("<f") if inner == "f" else _INTEGERS[data[at]]
            values = struct.unpack_from(f"<{n}{one.format[1]}", data, at + 5)
            tags[name] = ",".join([inner, *(f"{v:g}" if inner == "f" else str(v) for v in values)])
            at += 5 + n * one.size
        else:
            one = _INTEGERS[kind]
            tags[name], at = str(one.unpack_from(data, at)[0]), at + one.size
    return tags


def records(data: bytes, own: int, base: int, sequences: int, header_end: int,
            rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The records that start in the blocks that start in ``data[:own]``, a range of a file from byte ``base`` on.

    ``data`` goes on behind ``own`` far enough for the last of these records to be whole.  ``sequences`` is the
    number of sequences of the file, ``header_end`` that of :func:`read_header`.  Bases and qualities are left out.
    """
    blocks, text, places, starts, mine = inflated(data, first_block(data)), b"", [], [], 0

    def unpack(end: int) -> bool:
        """Go on with ``text`` up to ``end`` at least; False if ``data`` has no more."""
        nonlocal text, mine
        parts, length = [text], len(text)
        while length < end and (found := next(blocks, None)):
            place, content = found
            places.append(base + place)
            starts.append(length)
            parts.append(content)
            length += len(content)
            if place < own:
                mine = length
        text = b"".join(parts)
        return len(parts) > 1

    unpack(_SEARCHED_BYTES)
    block, inside = header_end >> 16, header_end & 0xFFFF
    while places and places[-1] < block and unpack(len(text) + _CONTENT_BYTES):
        pass
    if block in places:
        at = starts[places.index(block)] + inside
    elif places and places[0] > block:
        while (at := _first_record(text, mine, sequences)) == mine and unpack(len(text) + _CONTENT_BYTES):
            pass
    else:
        at, blocks = mine, iter(())
    cigars, columns = {}, [[] for _ in SCHEMA]
    while True:
        if at + _FIXED.size > len(text) or at + 4 + int.from_bytes(text[at:at + 4], "little") > len(text):
            # blocks that are done with go, the next ones come
            done = max(bisect_right(starts, at) - 1, 0)
            if done:
                gone = starts[done]
                text, at, mine = text[gone:], at - gone, mine - gone
                places, starts = places[done:], [s - gone for s in starts[done:]]
            if unpack(len(text) + _CONTENT_BYTES):
                continue
            if at < mine:
                raise ValueError(f"a record that starts near byte {places[-1]} of a BAM file is cut off or longer than allowed")
        if at >= mine:
            break
        size, ref, pos, name, mapq, _, operations, flag, bases, _, _, _ = _FIXED.unpack_from(text, at)
        fields = at + _FIXED.size + name
        optional, end = fields + 4 * operations + (bases + 1) // 2 + bases, at + 4 + size
        raw = text[fields:fields + 4 * operations]
        cigar = cigars.get(raw)
        if cigar is None:
            cigar = cigars[raw] = _cigar(raw)
        tags = _tags(text, optional, end)
        if operations == 2 and "CG" in tags and cigar.startswith(f"{bases}S") and cigar.endswith("N"):
            # more operations than the field holds
            values = map(int, tags.pop("CG").split(",")[1:])
            cigar = "".join(f"{v >> 4}{_OPERATIONS[v & 15]}" for v in values)
        block = bisect_right(starts, at) - 1
        for column, value in zip(columns, (places[block] << 16 | at - starts[block], text[at + 36:fields - 1].decode(), flag,
                                           ref, pos + 1, mapq, cigar, list(tags.items()))):
            column.append(value)
        at = end
        if len(columns[0]) == rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)
            columns = [[] for _ in SCHEMA]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)

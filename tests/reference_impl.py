"""Plain-Python statements of the read-labelling rules, used by the tests as a brute-force check."""

from __future__ import annotations

import re

STATUSES = {"Spliced", "Unspliced", "Ambiguous"}


def parse_ops(cigar):
    return [(op, int(n)) for n, op in re.findall(r"([0-9]+)([MIDNSHP=X])", cigar or "")]


def compat_blocks(cigar, pos, reverse, indel=5):
    ops = parse_ops(cigar)
    if reverse:
        ops = ops[::-1]
    blocks, cur = [], pos
    for i, (op, n) in enumerate(ops):
        if op == "M":
            fuse = (i >= 2 and ops[i - 1][0] in "ID" and ops[i - 1][1] <= indel and ops[i - 2][0] == "M"
                    and blocks)
            if fuse:
                blocks[-1] = (blocks[-1][0], cur + n - 1)
            else:
                blocks.append((cur, cur + n - 1))
            cur += n
        elif op in "NDS":
            cur += n
    return blocks


def spec_blocks(cigar, pos):
    blocks, cur, start = [], pos, pos
    for op, n in parse_ops(cigar):
        if op in "M=XD":
            cur += n
        elif op == "N":
            if cur > start:
                blocks.append((start, cur - 1))
            cur += n
            start = cur
    if cur > start:
        blocks.append((start, cur - 1))
    return blocks


def boundaries(annotation_rows, flank=5, strict=False):
    out = set()
    for r in annotation_rows:
        feat = r["feature"]
        if feat is None:
            continue
        if strict:
            feat = feat.strip()
        if "exon" not in feat:
            continue
        for side, edge in (("start", r["start"]), ("end", r["end"])):
            if edge is None:
                continue
            for p in range(edge - flank, edge + flank + 1):
                out.add((r["chrom"].strip(), side, p) if strict else p)
    return out


def classify(rec, bounds, strict=False, indel=5, max_blocks=3):
    flag = rec["flag"]
    if flag >= 256 or flag & 4:
        return None, None
    tags = rec["tags"] or {}
    ge, xf, cb = tags.get("GE"), tags.get("XF"), tags.get("CB")
    cigar = rec["cigar"]
    blocks = spec_blocks(cigar, rec["pos"]) if strict else compat_blocks(cigar, rec["pos"], bool(flag & 16), indel)
    if ge is None or xf is None or cb is None:
        return "unmapped_gene", blocks
    if xf == "INTRONIC":
        return "Unspliced", blocks
    if xf != "EXONIC":
        return "intergenic", blocks
    if "N" not in cigar:
        return "Ambiguous", blocks
    if len(blocks) > max_blocks:
        return "multi_blocks", blocks
    if len(blocks) < 2:
        return "unmapped_gene", blocks
    chrom = re.sub("^chr", "", rec["rname"])
    edges = [("end", b[1]) for b in blocks[:-1]] + [("start", b[0]) for b in blocks[1:]]
    if strict:
        ok = all((chrom, side, p) in bounds for side, p in edges)
    else:
        ok = all(p in bounds for _, p in edges)
    return ("Spliced" if ok else "splice_beyond"), blocks

"""Exact similarity join on word shingles with signature trees.

Documents whose min-hash bands meet form candidate groups.  Inside a group the documents are the
leaves of a signature tree: every node holds the OR of its documents' token bitmaps and the range
of their set sizes.  Two trees are walked at once, and a pair of nodes whose largest possible
overlap is too small is dropped with all pairs below it.  What remains is compared exactly.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesserae.llm.components import connected_components
from tesserae.llm.tables import broadcast_if_small, cut_lineage, free_name, map_texts

WORDS = 5
BANDS, ROWS = 60, 6
_LEAF = 32
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(20).integers(1 << 62, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_MIN_FACTORS = np.random.default_rng(21).integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_BAND_FACTORS = np.random.default_rng(22).integers(1 << 62, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _GOLDEN
    return h ^ (h >> np.uint64(29))


def shingles(text: str, memo: _WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    Words are split at ASCII white space and compared without regard to the case of A-Z.  A text of
    fewer words is one shingle, a text without words none.
    """
    words = text.encode().lower().split()
    if len(memo) > 200_000:
        memo.clear()
    hashed = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    if not len(hashed):
        return hashed
    if len(hashed) < WORDS:
        return _mix((hashed * _FACTORS[:len(hashed)]).sum(keepdims=True) + np.uint64(len(hashed)))
    total = np.zeros(len(hashed) - WORDS + 1, np.uint64)
    for i, factor in enumerate(_FACTORS):
        total += hashed[i:len(hashed) - WORDS + 1 + i] * factor
    return np.unique(_mix(total))


def _bands(tokens: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of min-hashes."""
    low = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (_MIN_FACTORS * low[at:at + 2048]).min(axis=1), out=least)
    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return _mix(keys + np.arange(BANDS, dtype=np.uint64) * _GOLDEN).view(np.int64)


def signatures(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, digest, bands)`` per row; equal digests mean equal shingle sets."""

    def make():
        memo = _WordHashes()

        def step(keys, texts):
            out = {"id": keys, "n_shingles": [], "digest": [], "bands": []}
            for t in texts:
                tokens = shingles(t, memo)
                out["n_shingles"].append(len(tokens))
                out["digest"].append(xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None)
                out["bands"].append(_bands(tokens) if len(tokens) else None)
            return out
        return step

    kind = documents.select(key).schema[0].dataType.simpleString()
    return map_texts(documents, key, text, f"id {kind}, n_shingles long, digest binary, bands array<long>", make)


class _Forest:
    """Union-find over documents, always pointing to the smallest index."""

    def __init__(self, labels: np.ndarray):
        first: dict = {}
        self.up = [first.setdefault(x, i) for i, x in enumerate(labels.tolist())]

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.up[max(i, j)] = min(i, j)

    def one(self, lo: int, hi: int) -> int:
        """The root that all of ``lo..hi`` share, or -1."""
        root = self.find(lo)
        return root if all(self.find(i) == root for i in range(lo + 1, hi)) else -1


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = int((b[at] == a).sum())
    return 100 * both >= 80 * (len(a) + len(b) - both)


def link_sets(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each set, the index of a set it is connected with by links of similarity 0.8 or more.

    ``labels`` names what is connected already; pairs inside one connected part are not compared,
    all others are, unless a bound of the tree rules them out.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((sizes, [s[0] for s in sets]))  # similar sets often share their smallest hash
    sets, sizes = [sets[i] for i in order], sizes[order]
    width = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes) + 1)), 8, 14))
    bits = np.zeros((n, width), bool)
    for i, s in enumerate(sets):
        bits[i, (s % np.uint64(width)).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    slack = sizes - bits.sum(axis=1)  # tokens that share a bit with another token of their set
    del bits
    forest = _Forest(np.asarray(labels)[order])

    levels = [[(lo, min(lo + _LEAF, n)) for lo in range(0, n, _LEAF)]]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([(below[i][0], below[min(i + 7, len(below) - 1)][1]) for i in range(0, len(below), 8)])
    nodes = [[(lo, hi, np.bitwise_or.reduce(maps[lo:hi]), sizes[lo:hi].min(), sizes[lo:hi].max(), slack[lo:hi].max())
              for lo, hi in level] for level in levels]

    def possible(a, b) -> bool:
        need = 4 * (a[3] + b[3])  # nine times the least overlap of any pair that links
        if 5 * a[4] < 4 * b[3] or 5 * b[4] < 4 * a[3]:
            return False
        common = int(np.bitwise_count(a[2] & b[2]).sum())
        return 9 * min(a[4], b[4], common + min(a[5], b[5])) >= need

    def compare(a, b) -> None:
        common = np.bitwise_count(maps[a[0]:a[1], None] & maps[None, b[0]:b[1]]).sum(axis=2, dtype=np.int64)
        most = common + np.minimum(slack[a[0]:a[1], None], slack[None, b[0]:b[1]])
        fits = 9 * most >= 4 * (sizes[a[0]:a[1], None] + sizes[None, b[0]:b[1]])
        for i, j in zip(*np.nonzero(fits)):
            i, j = int(i) + a[0], int(j) + b[0]
            if i < j and forest.find(i) != forest.find(j) and _similar(sets[i], sets[j]):
                forest.join(i, j)

    for leaf in nodes[0]:
        compare(leaf, leaf)
    top = len(nodes) - 1
    stack = [(top, i, j) for i in range(len(nodes[top])) for j in range(i, len(nodes[top]))]
    while stack:
        level, i, j = stack.pop()
        a, b = nodes[level][i], nodes[level][j]
        root = forest.one(a[0], a[1])
        if (root >= 0 and root == forest.one(b[0], b[1])) or not possible(a, b):
            continue
        if level:
            stack += [(level - 1, x, y) for x in range(8 * i, min(8 * i + 8, len(nodes[level - 1])))
                      for y in range(8 * j, min(8 * j + 8, len(nodes[level - 1]))) if x <= y]
        elif i != j:
            compare(a, b)
    roots = np.empty(n, np.int64)
    roots[order] = order[[forest.find(i) for i in range(n)]]
    return roots


def _links(members: DataFrame, text: str) -> DataFrame:
    """Links ``(a, b)`` found inside each ``(part, cell)`` of ``members`` by one tree per cell."""

    def link(table: pa.Table) -> pa.Table:
        memo = _WordHashes()
        ids = table.column("id")
        sets = [shingles(t, memo) for t in table.column(text).to_pylist()]
        roots = link_sets(sets, table.column("label").to_numpy())
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(roots[moved]))})

    kind = members.schema["id"].dataType.simpleString()
    return members.groupBy("part", "cell").applyInArrow(link, f"a {kind}, b {kind}")


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   cell_shingles: int = 4_000_000) -> DataFrame:
    """``(key, n_shingles, component_id)`` per row of ``documents``.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.8 or
    more; ``component_id`` is the smallest key that links reach.

    * Equal sets are grouped by a digest first, so copies cost one comparison.
    * Pairs are candidates when one of 60 bands of 6 min-hashes agrees; a pair at exactly 0.8
      misses all of them with a probability of about one in a hundred million.  Bands connect
      candidates in chains, so no pairs are listed.
    * A candidate group goes to as many cells as its shingles need (``cell_shingles`` in each).
      Cells are linked inside first, and then with each other, except where both already belong
      to the same connected part.  Only groups that hold several parts need that second step.

    Null or empty texts have no shingles and only reach themselves.  Rows that repeat a key count as
    one document for links.  A null key gets a null component unless its text links with others.
    """
    signed = cut_lineage(signatures(documents, key, text))
    own = signed.select("id", "n_shingles", "digest")
    chosen = cut_lineage(own.where("digest is not null").groupBy("digest").agg(F.min("id").alias("leader")))

    keyed = signed.where("digest is not null").join(chosen.select(F.col("leader").alias("id"), "digest"), ["id", "digest"])
    keyed = keyed.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    near = keyed.join(shared.select("band", "first"), "band").where("id <> first")
    parts = cut_lineage(connected_components(near.select("id", "first"), "id", "first"))

    sizes = own.where("digest is not null").groupBy("id").agg(F.max("n_shingles").alias("n"))
    parts = parts.withColumnRenamed("node", "id").withColumnRenamed("component", "part").join(sizes, "id")
    cells = parts.groupBy("part").agg(F.ceil(F.sum("n") / F.lit(cell_shingles)).cast("int").alias("cells"))
    parts = cut_lineage(parts.join(cells, "part").select(
        "id", "part", "n", "cells", F.pmod(F.xxhash64("id"), "cells").cast("int").alias("cell")))

    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0)
    # every document is new to its own cell: the label is its position there
    found = texts.join(broadcast_if_small(parts), "id").withColumn("label", F.monotonically_increasing_id())
    links = cut_lineage(_links(found.select("part", "cell", "id", "label", "text"), "text"))
    links = _across_cells(texts, parts, links, cell_shingles)

    joined = connected_components(links)
    leaders = chosen.join(joined.withColumnRenamed("node", "leader"), "leader", "left").select(
        "digest", F.coalesce("component", "leader").alias("component_id"))
    out = own.join(leaders, "digest", "left")
    return out.select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _across_cells(texts: DataFrame, parts: DataFrame, links: DataFrame, cell_shingles: int) -> DataFrame:
    """Add the links between cells of candidate groups that fill more than one.

    First, one document of each connected part of a cell meets those of other cells.  They are dealt
    to as many new cells as their shingles need, again and anew while that merges at least a tenth
    of the parts.  Then cells that still hold different parts meet in pairs, which leaves no pair out.
    """
    wide = parts.where("cells > 1")
    if wide.isEmpty():
        return links

    def add(pairs: DataFrame) -> DataFrame:
        met = texts.join(pairs, "id").withColumn("label", F.xxhash64("root"))
        return cut_lineage(links.unionByName(_links(met.select("part", "cell", "id", "label", "text"), "text")))

    before, all_met, turn = None, False, 0
    while True:
        known = connected_components(links)
        named = wide.join(known.withColumnRenamed("node", "id"), "id", "left")
        named = cut_lineage(named.withColumn("root", F.coalesce("component", "id")).drop("component"))
        left = named.select("root").distinct().count()
        if all_met or (before is not None and 10 * left > 9 * before):
            break
        before, turn = left, turn + 1
        first = named.groupBy("part", "cell", "root").agg(F.min(F.struct("id", "n")).alias("one"))
        first = first.select("part", "root", "one.id", "one.n")
        need = cut_lineage(first.groupBy("part").agg(F.ceil(F.sum("n") / F.lit(cell_shingles)).cast("int").alias("need")))
        all_met = need.where("need > 1").isEmpty()
        cell = F.pmod(F.xxhash64("id", F.lit(turn)), "need").cast("int").alias("cell")
        links = add(first.join(need, "part").select("part", cell, "root", "id"))

    # only cells that hold different connected parts meet, each pair once
    cell = named.groupBy("part", "cell").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
    other = cell.select("part", *[F.col(c).alias(f"{c}2") for c in ("cell", "lo", "hi")])
    meet = cell.join(other, "part").where("cell < cell2 and (lo <> hi or lo2 <> hi2 or lo <> lo2)")
    meet = meet.select("part", F.array("cell", "cell2").alias("both"))
    meet = meet.select("part", F.explode("both").alias("cell"), F.hash("both").alias("pair"), "both")
    return add(named.join(meet, ["part", "cell"]).select("part", F.concat_ws("-", "both").alias("cell"), "root", "id"))


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` but for near copies: of each group the row with the smallest key stays.

    Columns are unchanged.  Rows are told apart by their place in the table, so different texts may share a key or
    have none; of equal keys the first row counts as the smallest, and null keys come last.
    """
    row = free_name(documents, "_row")
    numbered = cut_lineage(documents.withColumn(row, F.monotonically_increasing_id()))
    groups = cut_lineage(similar_groups(numbered, row, text).select(F.col(row).alias("row"), F.col("component_id").alias("group")))
    shared = broadcast_if_small(cut_lineage(groups.where("row <> group").select("group").distinct()))
    members = groups.join(shared, "group").join(numbered.select(F.col(row).alias("row"), F.col(key).alias("key")), "row")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("key").isNull(), "key", "row"))["row"].alias("stays"))
    gone = members.join(first, "group").where("row <> stays").select(F.col("row").alias(row))
    return numbered.join(broadcast_if_small(cut_lineage(gone)), row, "left_anti").drop(row)

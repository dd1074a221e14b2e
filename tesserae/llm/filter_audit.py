"""What each filter of a corpus removes, in every order in which the filters can run.

Five quality filters look at a text: too few words, too few different words, too many capitals, symbols
of markup and code, and copies of an earlier text.  The first four need one pass of a finite-state transducer over
the text's bytes.  Filters do not change texts, so a document is told by the set of filters that it
fails: documents are counted per set, and the orders are worked out on these few counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2

_BETWEEN, _WITHIN = 0, 1  # states: the last byte was white space, or part of a word
_WORD_STARTS, _WORD_ENDS, _CODE_POINT, _CAPITAL, _SYMBOL = 1, 2, 4, 8, 16
#: Text that is worked on at once, about; a longer text is still handled whole.
_TEXT_BYTES = 2_000_000
#: Bytes whose words are hashed at once.
_BLOCK = 1 << 18
#: Bytes up to which words are compared all together; longer ones are then compared one by one.
_SHORT = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what the transducer emits for a state and a byte (``state * 256 + byte``)."""
    after = np.full(256, _WITHIN, np.uint8)
    after[[0x20, *range(0x09, 0x0E)]] = _BETWEEN
    emits = np.zeros((2, 256), np.uint8)
    emits[_BETWEEN, after == _WITHIN] |= _WORD_STARTS
    emits[_WITHIN, after == _BETWEEN] |= _WORD_ENDS
    emits[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= _CODE_POINT  # all but continuation bytes
    emits[:, ord("A"):ord("Z") + 1] |= _CAPITAL
    emits[:, list(b"#$%&*|")] |= _SYMBOL
    return after, emits.ravel()


_AFTER, _EMITS = _transducer()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.cumprod(steps)


class _Hashes:
    """Hashes of byte spans from running sums: ``sum(byte * base ** place)``, moved to place 0."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.uint64)
        cuts = np.unique(np.searchsorted(start, np.arange(0, len(data) + _BLOCK, _BLOCK))).tolist()
        for a, b in zip(cuts, cuts[1:]):
            first, last = int(start[a]), int(end[b - 1])
            if len(self.up) < last - first + 1:
                n = max(last - first + 1, 2 * _BLOCK)
                self.up, self.down = _powers(_BASE, n), _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), n)
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * self.up[:last - first], out=sums[1:])
            out[a:b] = (sums[end[a:b] - first] - sums[start[a:b] - first]) * self.down[start[a:b] - first]
        return out ^ out >> np.uint64(29)


def _same_bytes(data: np.ndarray, one: np.ndarray, two: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the spans of equal ``size`` that start at ``one`` and ``two`` hold the same bytes."""
    same = np.ones(len(size), bool)
    left = np.arange(len(size))
    for at in range(_SHORT):  # one byte of all spans per step
        same[left] = data[one[left] + at] == data[two[left] + at]
        left = left[same[left] & (size[left] > at + 1)]
    for i in left.tolist():
        same[i] = np.array_equal(data[one[i]:one[i] + size[i]], data[two[i]:two[i] + size[i]])
    return same


def _distinct_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, texts: int,
                    hashes: _Hashes) -> np.ndarray:
    """Number of different words per text.

    All word spans go into one open hash table.  A span that meets an equal one of its text, byte by byte, is
    done; one that meets another word tries the next slot.
    """
    size = end - start
    code = hashes.of(data, start, end) + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    code ^= code >> np.uint64(32)
    mask = np.uint64((1 << (2 * len(start)).bit_length()) - 1)
    table = np.full(int(mask) + 1, -1, np.int32)
    waiting, step = np.arange(len(start)), np.uint64(0)
    while len(waiting):
        slot = code[waiting] + step & mask
        free = table[slot] < 0
        table[slot[free]] = waiting[free]
        holder = table[slot]
        same = (code[holder] == code[waiting]) & (text[holder] == text[waiting]) & (size[holder] == size[waiting])
        other = np.flatnonzero(same & (holder != waiting))
        same[other] = _same_bytes(data, start[holder[other]], start[waiting[other]], size[waiting[other]])
        waiting = waiting[~same]
        step += np.uint64(1)
    return np.bincount(text[table[table >= 0]], minlength=texts)


def text_counts(data: np.ndarray, ends: np.ndarray, hashes: _Hashes | None = None) -> dict[str, np.ndarray]:
    """Words, different words, capitals, code points and symbols of texts that stand in a row.

    ``data`` has their UTF-8 bytes and ``ends`` the place after each text.  The transducer's state after a
    byte depends on that byte alone, so all steps are looked up at once.
    """
    texts = len(ends)
    begins = np.concatenate([[0], ends[:-1]])
    filled = begins < ends
    before = np.empty(len(data), np.uint8)
    before[1:] = _AFTER[data[:-1]]
    before[begins[filled]] = _BETWEEN
    emitted = _EMITS[before.astype(np.uint16) << 8 | data]
    start = np.flatnonzero(emitted & _WORD_STARTS)
    last = ends[filled][_AFTER[data[ends[filled] - 1]] == _WITHIN]  # a text's end ends its last word
    end = np.sort(np.concatenate([np.flatnonzero(emitted & _WORD_ENDS), last]))

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, np.concatenate([[0], ends])))

    points = np.zeros(texts, np.int64)
    if filled.any():
        points[filled] = np.add.reduceat(emitted & _CODE_POINT != 0, begins[filled], dtype=np.int64)
    words = per_text(start)
    text = np.repeat(np.arange(texts), words)
    return {"words": words, "distinct": _distinct_words(data, start, end, text, texts, hashes or _Hashes()),
            "capitals": per_text(np.flatnonzero(emitted & _CAPITAL)), "code_points": points,
            "symbols": per_text(np.flatnonzero(emitted & _SYMBOL))}


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``documents``, and :func:`text_counts` of each whole text as long columns.

    A null text counts as empty.
    """
    others = [c for c in documents.columns if c != text]
    names = ["words", "distinct", "capitals", "code_points", "symbols"]
    rows = documents.select(*others, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_bytes"))
    schema = StructType(rows.schema.fields[:-1] + StructType.fromDDL(", ".join(f"{n} long" for n in names)).fields)
    fields = to_arrow_schema(schema)

    def run(batches):
        hashes = _Hashes()
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                sizes = batch.column(len(others))[at:]
                wide = pa.types.is_large_binary(sizes.type)
                offsets = np.frombuffer(sizes.buffers()[1], np.int64 if wide else np.int32)
                offsets = offsets[sizes.offset:sizes.offset + len(sizes) + 1].astype(np.int64)
                rows = max(1, int(np.searchsorted(offsets, offsets[0] + _TEXT_BYTES, "right")) - 1)
                content = sizes.buffers()[2]
                data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
                found = text_counts(data[offsets[0]:offsets[rows]], offsets[1:rows + 1] - offsets[0], hashes)
                kept = [c.cast(f.type) for c, f in zip(batch.slice(at, rows).columns[:-1], fields)]
                yield pa.RecordBatch.from_arrays(kept + [pa.array(found[n], pa.int64()) for n in names], schema=fields)
                at += rows

    return rows.mapInArrow(run, schema)


def failed_filters(documents: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` per document: ``failed`` has bit ``i`` set if it fails filter ``i`` of ``FILTERS``.

    * A: fewer than 200 words.  B: less than half of the words are different.  C: more than 2% of the characters
      are capitals.  D: has one of ``#$%&*|``.
    * E: a smaller ``doc_id`` has the same text.  Rows without a ``doc_id`` are neither copies nor originals.

    ``part`` is the source, empty if null.  Texts are compared by their SHA-256 digests, of which each task
    sends only the smallest id.  The originals then meet the documents by id, so a text with many copies makes no large group.
    """
    counted = measure(documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text",
                                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))
    bits = [F.col("words") < MIN_WORDS, 100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("words"),
            100 * F.col("capitals") > MAX_CAPITAL_PERCENT * F.col("code_points"), F.col("symbols") > 0]
    failed = sum((F.when(b, 1 << i).otherwise(0) for i, b in enumerate(bits)), F.lit(0))
    originals = (documents.where("doc_id is not null")
                 .groupBy(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
                 .agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True)))
    joined = counted.withColumn("failed", failed).join(originals, ["doc_id", "digest"], "left")
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return joined.select("doc_id", "part", (F.col("failed") + F.when(copy, 1 << 4).otherwise(0)).alias("failed"))


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order of the filters and step of that order; see :func:`failed_filters` for the filters.

    ``kept``: documents left after the step.  ``removed``: removed by it.  ``redundant``: fail its filter, but were
    gone already.  ``unique_fails``: fail no other filter.  ``good_lost`` and ``toxic_lost``: removed documents that are
    labelled as good or toxic.  ``shapley``: documents that the filter removes, summed over all orders.  Labels of
    the same document are taken together; a document without labels is neither good nor toxic.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sets = (failed_filters(documents).join(marks, "doc_id", "left").groupBy("part", "failed")
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    steps = []  # all orders and their steps: the filter's bit, and those of the filters before it
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[i] for i in order)
        steps += [f"('{name}', {k + 1}, {1 << f}, {sum(1 << g for g in order[:k])})" for k, f in enumerate(order)]
    orders = F.expr(f"inline(array({', '.join('struct' + s for s in steps)}))").alias("filter_order", "step", "bit", "earlier")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(condition, n="n"):
        return F.sum(F.when(condition, F.col(n)).otherwise(0)).cast("long")

    counts = sets.select("*", orders).groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"))
    # in how many orders a filter comes before all others that the document fails: 120 / their number
    share = F.lit(len(steps) // len(FILTERS)) / F.bit_count("failed")
    shapley = sets.select("part", "n", "failed", F.explode(F.array(*(F.lit(1 << i) for i in range(len(FILTERS))))).alias("bit")) \
        .groupBy("part", "bit").agg(F.sum(F.when(fails, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"))
    return counts.join(shapley, ["part", "bit"]).drop("bit")


#: What :func:`audit` returns for the tables ``documents`` and ``labels``, as DuckDB SQL over single documents.
AUDIT_SQL = r"""
with texts as (
    select doc_id, coalesce(source, '') as part, coalesce(text, '') as t,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as w from documents
), fails as (
    select doc_id, part, concat(
        if(len(w) < 200, 'A', ''), if(100 * len(list_distinct(w)) < 50 * len(w), 'B', ''),
        if(100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t), 'C', ''),
        if(regexp_matches(t, '[#$%&*|]'), 'D', ''), if(doc_id > min(doc_id) over (partition by t), 'E', '')) as failed
    from texts
), letters as (select unnest(['A', 'B', 'C', 'D', 'E']) as l
), orders as (
    select a.l || b.l || c.l || d.l || e.l as filter_order from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps as (
    select filter_order, step, filter_order[step] as letter, filter_order[1:step - 1] as earlier
    from orders, (select unnest([1, 2, 3, 4, 5])::int as step)
), marks as (select doc_id, max(quality = 1) as good, max(toxic = 1) as toxic from labels group by doc_id
), judged as (
    select part, filter_order, step, letter, failed, good, toxic, contains(failed, letter) as fails,
           len(list_intersect(string_split(failed, ''), string_split(earlier, ''))) > 0 and earlier <> '' and failed <> '' as gone
    from fails left join marks using (doc_id), steps
), counts as (
    select part, filter_order, step, letter, count(*) filter (not fails and not gone) as kept,
           count(*) filter (fails and not gone) as removed, count(*) filter (fails and gone) as redundant,
           count(*) filter (failed = letter) as unique_fails, count(*) filter (fails and not gone and good) as good_lost,
           count(*) filter (fails and not gone and toxic) as toxic_lost
    from judged group by all
)
select part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) over (partition by part, letter)::bigint as shapley
from counts
"""
